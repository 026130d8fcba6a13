from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pipekit.llm.corpus import store
from pipekit.plans.tables import table_path
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_text,
    with_edge_case_rows,
    with_word_replaced,
)
from tests.support import assert_rows

FOOTER = "All rights reserved by nobody."
ITEM = generate_text("item", 20)
LONG = generate_text("long", 20_000)
CLEAN_TEXTS = {n: generate_text(n, 60) for n in range(160) if n % 5}
JUNK_TEXTS = {n: generate_text(n, 60).replace(" ", " | ") for n in range(0, 160, 5)}
SPECIAL_CASE_TEXTS = {
    200: f"{generate_text(200, 60)}\n{FOOTER}",
    201: f"{FOOTER}\n{generate_text(201, 60)}",
    202: CLEAN_TEXTS[1],
    203: LONG,
    204: with_word_replaced(LONG, 5),
    205: f"{generate_text(205, 40)} {ITEM} {generate_text(-205, 40)}",
}


@pytest.fixture
def write_tables(frame, tmp_path):
    def write(documents):
        tables = {
            "documents": documents.withColumns(
                {
                    "lang": F.lit(None).cast("string"),
                    "source": F.lit("web"),
                    "n_chars": F.expr("bigint(length(text))"),
                }
            ),
            "labels": frame(
                "doc_id bigint, quality int",
                [(n, int(n in CLEAN_TEXTS)) for n in range(160)],
            ),
            "benchmark": frame("item_id bigint, text string", [(1, ITEM)]),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, write_tables):
    data_dir = write_tables(
        with_edge_case_rows(
            corpus(
                spark, CLEAN_TEXTS | JUNK_TEXTS | SPECIAL_CASE_TEXTS | EDGE_CASE_TEXTS
            ),
            2,
            CLEAN_TEXTS[2],
        )
    )
    docs = original = corpus_pipeline.read_documents(spark, data_dir)
    expected_ids_by_stage = [
        [2, *SPECIAL_CASE_TEXTS],
        [200, 201, 203, 204, 205],
        [200, 201, 203, 205],
        [200, 201, 203],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = store(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == original.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert_rows([row[:1] for row in rows], zip([*CLEAN_TEXTS, None, *expected_ids]))
        assert_conflicting_columns_preserved(docs, rows)

    assert {row.text for row in rows} == {
        *CLEAN_TEXTS.values(),
        SPECIAL_CASE_TEXTS[200],
        generate_text(201, 60),
        LONG,
    }
    packed = defaultdict(list)
    for piece in corpus_pipeline.pack(spark, docs, data_dir).orderBy("start").collect():
        packed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed == {row.doc_id: by_hand.tokenize(row.text) for row in rows}


def test_empty_corpus_passes_through_all_stages(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables(corpus(spark, {}))).collect() == []
