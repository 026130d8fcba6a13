"""Test the corpus queries on generated tables against SQL, reference implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pipekit.llm import queries
from pipekit.llm.__main__ import main
from pipekit.plans.tables import table_path
from tests.llm import by_hand
from tests.support import assert_rows, data_folder


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    }


@pytest.fixture(scope="module")
def token_ids(texts):
    return {
        doc_id: np.array(by_hand.tokenize(texts[doc_id]), "<u4")
        for doc_id in sorted(texts)
    }


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


def test_document_shards_via_cli(spark, data_dir, texts, path, stored):
    main(["document-shards", "--data-dir", data_dir, "--save-to", path("out")])
    rows = stored("out").collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}


def test_training_shards(spark, data_dir, token_ids):
    rows = queries.training_shards(spark, data_dir).collect()
    token_stream = np.concatenate(list(token_ids.values()))
    sequences = (
        np.pad(token_stream, (0, -len(token_stream) % 2048))
        .astype("<u2")
        .reshape(-1, 2048)
    )
    assert {row.sequence_id: row.ids_crc32 for row in rows} == dict(
        enumerate(map(zlib.crc32, sequences))
    )
    assert sorted(row.slot for row in rows) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in rows) == len(token_stream)


def test_packed_pieces(spark, data_dir, token_ids):
    rows = queries.packed_pieces(spark, data_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    expected = [
        (
            doc_id,
            start,
            len(ids[start:][:2048]),
            zlib.crc32(ids[start:][:2048]),
            len(ids),
        )
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids), 2048)
    ]
    assert_rows([row[:5] for row in rows], expected)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sequence_lengths.total() > 0.99 * 2048 * (max(sequence_lengths) + 1)


def test_deduplicated_passages(spark, data_dir, texts):
    rows = queries.deduplicated_passages(spark, data_dir).collect()
    required_removals = by_hand.find_verbatim_word_positions(texts, 50)
    allowed_removals = by_hand.find_verbatim_word_positions(texts, 5)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (
            len(required_removals[row.doc_id])
            <= row.n_removed_words
            <= 1.1 * len(allowed_removals[row.doc_id])
        )
        assert len(by_hand.split_words(row.text)) + row.n_removed_words == len(
            by_hand.split_words(texts[row.doc_id])
        )
        assert row.has_duplicate == bool(row.source_ids) and all(
            source_id < row.doc_id for source_id in row.source_ids
        )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = {doc_id: by_hand.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in by_hand.find_connected_components(
            fingerprints, 4
        ).items()
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


def test_deduplicated_bytes(spark, data_dir, texts):
    expected = []
    for doc_id, removed_offsets in by_hand.find_repeated_byte_offsets(
        texts, 100
    ).items():
        digest = hashlib.sha256(
            by_hand.remove_bytes_at(texts[doc_id], removed_offsets)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(texts[doc_id].encode()),
                len(removed_offsets),
                len(by_hand.runs(removed_offsets)),
                digest,
            )
        )
    assert_rows(queries.deduplicated_bytes(spark, data_dir), expected)


def test_deduplicated_lines(spark, data_dir, sql):
    assert_rows(
        queries.deduplicated_lines(spark, data_dir), sql(queries.DEDUPLICATED_LINES_SQL)
    )


def test_quality_scores(spark, data_dir, texts, sql):
    rows, labels = queries.quality_scores(spark, data_dir).collect(), dict(
        sql("SELECT doc_id, quality FROM labels")
    )
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.15 * confusion_matrix[0, 0]
    )


def test_benchmark_contamination(spark, data_dir, sql):
    expected = sql(queries.BENCHMARK_CONTAMINATION_SQL)
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir, texts, sql):
    rows, labels = queries.quality_verdicts(spark, data_dir).collect(), dict(
        sql("SELECT doc_id, quality FROM labels")
    )
    assert_rows(
        [row[:7] for row in rows],
        [
            (doc_id, *by_hand.compute_base_metrics(text))
            for doc_id, text in texts.items()
        ],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
