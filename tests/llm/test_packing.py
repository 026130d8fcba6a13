from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipekit.llm.packing import (
    assemble_sequences,
    encode_and_split,
    pack_pieces,
    plan_patterns,
)
from pipekit.llm.queries import END_ID, VOCABULARY_FILE
from pipekit.llm.tokens import Encoder, tokenizer_file
from tests.llm.by_hand import tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows

SEQUENCE_LENGTH = 64
TEXTS = (
    {n: generate_text(n, n) for n in [*range(60), 5_000]}
    | dict.fromkeys(range(100, 130), "a b c")
    | EDGE_CASE_TEXTS
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(VOCABULARY_FILE), END_ID)


@given(st.dictionaries(st.integers(1, SEQUENCE_LENGTH), st.integers(1, 30)))
def test_plan_patterns_matches_worst_fit_decreasing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if sequence_lengths and min(sequence_lengths) + length <= SEQUENCE_LENGTH:
            sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
        else:
            sequence_lengths.append(length)

    patterns = plan_patterns(histogram, SEQUENCE_LENGTH)
    packed_histogram = Counter()
    for pattern in patterns:
        packed_histogram.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_histogram == histogram and len(patterns) <= 3 * len(histogram)
    assert sorted(
        pattern.n_tokens for pattern in patterns for _ in range(pattern.count)
    ) == sorted(sequence_lengths)


def test_plan_patterns_scales_to_large_counts_and_rejects_oversized_pieces():
    patterns = plan_patterns(
        {length: 10**12 // length for length in range(1, 257)}, 256
    )
    assert sum(p.count * p.n_tokens for p in patterns) > 0.99 * 256 * sum(
        p.count for p in patterns
    )
    with pytest.raises(ValueError, match="1 to 256 tokens"):
        plan_patterns({257: 1}, 256)


def test_sequences_contain_every_token_exactly_once(spark, encoder):
    documents = with_edge_case_rows(corpus(spark, TEXTS), 5, TEXTS[5])
    packed = pack_pieces(
        encode_and_split(documents, encoder, SEQUENCE_LENGTH), SEQUENCE_LENGTH
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 9, SEQUENCE_LENGTH).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, token_counts = Counter(), defaultdict(int)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    expected = Counter(
        (row.doc_id, start, len(ids), *ids[start : start + SEQUENCE_LENGTH])
        for row in documents.collect()
        for ids in [tokenize(row.text)]
        for start in range(0, len(ids), SEQUENCE_LENGTH)
    )
    assert actual == expected and sum(
        token_counts.values()
    ) > 0.98 * SEQUENCE_LENGTH * len(sequences)
    for sequence_id, sequence in sequences.items():
        assert np.frombuffer(sequence.ids, "<u4")[
            token_counts[sequence_id] :
        ].tolist() == [9] * (SEQUENCE_LENGTH - sum(sequence.lengths))


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 3 = 0, 7, id % 64 + 1) AS length"
    )
    pieces = pieces.withColumns({"rank": F.lit("kept"), "offset": F.lit("replaced")})
    packed = pack_pieces(pieces, SEQUENCE_LENGTH)
    assert (
        packed.columns == [*pieces.columns, "sequence_id"]
        and packed.first()["rank"] == "kept"
    )
    assert_rows(packed, pack_pieces(pieces.repartition(5), SEQUENCE_LENGTH))


def test_empty_corpus_returns_no_pieces(spark, encoder):
    assert pack_pieces(encode_and_split(corpus(spark, {}), encoder)).collect() == []
