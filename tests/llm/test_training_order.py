from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipekit.llm import tokens
from pipekit.llm.queries import END_ID, VOCABULARY_FILE
from pipekit.llm.tokens import Encoder, tokenizer_file
from pipekit.llm.training_order import (
    Permutation,
    read_layout,
    read_slots,
    read_training_order,
    write_training_order,
)
from tests.llm.by_hand import tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_edge_case_rows,
)

TEXTS = {
    **{n: generate_text(n, 7 * n) for n in (*range(12), 20, 21, 40)},
    30: generate_text(30, 3_000),
    **EDGE_CASE_TEXTS,
}
SHARD_LAYOUT = {"sequence_length": 32, "sequences_per_shard": 20, "pad_id": 7}


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file(VOCABULARY_FILE), END_ID)


@given(st.integers(1, 3_000), st.text())
def test_permutation_is_bijective_and_round_trips(size, key):
    indices = np.arange(size)
    permutation = Permutation(size, key)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(50_000)
    shuffled_a, shuffled_b = (
        Permutation(len(indices), key).forward(indices) for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.02
    )
    large_permutation = Permutation(10**15, "one")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_WORDS", 12)
    encoder = Encoder(tokenizer_file(vocabulary), END_ID)
    edge_case_strategy = st.lists(
        st.sampled_from([*"aAΣ's.1 \n\t\r ́\x1c\x85", "<|endoftext|>", "the"])
    ).map("".join)

    @settings(deadline=None)
    @given(st.lists(edge_case_strategy | st.text(), min_size=1))
    def assert_ids_match_reference(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids, bounds[1:-1])] == [
            tokenize(text, vocabulary) for text in texts
        ]

    assert_ids_match_reference()


def test_shards_contain_every_document_and_are_independent_of_partitioning(
    spark, encoder, path, stored
):
    documents = with_edge_case_rows(corpus(spark, TEXTS), 3, TEXTS[3])
    layout = write_training_order(documents, encoder, path("a"), "key", **SHARD_LAYOUT)
    assert layout == read_layout(spark, path("a")) and layout.n_shards > 16

    shards = [file.read_bytes() for file in sorted(Path(path("a")).glob("*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {20 * 32 * 2}
    sequences_by_slot = np.frombuffer(b"".join(shards), "<u2").reshape(
        layout.n_sequences, 32
    )
    token_stream = (
        sequences_by_slot[layout.order.forward(np.arange(layout.n_sequences))]
        .ravel()
        .tolist()
    )
    expected_prefix = [
        token for doc_id in sorted(TEXTS) for token in tokenize(TEXTS[doc_id])
    ]
    assert token_stream[: len(expected_prefix)] == expected_prefix and set(
        token_stream[layout.n_tokens :]
    ) == {7}

    doc_index = stored("a/documents").collect()
    actual = [
        (row.doc_id, token_stream[row.start : row.start + row.n_tokens])
        for row in doc_index
    ]
    expected = [
        (doc_id, tokenize(text))
        for doc_id, text in [*TEXTS.items(), (None, TEXTS[3]), (None, None)]
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    write_training_order(
        documents.repartition(3), encoder, path("b"), "key", **SHARD_LAYOUT, n_waves=1
    )
    assert [
        file.read_bytes() for file in sorted(Path(path("b")).glob("*.bin"))
    ] == shards

    resumed = np.vstack(list(read_slots(path("a"), layout, start=45)))
    assert np.array_equal(resumed, sequences_by_slot[45:])
    for row in read_training_order(spark, path("a")).collect():
        assert (
            row.ids
            == shards[row.shard][row.byte_offset :][:64]
            == sequences_by_slot[row.slot].tobytes()
        )


def test_token_ids_exceeding_uint16_use_four_bytes(spark, encoder, path):
    layout = write_training_order(
        corpus(spark, {1: "a"}), encoder, path("out"), "key", 4, pad_id=70_000
    )
    assert next(read_slots(path("out"), layout)).tolist() == [
        [*tokenize("a"), 70_000, 70_000]
    ]


def test_empty_corpus_writes_no_shards_and_existing_output_raises(spark, encoder, path):
    assert (
        write_training_order(corpus(spark, {}), encoder, path("out"), "key").n_shards
        == 0
    )
    assert read_training_order(spark, path("out")).collect() == []
    with pytest.raises(FileExistsError):
        write_training_order(corpus(spark, {}), encoder, path("out"), "key")
