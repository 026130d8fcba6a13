import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pipekit.llm.repeats import MAX_BUCKET_BYTES, find_maximal_repeats, remove_repeats
from pipekit.llm.suffix_arrays import DIVERSE, find_repeat_groups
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


def generate_small_alphabet_texts(n_texts: int, max_length: int) -> dict[int, str]:
    rng = random.Random(5)
    return {
        n: "".join(rng.choices("aab\0é", k=rng.randrange(max_length)))
        for n in rng.sample(range(99), n_texts)
    }


def assert_removal_matches_reference(rows, texts, min_bytes):
    removed_offsets = by_hand.find_repeated_byte_offsets(texts, min_bytes)
    expected = {
        n: (
            by_hand.runs(removed_offsets[n]),
            by_hand.remove_bytes_at(text, removed_offsets[n]),
        )
        for n, text in texts.items()
    }
    assert {row.doc_id: (row.removed, row.kept) for row in rows} == expected
    assert len(rows) == len(texts)


@given(st.lists(st.text("ab", max_size=14), max_size=3), st.integers(1, 3))
def test_find_repeat_groups_returns_every_maximal_repeat(texts, min_length):
    positions = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffixes = [texts[doc_id][start:].encode() for doc_id, start in positions]
    preceding_bytes = [
        ord(texts[doc_id][start - 1]) if start else DIVERSE
        for doc_id, start in positions
    ]
    groups = find_repeat_groups(suffixes, preceding_bytes, min_length)
    actual = [
        (*positions[min(members)], length, *positions[member])
        for length, members in groups
        for member in members
    ]
    assert sorted(actual) == sorted(
        by_hand.maximal_repeats(dict(enumerate(texts)), min_length)
    )


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket_bytes"),
    [(1, MAX_BUCKET_BYTES), (9, MAX_BUCKET_BYTES), (9, 300)],
)
def test_remove_repeats_matches_reference_on_dense_repeats(
    spark, min_bytes, max_bucket_bytes
):
    texts = generate_small_alphabet_texts(40, 300)
    rows = remove_repeats(corpus(spark, texts), min_bytes, max_bucket_bytes).collect()
    assert_removal_matches_reference(rows, texts, min_bytes)


def test_handles_shared_passages_near_duplicates_periodic_text_and_edge_case_rows(
    spark,
):
    long_text = generate_text("long", 30_000)
    digits = "".join(map(str, range(100, 140)))
    texts = {
        **{
            n: f"{generate_text(n, n)} {generate_text('shared', 40)} {generate_text(-n, 9)}"
            for n in range(1, 30)
        },
        40: long_text,
        41: with_word_replaced(long_text, 3, 20_000, 20_010),
        42: "x" * 101,
        43: "y" * 100,
        44: "ab😀" * 5_000,
        45: f"<{digits[:100]}>",
        46: f"({digits[:99]})",
        47: f"[{digits[:100]}]",
        48: digits[:100],
        **EDGE_CASE_TEXTS,
    }
    result = remove_repeats(with_edge_case_rows(corpus(spark, texts), 9, texts[9]))
    rows = result.collect()
    assert_removal_matches_reference(
        [row for row in rows if row.doc_id is not None], texts, 100
    )
    assert sorted(row.kept for row in rows if row.doc_id is None) == [
        b"",
        texts[9].encode(),
    ]
    assert_conflicting_columns_preserved(result, rows)


def test_groups_are_maximal_and_list_all_occurrences(spark):
    passage = generate_text("passage", 30)
    texts = generate_small_alphabet_texts(8, 80) | {
        100: f"1{passage}2",
        101: f"3{passage}4",
        102: f"5{passage[60:130]}6",
    }
    texts |= {103: texts[101], 104: "xyz" * 9}
    assert_rows(
        find_maximal_repeats(corpus(spark, texts), min_bytes=7),
        by_hand.maximal_repeats(texts, 7),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, {})).collect() == []
