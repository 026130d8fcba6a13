import random
from fractions import Fraction

import pytest

from pipekit.llm.decontamination import find_contamination, flag_contamination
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

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_find_contamination_matches_brute_force_across_item_sizes(
    spark, frame, threshold
):
    rng = random.Random(4)
    items = {
        n: generate_text(f"item {n}", size)
        for n, size in enumerate([2, 4, 5, 6, 9, 14, 19, 20, 21, 36, 37, 64, 300] * 2)
    }
    texts = {}
    for doc_id in range(200):
        item_words = rng.choice(list(items.values())).split()
        edited_item = with_word_replaced(
            " ".join(item_words[rng.randrange(len(item_words) // 4 + 1) :]),
            rng.randrange(90),
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, rng.choice([0, 30, 500]))} {edited_item} {generate_text(-doc_id, doc_id % 2)}"
        )

    expected = []
    for item_id, item in items.items():
        ngram_size = min(5, len(item.split()))
        item_ngrams = set(by_hand.sliding_windows(item.split(), ngram_size))
        for doc_id, text in texts.items():
            containment = Fraction(
                len(
                    item_ngrams.intersection(
                        by_hand.sliding_windows(text.split(), ngram_size)
                    )
                ),
                len(item_ngrams),
            )
            expected += [(doc_id, item_id, float(containment))] * (
                containment >= Fraction(threshold)
            )
    assert len(expected) > 30
    assert_rows(
        find_contamination(
            corpus(spark, texts), frame(ITEM_SCHEMA, items.items()), float(threshold)
        ),
        expected,
    )


def test_flags_item_in_long_text_ignoring_case_and_punctuation(spark, frame):
    question = "What is the boiling point of water at sea level, in degrees?"
    reformatted = "**WHAT** is the boiling-point of\nwater at sea level in degrees"
    texts = {
        1: f"{generate_text(1, 60_000)} {reformatted}",
        2: question[:25],
        3: f"{question} {generate_text('item', 9)}",
        **EDGE_CASE_TEXTS,
    }
    items = [
        (1, question),
        (1, question),
        (1, f"{question} Why?"),
        (None, generate_text("item", 9)),
        (2, None),
        (3, " ?! "),
    ]
    result = flag_contamination(
        with_edge_case_rows(corpus(spark, texts), 3, texts[3]),
        frame(ITEM_SCHEMA, items),
    )
    rows = result.collect()
    flagged = [
        (row.doc_id, row.n_items, row.containment) for row in rows if row.contaminated
    ]
    assert_rows(flagged, [(1, 1, 1), (3, 2, 1)])
    assert len(rows) == len(texts) + 2
    assert_conflicting_columns_preserved(result, rows)


def test_empty_corpus_or_benchmark_flags_nothing(spark, frame):
    assert (
        flag_contamination(
            corpus(spark, {}), frame(ITEM_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    assert flag_contamination(
        corpus(spark, {1: "a b"}), frame(ITEM_SCHEMA, [])
    ).collect() == [(1, "a b", False, 0, 0)]
