import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pipekit.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    variant_masks,
)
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

LONG = generate_text("long", 20_000)
TEXTS = {
    **{n: generate_text(n, n) for n in range(1, 12)},
    20: LONG,
    21: with_word_replaced(LONG, 7, 900),
    22: "a b c d e " * 30 + "é",
    23: "A\tB  C\nD E " * 30 + "É",
    **EDGE_CASE_TEXTS,
}


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


@given(
    st.integers(0, 7).flatmap(
        lambda k: st.tuples(st.just(k), st.sets(st.integers(0, 63), max_size=k))
    )
)
def test_fingerprints_within_max_hamming_distance_share_a_variant(case):
    max_distance, flipped_bits = case
    assert any(
        all(not mask >> bit & 1 for bit in flipped_bits)
        for mask in variant_masks(max_distance)
    )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(4, 4096), (4, 48), (1, 16)])
def test_connected_components_match_brute_force(frame, max_distance, max_bucket):
    rng, fingerprints = random.Random(3), []
    for _ in range(25):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            )
    fingerprints += [
        fingerprints[0]
        ^ sum(1 << bit for bit in rng.sample(range(22, 64), rng.randint(1, 7)))
        for _ in range(150)
    ]
    by_id = dict(
        zip(rng.sample(range(-500, 500), len(fingerprints)), map(signed, fingerprints))
    )
    grouped = group_fingerprints(
        frame("doc_id bigint, fingerprint bigint", by_id.items()),
        max_distance,
        max_bucket,
    )
    assert dict(
        grouped.drop("fingerprint").collect()
    ) == by_hand.find_connected_components(by_id, max_distance)


def test_fingerprints_and_groups_match_reference_with_edge_case_rows(spark):
    fingerprints = {
        doc_id: signed(by_hand.simhash(text)) for doc_id, text in TEXTS.items()
    }
    groups = by_hand.find_connected_components(fingerprints, 4)
    assert (groups[21], groups[23], groups[901], fingerprints[901]) == (20, 22, -5, 0)
    expected = [
        *((n, fingerprints[n], groups[n]) for n in TEXTS),
        (None, fingerprints[9], None),
        (None, 0, None),
    ]
    assert_rows(
        near_duplicate_groups(with_edge_case_rows(corpus(spark, TEXTS), 9, TEXTS[9])),
        expected,
    )


def test_keeps_one_document_per_group(spark):
    result = drop_near_duplicates(
        with_edge_case_rows(corpus(spark, TEXTS), 9, TEXTS[9])
    )
    rows = result.collect()
    assert_rows(
        [row[:1] for row in rows],
        zip([*TEXTS.keys() - {21, 23, 900, 901, 2**40}, None, None]),
    )
    assert_conflicting_columns_preserved(result, rows)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, {})).collect() == []
