import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from pipekit.llm.alignment import find_aligned_spans, find_similar_spans
from pipekit.llm.arrays import (
    lengths_to_bounds,
    mix64,
    previous_occurrence_indices,
    concat_ranges,
)
from pipekit.llm.hashing import xxh64
from pipekit.llm.passages import (
    PassageSearchConfig,
    compact_windows,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from pipekit.llm.prefix_filter import distinct_counts
from pipekit.sources.storage import materialize
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_text,
    with_edge_case_rows,
    with_word_replaced,
)

PASSAGE = generate_text("passage", 50)
LONG = generate_text("long", 1_300)


def get_word_positions(rows) -> dict[int, set[int]]:
    positions = defaultdict(set)
    for row in rows:
        positions[row.doc_id].update(range(row.start, row.end))
    return positions


@given(
    st.lists(st.lists(st.integers(1, 6), max_size=40), max_size=4), st.integers(1, 8)
)
def test_each_subsequence_maps_to_one_compact_window_with_its_min_hash(rows, width):
    hashes = mix64(np.array([value for row in rows for value in row], np.uint64))
    bounds = lengths_to_bounds(np.array(list(map(len, rows)), int))
    actual = [
        (start, end, hashes[min_pos])
        for low, min_pos, high in compact_windows(hashes, bounds, width).T
        for start in range(low, min_pos + 1)
        for end in range(max(min_pos + 1, start + width), high + 1)
    ]
    expected = [
        (start, end, hashes[start:end].min())
        for low, high in zip(bounds, bounds[1:])
        for start in range(low, high)
        for end in range(start + width, high + 1)
    ]
    assert sorted(actual) == expected


def test_finds_similar_passages_with_high_recall_and_no_false_positives(spark):
    texts = {n: generate_text(n, 110) for n in range(8)}
    for n in range(8):
        words = texts[n].split()
        edited = (
            with_word_replaced(texts[n], 30, 82)
            if n % 2
            else " ".join([*words[:45], "new", *words[45:]])
        )
        texts[10 + n] = (
            f"{generate_text(-n - 1, 9)} {edited}\n{generate_text(-n - 50, 9)}"
        )
    texts[20] = with_word_replaced(texts[0], *range(0, 110, 12))
    texts[21] = (
        f"{generate_text(21, 30)} {' '.join(texts[1].split()[:44])} {generate_text(22, 30)}"
    )

    rows = find_duplicate_passages(corpus(spark, texts)).collect()
    actual = get_word_positions(rows)
    similar = by_hand.find_similar_word_positions(texts, 50, 5, 0.8)
    assert {(row.doc_id, row.source_id) for row in rows} == {
        (10 + n, n) for n in range(8)
    }
    assert all(
        actual[doc_id] <= similar[doc_id] & set(range(9, 120)) for doc_id in texts
    )
    assert sum(map(len, actual.values())) >= 0.95 * 8 * 110


def test_finds_all_exact_duplicates_despite_high_frequency_shingles(spark):
    words = PASSAGE.split()
    excerpts = [" ".join(words[start : start + 20]) for start in (0, 15, 30)] * 5
    texts = {
        n: f"{generate_text(n, 40)} {excerpt} {generate_text(-n - 1, 40)}"
        for n, excerpt in enumerate(excerpts)
    }
    texts |= {
        100 + n: f"{generate_text(100 + n, n)} {PASSAGE} {generate_text(-100 - n, 5)}"
        for n in range(40)
    }
    texts |= {
        200: "echo " * 3_000,
        201: "x " + "ECHO " * 70,
        202: LONG,
        203: f"{generate_text(203, 500)} {LONG}",
    }
    expected = {
        doc_id: positions
        for doc_id, positions in by_hand.find_verbatim_word_positions(texts, 50).items()
        if positions
    }
    assert (
        get_word_positions(find_duplicate_passages(corpus(spark, texts)).collect())
        == expected
    )


def test_finds_near_duplicates_despite_high_frequency_shingles(spark):
    originals = [generate_text(f"original {n}", 70) for n in range(10)]
    texts = {}
    for n, original in enumerate(originals):
        excerpts = [
            " ".join(original.split()[start : start + 20]) for start in range(0, 61, 15)
        ] * 5
        texts |= {
            100 * n
            + k: f"{generate_text((n, k), 40)} {excerpt} {generate_text((k, n, 0), 40)}"
            for k, excerpt in enumerate(excerpts)
        }
        texts |= {2_000 + n: original, 3_000 + n: with_word_replaced(original, 35)}
    rows = find_duplicate_passages(corpus(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in rows} == {
        (3_000 + n, 2_000 + n) for n in range(10)
    }


def test_finds_only_matching_source_among_many_below_threshold_candidates(spark):
    texts, expected = {}, set()
    for n in range(6):
        words = generate_text(f"template {n}", 50).split()

        def render_template(*replacements: tuple[int, str]) -> str:
            return " ".join(
                dict(replacements).get(pos, word) for pos, word in enumerate(words)
            )

        # Each variant differs from the template by two words; together they make every template shingle frequent.
        for k in range(90):
            first, second = ((8, 30), (14, 36), (20, 42))[k % 3]
            texts[1_000 * n + k] = render_template(
                (first, f"left{k}"), (second, f"right{k}")
            )
        texts |= {
            1_000 * n + 500: render_template((25, "changed")),
            1_000 * n + 501: render_template(),
        }
        expected.add((1_000 * n + 501, 1_000 * n + 500, 0, 50))
    assert (
        set(map(tuple, find_duplicate_passages(corpus(spark, texts)).collect()))
        == expected
    )


def make_edited_copies(
    cases: list[tuple[int, tuple[int, ...]]], n_quotes: int
) -> dict[int, str]:
    """Build an original and an edited copy for each (word count, edit positions) case.

    The edited passage starts at word 20. Each pair is preceded by ``n_quotes`` documents per excerpt of the original.
    """
    texts = {}
    for n, (n_words, edit_positions) in enumerate(cases):
        original = generate_text(f"original {n}", n_words)
        for start in list(range(0, n_words, 15)) * n_quotes:
            excerpt = " ".join(original.split()[start : start + 20])
            texts[len(texts)] = (
                f"{generate_text((len(texts), 0), 16)} {excerpt} {generate_text((len(texts), 1), 25)}"
            )
        texts[10_000 + n] = (
            f"{generate_text((n, 2), 7)} {original} {generate_text((n, 3), 30)}"
        )
        texts[20_000 + n] = (
            f"{generate_text((n, 4), 20)} {with_word_replaced(original, *edit_positions)} {generate_text((n, 5), 20)}"
        )
    return texts


def with_random_edits(
    rng: random.Random, values: list[int], n_values: int
) -> list[int]:
    values = list(values)
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(values))
        values[pos : pos + rng.randint(0, 2)] = rng.choices(
            range(n_values), k=rng.randint(0, 3)
        )
    rotation = rng.choice([0, rng.randint(0, len(values))])
    return values[rotation:] + values[:rotation]


@pytest.mark.parametrize("n_quotes", [0, 12])
def test_finds_long_passage_when_fifty_word_windows_are_below_threshold(
    spark, n_quotes
):
    cases = [
        (60, (29, 30)),
        (80, (39, 40)),
        (1_200, (*range(485, 500), *range(1_000, 1_010))),
    ]
    rows = find_duplicate_passages(
        corpus(spark, make_edited_copies(cases, n_quotes))
    ).collect()
    assert set(map(tuple, rows)) == {
        (20_000 + n, 10_000 + n, 20, 20 + size) for n, (size, _) in enumerate(cases)
    }


def test_branch_and_bound_matches_brute_force():
    for seed in range(400):
        rng = random.Random(seed)
        width, similarity, n_values = (
            rng.randint(1, 8),
            rng.choice([0.6, 0.8, 0.8, 1]),
            rng.choice([5, 15, 500]),
        )
        base = rng.choices(range(n_values), k=rng.randint(16, 20))
        target, source = (with_random_edits(rng, base, n_values) for _ in range(2))
        spans = find_similar_spans(
            np.array(target),
            np.array(source),
            np.zeros(len(target), bool),
            width,
            similarity,
        )
        actual = {pos for span in spans for pos in range(span.start, span.stop)}
        assert actual == by_hand.find_similar_shingle_positions(
            target, source, width, similarity
        ), seed


@pytest.mark.parametrize("n_quotes", [0, 12])
def test_finds_passage_with_edits_near_boundary_and_excludes_surrounding_words(
    spark, n_quotes
):
    cases = [
        (100, (49, 50)),
        (151, (49, 50, 100, 101)),
        (52, (3,)),
        (52, (48,)),
        (50, (0, 49)),
    ]
    spans = [(20, 120), (20, 171), (24, 72), (20, 68), (21, 69)]
    rows = find_duplicate_passages(
        corpus(spark, make_edited_copies(cases, n_quotes))
    ).collect()
    assert set(map(tuple, rows)) == {
        (20_000 + n, 10_000 + n, *span) for n, span in enumerate(spans)
    }


def test_exact_search_matches_brute_force(spark):
    rng, texts, expected = random.Random(0), {}, {}
    for cluster_id in range(12):
        n_values = (12, 500)[cluster_id % 2]
        base = rng.choices(range(n_values), k=20)
        variants = [with_random_edits(rng, base, n_values) for _ in range(5)]
        for n, variant in enumerate(variants):
            doc_id = 10 * cluster_id + n
            expected[doc_id] = set().union(
                *(
                    by_hand.find_similar_shingle_positions(variant, source, 9, 0.8)
                    for source in variants[:n]
                )
            )
            # The extra copies with higher IDs make every min-hash a high-frequency key.
            texts |= {
                1_000 * copy
                + doc_id: " ".join(f"{cluster_id}w{word}" for word in variant)
                for copy in range(5)
            }
    actual = get_word_positions(
        find_duplicate_passages(
            corpus(spark, texts), PassageSearchConfig(passage_words=9, shingle_words=1)
        ).collect()
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected


def test_alignment_bounds_similar_spans_and_is_exact_without_repeats():
    for seed in range(600):
        rng = random.Random(seed)
        width = rng.randint(1, 14)
        similarity = rng.choice([0.6, 0.8, 0.8, 1])
        if is_sorted_unique := seed % 3 == 0:
            target, source = (
                [value for value in range(60) if rng.random() < 0.85] for _ in range(2)
            )
        else:
            n_values = rng.choice([15, 300, 3_000])
            base = rng.choices(range(n_values), k=rng.randint(25, 60))
            target, source = (with_random_edits(rng, base, n_values) for _ in range(2))
        spans = find_similar_spans(
            np.array(target),
            np.array(source),
            np.zeros(len(target), bool),
            width,
            similarity,
        )
        similar = {
            len(source) + pos for span in spans for pos in range(span.start, span.stop)
        }

        sizes = np.array([len(source), len(target)])
        alignment_inputs = (
            previous_occurrence_indices(np.array(source + target)),
            lengths_to_bounds(sizes),
            np.repeat([False, True], sizes),
        )
        starts, ends, is_candidate = find_aligned_spans(
            *alignment_inputs, width, similarity
        )
        confirmed = set(concat_ranges(starts, ends - starts))
        candidates = set(np.flatnonzero(is_candidate))
        assert confirmed <= similar <= candidates, seed
        assert confirmed == candidates or not is_sorted_unique, seed


def test_vectorized_xxh64_matches_reference():
    data = random.Random(0).randbytes(500)
    starts, lengths = np.mgrid[:300, :140].reshape(2, -1)
    expected = [
        xxh64_intdigest(data[start : start + length], 42)
        for start, length in zip(starts, lengths)
    ]
    assert (
        xxh64(np.frombuffer(data, np.uint8), starts, starts + lengths, 42).tolist()
        == expected
    )


def test_common_phrase_does_not_materialize_a_row_per_surrounding_word(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df, directory):
        materialized = materialize(df, directory)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr("pipekit.llm.corpus.materialize", materialize_spy)
    texts = {
        n: f"{generate_text(n, 150)} {generate_text('phrase', 25)} {generate_text(-n - 1, 150)}"
        for n in range(200)
    }
    texts[500] = with_word_replaced(texts[199], 100, 101)
    assert list(
        map(tuple, find_duplicate_passages(corpus(spark, texts)).collect())
    ) == [(500, 199, 0, 325)]
    assert sum(row_counts) < 20 * len(texts)


def make_near_duplicate(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1, 3])] = generate_text(
            rng.random(), rng.choice([0, 1, 1, 2])
        ).split()
    return words


def test_avoids_all_pairs_comparison_of_near_duplicates(spark, monkeypatch):
    pair_counts = []

    def materialize_spy(df, directory):
        materialized = materialize(df, directory)
        if {"doc_id", "source_id"} <= set(materialized.columns):
            pair_counts.append(
                materialized.select("doc_id", "source_id").distinct().count()
            )
        return materialized

    monkeypatch.setattr("pipekit.llm.corpus.materialize", materialize_spy)
    rng = random.Random(0)
    words = generate_text("original", 150).split()
    texts = {n: " ".join(make_near_duplicate(rng, words, n % 10)) for n in range(800)}
    actual = get_word_positions(find_duplicate_passages(corpus(spark, texts)).collect())
    assert all(
        positions <= actual[doc_id]
        for doc_id, positions in by_hand.find_verbatim_word_positions(texts, 50).items()
    )
    assert max(pair_counts) < 20 * len(texts)


def test_finds_shortened_copy_as_only_source_among_many_near_duplicates(spark):
    texts, expected = {}, set()
    for n in range(6):
        words = generate_text(f"template {n}", 80 + n).split()
        texts |= {
            1_000 * n + k: with_word_replaced(" ".join(words), k - 1) for k in range(60)
        }
        texts[1_000 * n + 500] = " ".join(words[:30] + words[-30:])
        texts[1_000 * n + 501] = " ".join([*words[:30], "new", *words[-30:]])
        expected.add((1_000 * n + 501, 1_000 * n + 500, 0, 61))
    rows = (
        find_duplicate_passages(corpus(spark, texts))
        .filter("doc_id % 1000 >= 500")
        .collect()
    )
    assert set(map(tuple, rows)) == expected


def test_search_with_near_duplicate_representatives_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("pipekit.llm.passages._HOLDERS_TRIED_FIRST", 1)
    rng, texts, expected = random.Random(0), {}, {}
    for cluster_id in range(24):
        values = rng.choices(range(14), k=20) if cluster_id % 4 == 0 else range(20)
        base = [f"{cluster_id}w{value}" for value in values]
        variants = [
            make_near_duplicate(rng, base, 0 if n == 2 else rng.randint(1, 4))
            for n in range(14)
        ]
        for n, variant in enumerate(variants):
            doc_id = 100 * cluster_id + n
            expected[doc_id] = set().union(
                *(
                    by_hand.find_similar_shingle_positions(variant, source, 9, 0.8)
                    for source in variants[:n]
                )
            )
            # The extra copies with higher IDs make every min-hash a high-frequency key.
            texts |= {10_000 * copy + doc_id: " ".join(variant) for copy in range(3)}
    config = PassageSearchConfig(
        passage_words=9, shingle_words=1, min_agreeing=6, n_holders=1
    )
    actual = get_word_positions(
        find_duplicate_passages(corpus(spark, texts), config).collect()
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected


def test_result_is_independent_of_partitioning_and_batching(spark, monkeypatch):
    documents = corpus(
        spark,
        {
            n: with_word_replaced(generate_text(n % 4, 200), 20 + 5 * n, 21 + 5 * n)
            for n in range(32)
        },
    )
    baseline = sorted(find_duplicate_passages(documents.coalesce(1)).collect())
    assert get_word_positions(baseline) == {n: set(range(200)) for n in range(4, 32)}
    monkeypatch.setattr("pipekit.llm.passages._MIN_SHINGLES_PER_WAVE", 1)
    assert (
        sorted(find_duplicate_passages(documents.repartition(7)).collect()) == baseline
    )


@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(1, 8))
def test_sliding_window_distinct_counts_match_brute_force(values, width):
    expected = [
        len(set(values[start : start + width]))
        for start in range(len(values) - width + 1)
    ]
    assert (
        distinct_counts(np.array(values), width)[: len(expected)].tolist() == expected
    )


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark):
    texts = {
        1: PASSAGE,
        2: f"\n Before  {PASSAGE}\n\nbetween\t{PASSAGE} after. ",
        3: PASSAGE,
        **EDGE_CASE_TEXTS,
    }
    result = remove_duplicate_passages(
        with_edge_case_rows(corpus(spark, texts), 1, PASSAGE)
    )
    rows = result.collect()
    changed = {
        row.doc_id: (row.text, row.removed, row.source_ids)
        for row in rows
        if row.removed
    }
    assert changed == {
        2: ("\n Before  between\tafter. ", [(1, 51), (52, 102)], [1]),
        3: ("", [(0, 50)], [1, 2]),
    }
    unchanged = [(1, PASSAGE), *EDGE_CASE_TEXTS.items(), (None, PASSAGE), (None, None)]
    assert sorted((row[:2] for row in rows if not row.removed), key=repr) == sorted(
        unchanged, key=repr
    )
    assert_conflicting_columns_preserved(result, rows)


def test_empty_corpus_returns_no_rows_and_invalid_config_raises(spark):
    assert remove_duplicate_passages(corpus(spark, {})).collect() == []
    with pytest.raises(ValueError):
        PassageSearchConfig(min_agreeing=7)
