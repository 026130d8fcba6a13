import random

import pytest

from pipekit.llm.lines import remove_duplicate_lines, find_duplicate_lines
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows


def apply_random_edit(line: str, rng: random.Random) -> str:
    pos = rng.choice(
        [0, len(line) // 2, len(line) - 1, len(line), rng.randrange(len(line) + 1)]
    )
    return (
        line[:pos] + rng.choice(["", "a", "b", "😀"]) + line[pos + rng.randrange(2) :]
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 9), (2, 4)])
def test_find_duplicate_lines_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("ab é", k=length)) for length in range(1, 40)]
    for _ in range(360):
        lines.append(apply_random_edit(apply_random_edit(rng.choice(lines), rng), rng))
    rng.shuffle(lines)
    texts = {50 - n: "\n".join(lines[n::40]) for n in range(40)}
    expected = by_hand.find_repeated_lines(texts, max_edits, min_chars)
    assert_rows(
        find_duplicate_lines(corpus(spark, texts), max_edits, min_chars), expected
    )


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    footer = "Page 1 of the annual report"
    long_line = generate_text("long", 30_000)
    texts = {
        1: f"Yes.\n\n{footer}\n\nYes.\nYet.",
        2: f"{footer.replace('1', '2')}\nOwn words\n{footer.replace('1', '23')}!\n",
        3: footer,
        4: long_line,
        5: f"first\n{long_line[:90_000]}x{long_line[90_000:]}\nlast",
        6: "=" * 100_000,
        7: "=" * 100_001,
        **EDGE_CASE_TEXTS,
    }
    result = remove_duplicate_lines(
        with_edge_case_rows(corpus(spark, texts), 1, texts[1])
    )
    rows = result.collect()
    changed = {
        row.doc_id: (row.text, row.n_lines, row.n_removed)
        for row in rows
        if row.n_removed
    }
    assert changed == {
        1: (f"Yes.\n\n{footer}\n\nYet.", 6, 1),
        2: ("Own words\nPage 23 of the annual report!\n", 4, 1),
        3: ("", 1, 1),
        5: ("first\nlast", 3, 1),
        7: ("", 1, 1),
    }
    unchanged = [
        (4, long_line),
        (6, texts[6]),
        *EDGE_CASE_TEXTS.items(),
        (None, texts[1]),
        (None, None),
    ]
    assert_rows([row[:2] for row in rows if not row.n_removed], unchanged)
    assert_conflicting_columns_preserved(result, rows)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_lines(corpus(spark, {})).collect() == []
