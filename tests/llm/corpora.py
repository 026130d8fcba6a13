"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.sources.tables import create_literal_df

SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "start",
    "end",
    "line",
    "count",
    "key",
    "found",
    "node",
    "spans",
    "words",
    "row",
    "label",
    "a.b",
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` words of random letters. Each seed produces a distinct text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def with_word_replaced(text: str, *positions: int) -> str:
    return " ".join(
        f"other{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = {
    -5: None,
    900: "",
    901: " \t\r\n\x0b\x0c\n",
    902: "One",
    903: "ÀB c d \x00 é 😀 ß İ\x1c <|endoftext|> it's 12.5",
    2**40: None,
}


def corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_literal_df(spark, texts.items(), SCHEMA)


def with_edge_case_rows(documents_df: DataFrame, doc_id: int, text: str) -> DataFrame:
    """Add a duplicate row, a truncated text with the same ID, two rows with null IDs, and conflicting columns."""
    rows = [(doc_id, text), (doc_id, text[:3]), (None, text), (None, None)]
    edge_cases_df = create_literal_df(documents_df.sparkSession, rows, SCHEMA)
    return documents_df.union(edge_cases_df).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame, rows: list) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
