"""Helpers shared by the tests."""

import math
import os
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import batched
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from pipekit.functions.columns import as_type
from pipekit.plans.records import SECRET_SETTING
from pipekit.plans.tables import SCHEMAS, table_path
from pipekit.session import build_session, single_machine_settings

START = datetime(2025, 6, 13, 18)
START_EPOCH_SECONDS = 1_749_837_600


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_local_session(shared_folder: Path) -> SparkSession:
    """Create a local session, deliberately in a non-UTC time zone that observes daylight saving time."""
    settings = {
        **single_machine_settings(cores=8),
        "spark.checkpoint.dir": str(shared_folder),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(shared_folder / "warehouse"),
        SECRET_SETTING: "made up for the tests",
    }
    spark = build_session("tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result_df.schema.simpleString() == expected_schema
    ), f"{result_df.schema.simpleString()} != {expected_schema}"
    assert_rows(result_df, zip(*(column.to_pylist() for column in expected.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def generate_skewed_events(seed: int) -> list[tuple]:
    """Generate (key, timestamp, id) rows with a hot key, tied timestamps, duplicates, nulls and varying gaps."""
    rng = random.Random(seed)
    offset_seconds = 0
    events = []
    for index in range(400):
        offset_seconds += rng.choice([0, 0, 0, 1, 1, 2, 5, 10])
        event = (
            rng.choice(["hot"] * 6 + ["a", "a", "", None]),
            at(offset_seconds),
            1_000 - index,
        )
        events += [event] * rng.choice([1] * 30 + [2, 25])
    return [*events, ("hot", None, 0)]


def compute_expected_sessions(
    events: list[tuple], gap_seconds: int
) -> list[list[tuple]]:
    """Group (key, timestamp, id) rows into one list per session, skipping rows that contain nulls."""
    sessions = []
    for event in sorted(event for event in events if None not in event):
        previous = sessions[-1][-1] if sessions else None
        if (
            previous
            and previous[0] == event[0]
            and (event[1] - previous[1]).total_seconds() < gap_seconds
        ):
            sessions[-1].append(event)
        else:
            sessions.append([event])
    return sessions


def compute_expected_panes(
    events: list[tuple], pane_size: int, gap_seconds: int
) -> list[tuple]:
    """Return the key, session start, index, completeness flag and event ids of each pane."""
    return [
        (*session[0][:2], index, len(pane) == pane_size, [event[2] for event in pane])
        for session in compute_expected_sessions(events, gap_seconds)
        for index, pane in enumerate(batched(session, pane_size))
    ]


class FolderTopic:
    """A directory-backed topic that tests publish to, one Parquet file at a time."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir(parents=True)
        self.address = str(folder)
        self._schema = to_arrow_schema(as_type(schema))
        self._n_files = 0

    def publish(self, *rows: tuple | dict) -> None:
        """Write the rows to a new file. Tuples fill the leading columns; dicts fill columns by name."""
        records = [
            row if isinstance(row, dict) else dict(zip(self._schema.names, row))
            for row in rows
        ]
        path = f"{self.address}/{self._n_files:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, self._schema), path)
        self._n_files += 1
        os.utime(path, (1_700_000_000 + self._n_files,) * 2)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write the given tables to ``folder`` and return its path. Rows use the ``FolderTopic.publish`` format."""
    for name, rows in tables.items():
        FolderTopic(Path(table_path(str(folder), name)), SCHEMAS[name]).publish(*rows)
    return str(folder)


def _sort_key(value) -> str:
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
