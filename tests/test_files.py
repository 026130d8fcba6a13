import bz2
import gzip
import math
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pipekit.operators.validation import get_valid_records, rejected
from pipekit.session import session_settings
from pipekit.sources import commits
from pipekit.sources.files import FORMATS, load_files, read_files, write_files
from pipekit.sources.schemas import (
    parse_compact_schema,
    parse_json_schema,
    schema_as_json,
)
from pipekit.sources.shards import write_shards
from tests.support import assert_rows

SCHEMA = parse_compact_schema(
    "s:STRING,id:INTEGER:REQUIRED,x:FLOAT,t:TIMESTAMP,d:DATE,b:BOOL,m:NUMERIC,y:BYTES"
)
TEXTS = [
    None,
    "",
    '""',
    " a ",
    "a\nb",
    "a\r\nb",
    "\r",
    '"',
    "\\",
    "#x",
    "\0",
    "a,b",
    "﻿x",
    "\\N",
    "null",
    "é😀",
]
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)
ROWS = [
    (
        "all",
        2**63 - 1,
        0.1 + 0.2,
        DST_GAP_TIMESTAMP,
        date(1969, 1, 2),
        True,
        Decimal("1e-9"),
        b"\xff" * 99,
    ),
    (
        "tiny",
        -(2**63),
        5e-324,
        datetime(1969, 12, 31, 23, 59, 59),
        None,
        False,
        Decimal(0),
        b"",
    ),
    *((text, n, None, None, None, None, None, None) for n, text in enumerate(TEXTS)),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_every_format_round_trips_exactly(spark, frame, path, file_format):
    write_files(frame(SCHEMA, ROWS), path("out"), file_format)
    assert set(read_files(spark, path("out"), file_format, SCHEMA).collect()) == set(
        ROWS
    )
    assert set(
        get_valid_records(
            load_files(spark, path("out"), file_format, SCHEMA, csv_header=True)
        ).collect()
    ) == set(ROWS)


@pytest.mark.parametrize("file_format", FORMATS)
def test_non_finite_numbers_round_trip(spark, frame, path, file_format):
    df = frame(
        "id int, x double",
        enumerate([math.nan, math.inf, -math.inf, 1.7976931348623157e308]),
    )
    write_files(df, path("out"), file_format)
    assert_rows(read_files(spark, path("out"), file_format, df.schema), df)


@pytest.mark.parametrize("file_format", ["AVRO", "PARQUET"])
def test_timezone_aware_timestamps_load_as_utc(spark, frame, path, file_format):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    write_files(
        frame("extra int, t timestamp", [(1, timestamp.replace(tzinfo=UTC))]),
        path("in"),
        file_format,
    )
    loaded_df = load_files(
        spark,
        path("in"),
        file_format,
        parse_compact_schema("t:TIMESTAMP,absent:STRING"),
    )
    assert get_valid_records(loaded_df).collect() == [(timestamp, None)]


def test_csv_output_has_header_row(frame, tmp_path):
    write_files(
        frame("b int, a string", [(1, ""), (2, None)]).coalesce(1),
        str(tmp_path / "out"),
        "csv",
    )
    assert next(tmp_path.glob("out/*.csv")).read_text() == 'b,a\n1,""\n2,\n'


@pytest.mark.parametrize(
    ("file_format", "header", "content"),
    [
        ("JSON", False, '{"id":1}\r\n{"id":"x"}\n{"id":2\n{"s":"a"}\n'),
        ("CSV", False, "1,\r\nx,\n2\n,a\n"),
        ("CSV", True, "id,s\n1,\nx,\n2\n,a\n"),
    ],
)
def test_load_files_flags_invalid_records(
    spark, tmp_path, file_format, header, content
):
    # The malformed records are synthetic test data.
    (tmp_path / "input.txt").write_bytes(content.encode())
    schema = parse_compact_schema("id:INTEGER:REQUIRED,s:STRING")
    loaded_df = load_files(spark, f"{tmp_path}/*.txt", file_format, schema, header)
    dead_letters = rejected(loaded_df).collect()
    assert get_valid_records(loaded_df).collect() == [(1, None)]
    assert [record.reason for record in dead_letters] == [
        "malformed",
        "malformed",
        "missing_id",
    ]
    assert all(record.payload and record.error_message for record in dead_letters)
    assert all(record.source_file.endswith("input.txt") for record in dead_letters)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("file_format", "header", "lines"),
    [
        ("JSON", False, ['{"id":1,\r"s":"a\\rb"}', '{"id":2,"s":"c"}']),
        ("CSV", False, ["1,a\rb", "2,c"]),
        ("CSV", True, ["id,s", "1,a\rb", "2,c"]),
    ],
)
def test_bare_carriage_return_does_not_split_record(
    spark, tmp_path, file_format, header, lines, line_end
):
    (tmp_path / "input.txt").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    loaded_df = load_files(
        spark,
        f"{tmp_path}/*.txt",
        file_format,
        parse_compact_schema("id:INTEGER,s:STRING"),
        header,
    )
    assert (get_valid_records(loaded_df).collect(), loaded_df.count()) == (
        [(1, "a\rb"), (2, "c")],
        2,
    )


def test_csv_with_header_is_splittable_unless_multiline_is_enabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "id,s\n" + "".join(f"{n},text\n" for n in range(5_000))
    )
    (tmp_path / "tall.csv").write_text('id,s\n1,"a\nb"\n')
    schema = parse_compact_schema("id:INTEGER,s:STRING")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        valid_df = get_valid_records(
            load_files(spark, f"{tmp_path}/large.csv", "CSV", schema, csv_header=True)
        )
        partition_sizes = [
            row[1] for row in valid_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) > 3 and sum(partition_sizes) == 5_000
    assert get_valid_records(
        load_files(spark, f"{tmp_path}/tall.csv", "CSV", schema, True, True)
    ).collect() == [(1, "a\nb")]


@pytest.mark.parametrize(
    ("field", "text"),
    [
        ('"a\nb"', "a\nb"),
        ('"a"",\n""b"', 'a",\n"b'),
        ('"a,""b"""', 'a,"b"'),
        ('5" nail', '5" nail'),
    ],
)
def test_csv_is_read_as_single_partition_only_with_multiline_values(
    spark, tmp_path, field, text
):
    (tmp_path / "input.csv").write_text("id,s\n" + "0,text\n" * 5_000 + f"1,{field}\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        loaded_df = load_files(
            spark,
            f"{tmp_path}/input.csv",
            "CSV",
            parse_compact_schema("id:INTEGER,s:STRING"),
            True,
        )
        partition_sizes = [
            row[1]
            for row in loaded_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert get_valid_records(loaded_df).filter("id = 1").collect() == [(1, text)]
    assert sum(partition_sizes) == 5_001 and (len(partition_sizes) == 1) == (
        "\n" in text
    )


def test_schemas_round_trip_and_invalid_schemas_and_formats_are_rejected(spark, path):
    assert parse_json_schema(schema_as_json(SCHEMA)) == SCHEMA
    for invalid_schema in (
        "a:TEXT",
        "a",
        "a:STRING:REPEATED",
        "a:STRING,A:FLOAT",
        ":STRING",
    ):
        with pytest.raises(ValueError):
            parse_compact_schema(invalid_schema)
    for invalid_schema in ("[]", '{"fields": []}', '{"fields": [{"name": "a"}]}', "{"):
        with pytest.raises(ValueError):
            parse_json_schema(invalid_schema)
    with pytest.raises(ValueError, match="JSON, CSV, AVRO, PARQUET"):
        write_files(spark.range(1), path("out"), "XML")


def test_every_shard_has_header_even_when_empty(frame, tmp_path):
    paths = write_shards(
        frame("line string", [("é ",)]), str(tmp_path / "out"), ".txt", 3, "Header"
    )
    assert [Path(path).name for path in paths] == [
        f"out-0000{n}-of-00003.txt" for n in range(3)
    ]
    assert sorted(Path(path).read_text() for path in paths) == [
        "Header\n\n",
        "Header\n\n",
        "Header\n\né \n",
    ]
    assert sorted(map(str, tmp_path.glob("[!.]*"))) == paths


@pytest.mark.parametrize("newlines", [True, False])
@pytest.mark.parametrize(
    ("suffix", "unpack"),
    [
        ("", bytes),
        (".gz", gzip.decompress),
        (".bz2", bz2.decompress),
        (".deflate", zlib.decompress),
    ],
)
def test_compression_is_inferred_from_extension(frame, path, suffix, unpack, newlines):
    lines_df = frame("line string", [("é",), ("é",)])
    assert write_shards(
        lines_df, path("a b"), suffix, 5, "H", template="", newlines=newlines
    ) == [path("a b" + suffix)]
    assert unpack(Path(path("a b" + suffix)).read_bytes()).decode() == (
        "H\n\né\né\n" if newlines else "H\néé"
    )


@pytest.mark.parametrize(("n_shards", "n_files"), [(0, 1), (2, 2)])
def test_empty_input_still_writes_shards(frame, path, n_shards, n_files):
    paths = write_shards(frame("line string", []), path("out"), n_shards=n_shards)
    assert [Path(path).read_text() for path in paths] == [
        "no header was set!\n\n"
    ] * n_files


def test_shard_count_defaults_to_partition_count(spark, path):
    lines_df = spark.range(0, 9, 1, 3).select(F.col("id").cast("string"))
    assert write_shards(lines_df, path("out"), template="_S_NN") == [
        path(f"out_{n}_03") for n in range(3)
    ]


def test_failed_job_leaves_no_shards(spark, tmp_path):
    lines_df = spark.range(0, 9, 1, 3).select(
        F.when(F.col("id") == 8, F.raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        write_shards(lines_df, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out*"))


def test_interrupted_commit_is_completed_by_next_run(
    spark, tmp_path, path, monkeypatch
):
    lines_df = spark.range(9).select(F.col("id").cast("string"))
    original_move = commits.move

    def fail_on_second_shard(spark, source, target):
        if "00001-of" in target:
            raise OSError("connection lost")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(commits, "move", fail_on_second_shard)
        write_shards(lines_df, path("out"), n_shards=3, header="")
    assert len(list(tmp_path.glob("out*"))) < 3
    paths = write_shards(lines_df, path("out"), n_shards=3, header="")
    assert sorted("".join(Path(shard).read_text() for shard in paths).split()) == list(
        "012345678"
    )
    with pytest.raises(FileExistsError):
        write_shards(lines_df, path("out"), n_shards=3)


def test_existing_files_are_never_overwritten(frame, tmp_path):
    (tmp_path / "out-1").write_text("keep")
    with pytest.raises(FileExistsError):
        write_shards(
            frame("line string", [("a",)]),
            str(tmp_path / "out"),
            n_shards=2,
            template="-S",
        )
    assert [file.read_text() for file in tmp_path.glob("out*")] == ["keep"]
