"""All people, social security numbers, secrets and damaged lines here are made up for the tests."""

import hashlib
import hmac
from pathlib import Path

import pytest

from pipekit.analytics.people import (
    PERSON_SCHEMA,
    validate_export_lines,
    line_batch_keys,
)
from pipekit.jobs import records
from pipekit.operators.tokenization import HmacTokenizer, tokenize
from pipekit.plans.records import SECRET_SETTING, SECRET_VARIABLE, session_tokenizer
from pipekit.session import session_settings
from pipekit.sources.files import FORMATS, read_files, write_files
from pipekit.sources.schemas import schema_as_json
from tests.support import assert_rows

LINE_SCHEMA = "file_id bigint, line_no bigint, file_format string, line_text string"
TOKENIZER = HmacTokenizer(["ssn"], b"made-up secret")


def make_rejecting_tokenizer(*rejected_ssns):
    def tokenizer(request):
        if any(record["ssn"] in rejected_ssns for record in request["data"]):
            request["data"][0]["ssn"] = "scribbled over"
            raise ValueError("bad ssn")
        return {
            "data": [
                record | {"ssn": f"token {record['ssn']}"} for record in request["data"]
            ]
        }

    return tokenizer


@pytest.fixture
def schema_file(path):
    Path(path("schema.json")).write_text(schema_as_json(PERSON_SCHEMA))
    return path("schema.json")


@pytest.fixture
def checked(frame):
    lines = [(1, n, "CSV", f"{n},Ann,") for n in range(1, 6)] + [
        (1, 6, "XML", "6,Ann,"),
        (2, 1, "CSV", "7,Ann,"),
    ]
    return validate_export_lines(frame(LINE_SCHEMA, lines).repartition(3))


def test_tokens_are_hmac_sha256_digests():
    assert (
        TOKENIZER.token("é")
        == hmac.new(b"made-up secret", "é".encode(), hashlib.sha256).hexdigest()
    )
    assert TOKENIZER({"data": [{"ssn": None, "n": 1}]}) == {
        "data": [{"ssn": None, "n": 1}]
    }
    assert "secret" not in repr(TOKENIZER)
    with pytest.raises(ValueError, match="needs a secret"):
        HmacTokenizer(["ssn"], b"")


@pytest.mark.parametrize("output_format", FORMATS)
@pytest.mark.parametrize("input_format", FORMATS)
def test_converts_between_all_formats(
    spark, frame, path, stored, schema_file, input_format, output_format
):
    people = [
        ("007", ' A, "B" ', None),
        ("007", "Ö", ""),
        ("", "C", "D"),
        (None, "E", "F"),
    ]
    write_files(frame(PERSON_SCHEMA.toNullable(), people), path("in"), input_format)
    io_args = path("in/part-*"), input_format, path("out"), output_format, path("dead")
    assert records.convert_files(
        spark, schema_file, *io_args, TOKENIZER, csv_header=True
    ) == (3, 1)
    expected = [(TOKENIZER.token(ssn), *names) for ssn, *names in people[:3]]
    assert_rows(read_files(spark, path("out"), output_format, PERSON_SCHEMA), expected)
    assert_rows(
        stored("dead").select("reason", "record.firstname"), [("missing_ssn", "E")]
    )


def test_returns_both_counts_when_schema_cannot_reject_rows(spark, path):
    Path(path("schema.json")).write_text(
        '{"fields": [{"name": "id", "type": "INTEGER"}]}'
    )
    spark.range(3).write.parquet(path("in"))
    io_args = path("in"), "PARQUET", path("out"), "JSON", path("dead")
    assert records.convert_files(spark, path("schema.json"), *io_args) == (3, 0)


def test_invalid_arguments_raise_before_any_write(
    spark, checked, tmp_path, path, schema_file
):
    with pytest.raises(ValueError, match="Unknown format"):
        records.convert_files(
            spark, schema_file, path("in"), "CSV", path("out"), "XML", path("dead")
        )
    with pytest.raises(FileExistsError):
        records.write_validated_rows(checked, str(tmp_path), "JSON", path("dead"))
    assert [file.name for file in tmp_path.iterdir()] == ["schema.json"]


def test_validation_reports_first_matching_rejection_reason(frame):
    expected_reasons = {
        ("JSON", '{"lastname": "A"}'): "missing_ssn",
        ("JSON", '{"ssn": "", "firstname": ""}'): None,
        ("JSON", '{"ssn": 1}'): "malformed",
        ("JSON", "1,A,B"): "malformed",
        ("CSV", "1,,B"): "missing_firstname",
        ("csv", "1,A,B"): "malformed",
    }
    lines_df = frame(
        LINE_SCHEMA, [(1, n, *line) for n, line in enumerate(expected_reasons)]
    )
    assert [row.reason for row in validate_export_lines(lines_df).collect()] == list(
        expected_reasons.values()
    )


@pytest.mark.parametrize("bundle_rows", ["1", "3", "10000"])
def test_batches_exclude_invalid_records_and_respect_size_limit(
    spark, checked, bundle_rows
):
    def echo_batch_size(request):
        return {
            "data": [
                record | {"ssn": str(len(request["data"]))}
                for record in request["data"]
            ]
        }

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": bundle_rows}
    ):
        sizes_df = tokenize(checked.coalesce(1), echo_batch_size, batch_size=4).select(
            "record.ssn"
        )
        assert_rows(sizes_df, zip([*"444422", None]))
        sizes_df = tokenize(
            checked, echo_batch_size, batch_by=line_batch_keys(3)
        ).select("record.ssn")
        assert_rows(sizes_df, zip([*"333221", None]))


@pytest.mark.parametrize(
    "reply",
    [
        None,
        {"data": []},
        {"data": [{}]},
        {"data": [dict.fromkeys(PERSON_SCHEMA.names, 1)]},
    ],
)
def test_invalid_tokenizer_response_fails_batch_but_not_job(checked, reply):
    result_df = tokenize(checked, lambda request: reply, batch_size=1)
    assert_rows(
        result_df.groupBy("reason").count(), [("tokenizer_failed", 6), ("malformed", 1)]
    )


def test_failed_batches_are_dead_lettered_and_replay_is_idempotent(
    spark, checked, path, stored
):
    records.write_validated_rows(
        checked,
        path("out"),
        "PARQUET",
        path("dead"),
        make_rejecting_tokenizer("2"),
        batch_by=line_batch_keys(3),
    )
    failed_rows = stored("dead").filter("reason = 'tokenizer_failed'").collect()
    assert sorted(row.record.ssn for row in failed_rows) == ["1", "2", "3"]
    assert all(
        row.error_message == "bad ssn" and "ValueError: bad ssn" in row.stacktrace
        for row in failed_rows
    )

    for tokenizer in (make_rejecting_tokenizer("2"), make_rejecting_tokenizer()):
        records.replay_dead_letters(
            spark, path("dead"), path("out"), "PARQUET", path("remaining"), tokenizer
        )
        assert_rows(stored("out").select("ssn"), [(f"token {n}",) for n in "13457"])
        assert_rows(
            stored("remaining").select("line_no", "reason"),
            [(2, "tokenizer_failed"), (6, "malformed")],
        )

    records.replay_dead_letters(
        spark,
        path("remaining"),
        path("out"),
        "PARQUET",
        path("hopeless"),
        make_rejecting_tokenizer(),
    )
    assert_rows(stored("out").select("ssn"), [(f"token {n}",) for n in "123457"])
    assert_rows(stored("hopeless").select("payload"), [("6,Ann,",)])


def test_upsert_handles_out_of_order_and_duplicate_deliveries(
    spark, frame, path, stored
):
    deliveries = {
        "later": [
            (2, 1, "CSV", "1,New,Name"),
            (2, 2, "CSV", "1,Newest,"),
            (2, 3, "CSV", "cut"),
        ],
        "earlier": [
            (1, 9, "JSON", '{"ssn": "1", "firstname": "Old", "lastname": "Name"}'),
            (1, 10, "CSV", "2,B,C"),
        ],
    }
    for name in ("later", "earlier", "later"):
        records.upsert_people(
            frame(LINE_SCHEMA, deliveries[name]),
            path("people"),
            path("dead"),
            TOKENIZER,
        )
    expected = [
        (TOKENIZER.token("1"), "Newest", None, 2, 2, 3),
        (TOKENIZER.token("2"), "B", "C", 1, 10, 1),
    ]
    assert_rows(records.people_table(spark, path("people")).read(), expected)
    assert_rows(stored("dead").select("payload"), [("cut",)])


def test_files_are_deduplicated_across_source_directories(spark, feed, path, stored):
    delivery = feed(LINE_SCHEMA, "monday")
    redelivery = feed(LINE_SCHEMA, "tuesday")
    for source in (delivery, redelivery):
        source.publish((1, 1, "CSV", "1,Ann,"), (5, 1, "CSV", "cut"))
        for source_path in (source.address, f"file:{source.address}/"):
            records.apply_delivery(
                spark, source_path, path("people"), path("dead"), TOKENIZER
            )
    assert_rows(
        records.people_table(spark, path("people")).read(),
        [(TOKENIZER.token("1"), "Ann", None, 1, 1, 1)],
    )

    for file_id in (2, 3, 4):
        delivery.publish((file_id, 1, "CSV", "1,Anna,"))
        records.apply_delivery(
            spark, delivery.address, path("people"), path("dead"), TOKENIZER
        )
    assert_rows(
        records.people_table(spark, path("people")).read(),
        [(TOKENIZER.token("1"), "Anna", None, 4, 1, 4)],
    )
    assert_rows(stored("dead").select("payload"), [("cut",)])


def test_session_tokenizer_requires_secret(spark, monkeypatch):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with session_settings(spark, {SECRET_SETTING: ""}):
        with pytest.raises(ValueError, match="needs a secret"):
            session_tokenizer(spark, "ssn")
        # Dummy secret for this test only.
        monkeypatch.setenv(SECRET_VARIABLE, "from the environment")
        assert session_tokenizer(spark, "ssn").secret == b"from the environment"
