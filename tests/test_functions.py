import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pipekit.functions import geo, numbers, text, time
from pipekit.functions.records import csv_record, json_field_types, json_record
from pipekit.sources.schemas import parse_compact_schema


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates a column expression and maps each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        results = (
            frame(f"v {data_type}", [(value,) for value in values])
            .select(expression("v"))
            .collect()
        )
        return dict(zip(values, (row[0] for row in results)))

    return evaluate_expression


def test_word_tokenization_uses_unicode_character_classes(evaluate):
    expected = {
        "vivía beauty's x² a_b": ["vivía", "beauty's", "x²", "a_b"],
        "éa it’s 🙂 Да,ΝΑΙ": ["e", "a", "it", "s", "Да", "ΝΑΙ"],
        " \t": [],
        None: None,
    }
    assert evaluate(text.words, expected) == expected


def test_sanitize_and_split(evaluate):
    expected = {
        "Mancha, ΟΔΟΣ.  a;B\tc!": ["mancha", "οδος", "", "ab\tc!"],
        "": [""],
        " ": ["", ""],
    }
    assert (
        evaluate(lambda v: text.split_on_space(text.sanitize(v)), expected) == expected
    )


def test_decode_utf8_returns_null_for_invalid_bytes(evaluate):
    # The invalid byte sequences are synthetic test data.
    expected = {
        "é\n".encode(): "é\n",
        b"": "",
        b"a\xc3": None,
        b"\xed\xa0\x80": None,
        b"\xc0\xaf": None,
        None: None,
    }
    assert evaluate(text.decode_utf8, expected, "binary") == expected


def test_label_count_decorates_counts_of_one_and_primes(evaluate):
    expected = {1: "✧･ﾟaﾟ･✧: 1", 2: "❀･ﾟ✧･ﾟaﾟ･✧ﾟ･❀: 2", 4: "a: 4"}
    assert (
        evaluate(lambda v: text.label_count(F.lit("a"), v), expected, "bigint")
        == expected
    )


def test_is_prime_matches_trial_division(evaluate):
    values = [*range(-2, 400), 1_000_003, 1_000_003**2, 4_294_967_311]
    expected = {
        n: n > 1 and all(n % d for d in range(2, math.isqrt(n) + 1)) for n in values
    }
    assert evaluate(numbers.is_prime, values, "bigint") == expected


def test_floor_division_is_exact(evaluate):
    values = [-61, -60, -1, 0, 59, 60, 2**62 + 1, 2**63 - 1, -(2**63)]
    assert evaluate(lambda v: numbers.floor_div(v, 60), values, "bigint") == {
        n: n // 60 for n in values
    }


def test_number_parsing_is_strict(evaluate):
    valid = {
        " 9.5 ": 9.5,
        "+1": 1.0,
        "6.5535E3": 6553.5,
        ".5": 0.5,
        "5.": 5.0,
        "-Infinity": -math.inf,
    }
    invalid = [
        "",
        "ERR",
        "61.2 bar",
        "1d",
        "inf",
        "nan",
        "0x10",
        "1e",
        "1\n",
        "\t1",
        "١",
    ]
    assert evaluate(numbers.parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
    assert math.isnan(evaluate(numbers.parse_number, ["NaN"])["NaN"])


def test_random_samples_are_deterministic_and_independent(spark):
    def generate_samples(n_partitions, seed):
        columns = [
            numbers.deterministic_uniform(seed, "a", "id"),
            numbers.deterministic_normal(seed, "b", "id"),
        ]
        return list(
            zip(*spark.range(0, 20_000, 1, n_partitions).select(*columns).collect())
        )

    uniform, normal = generate_samples(1, 7)
    assert generate_samples(5, 7) == [uniform, normal]
    assert abs(statistics.correlation(uniform, generate_samples(1, 8)[0])) < 0.03
    assert abs(statistics.correlation(uniform, normal)) < 0.03
    assert statistics.mean(uniform) == pytest.approx(0.5, abs=0.01)
    assert statistics.stdev(normal) == pytest.approx(1, abs=0.03)


def test_windows_align_to_epoch_regardless_of_timezone(evaluate):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 59, 999_999)
    expected = {
        dst_gap_ts: datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1): datetime(1970, 1, 1),
        None: None,
    }
    assert (
        evaluate(lambda v: time.window_start(v, 60), expected, "timestamp_ntz")
        == expected
    )
    assert (
        evaluate(time.iso_text, [dst_gap_ts], "timestamp_ntz")[dst_gap_ts]
        == "2025-03-09T02:30:59.999Z"
    )


def test_device_timestamps_require_timezone_and_valid_date(evaluate):
    expected_utc = datetime(2025, 6, 13, 18, 0, 2, 47_800)
    valid = [
        "2025-06-13T14:00:02.0478-04:00",
        "2025-06-13T18:00:02.047800Z",
        "2025-06-13T23:30:02.0478+05:30",
    ]
    invalid = [
        "2025-06-13T18:00:02",
        "2025-06-13 18:00:02Z",
        "2025-02-30T18:00:02Z",
        "2025-06-13T24:00:00Z",
        "2025-06-13T18:00:60Z",
        "2025-06-13T18:00:02.1234567Z",
        "2025-06-13T18:00:02+25:00",
        "2025-06-13T18:00:02+01:60",
        "2025-06-13T18:00:02Z\n",
        "0000-00-00T00:00:00Z",
        "",
        None,
    ]
    parsed = evaluate(
        lambda v: time.parse_zoned_time(v, time.DEVICE_TIME_PATTERN), valid + invalid
    )
    assert parsed == dict.fromkeys(valid, expected_utc) | dict.fromkeys(invalid)


def test_parses_short_and_long_iso_timestamp_formats(evaluate):
    inputs = [
        "2025-06-13T18:00Z",
        "2025-06-13T20:00+02",
        "2025-06-13T23:30:00+0530",
        "2025-06-13T18:00:00.000000999Z",
    ]
    assert evaluate(time.parse_zoned_time, inputs) == dict.fromkeys(
        inputs, datetime(2025, 6, 13, 18)
    )


def test_position_validation_and_great_circle_distance(frame):
    positions = [
        (1.0, 0.0),
        (-90.0, 180.0),
        (0.0, -0.0),
        (999.0, 1.0),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    valid_df = frame("lat double, lon double", positions).filter(
        geo.is_valid_position("lat", "lon")
    )
    distances_df = valid_df.select(
        geo.great_circle_km(F.lit(90.0), F.lit(0.0), F.col("lat"), F.col("lon"))
    )
    assert [row[0] for row in distances_df.collect()] == pytest.approx(
        [6371 * math.radians(89), 6371 * math.pi]
    )


def test_json_record_requires_single_valid_object_matching_schema(evaluate):
    # All documents, including the malformed ones, are synthetic test data.
    valid = {
        '{"s":"a","n":1,"d":2}': ("a", 1, 2.0),
        ' {"d": 1e2, "x": {"s": 1, "s": 2}, "n": null}\n': (None, None, 100.0),
        '{"s":"","n":-9223372036854775808}': ("", -(2**63), None),
        '{"s":"1","S":2}': ("1", None, None),
        '{"s":"\\u00f6 \\"q\\""}': ('ö "q"', None, None),
        '{"s":"{\\"s\\": true}"}\t': ('{"s": true}', None, None),
        "{}": (None, None, None),
    }
    invalid = [
        *(
            '{"s":1}',
            '{"s":true}',
            '{"s":{}}',
            '{"s":["a"]}',
            '{"n":2.0}',
            '{"n":"2"}',
            '{"n":""}',
        ),
        *(
            '{"n":9223372036854775808}',
            '{"d":"NaN"}',
            '{"d":NaN}',
            '{"d":"1.5"}',
            '{"x":01}',
            '{"x":"a\tb"}',
        ),
        *(
            '{"s":"a"} x',
            '{"s":"a"}}',
            "{}{}",
            "{},{}",
            '{}],"z":[{}',
            "{}]}",
            '{"s":"a",}',
            '{"s":"a',
        ),
        *(
            '{"s":1e999}',
            '{"s":-1e999}',
            '{"s":-0.0}',
            '{"s": 1.5E-3 }',
            '{"s":{"a":1,"a":2}}',
            "{}]",
            "{},0]",
        ),
        *("[{}]", "[]", "null", '"a"', "42", "", " ", "{'s':'a'}", "{s:1}", None),
    ]
    schema = parse_compact_schema("s:STRING,n:INTEGER,d:FLOAT")
    assert evaluate(
        lambda v: json_record(v, schema), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_json_record_requires_utf8_and_optionally_allows_single_quotes(evaluate):
    expected = {
        b"{'s':'a\"b'}": ('a"b',),
        b"{'s':None}": None,
        b"{'s':1}": None,
        b'{"x":"\xff"}': None,
    }
    assert (
        evaluate(
            lambda v: json_record(v, parse_compact_schema("s:STRING"), True),
            expected,
            "binary",
        )
        == expected
    )


def test_csv_record_enforces_strict_quoting_and_field_count(evaluate):
    long_field = 'x""' * 50_000
    valid = {
        "007, a ,": ("007", " a ", None),
        '"a,b","say ""hi""",""': ("a,b", 'say "hi"', None),
        ',,""""': (None, None, '"'),
        f'a,"{long_field}",c': ("a", 'x"' * 50_000, "c"),
    }
    invalid = [
        "",
        "a,b",
        "a,b,c,",
        'a"b,c,d',
        '"a"b,c,d',
        ' "a",b,c',
        'a,b,"c',
        'a,b,c,"',
        'a,b,"c" ',
        None,
    ]
    schema = parse_compact_schema("a:STRING,b:STRING,c:STRING")
    assert evaluate(
        lambda v: csv_record(v, schema), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_all_types_are_parsed_from_json_and_csv(evaluate):
    schema = parse_compact_schema("t:TIMESTAMP,d:DATE,b:BOOL,m:NUMERIC,y:BYTES")
    record = (datetime(2025, 1, 2, 2), date(2025, 1, 2), True, Decimal("1.5"), b"hi")
    document = (
        '{"t":"2025-01-02T03:00:00+01:00","d":"2025-01-02","b":true,"m":1.5,"y":"aGk="}'
    )
    json_cases = {
        document: record,
        '{"t":1}': None,
        '{"d":"2025-02-30"}': None,
        '{"b":1}': None,
        '{"y":"?"}': None,
    }
    csv_cases = {
        "2025-01-02T02:00:00Z,2025-01-02,true,1.5,aGk=": record,
        ",2025,,,": None,
        ",,,x,": None,
    }
    assert evaluate(lambda v: json_record(v, schema), json_cases) == json_cases
    assert evaluate(lambda v: csv_record(v, schema), csv_cases) == csv_cases


def test_json_field_types_are_inferred_from_literal_syntax(frame):
    # The malformed documents are synthetic test data.
    mixed_doc = r'{"a" :1.0,"b":-12,"c":1e2,"d":"7","e":{"a":1,"a":2},"f":["x"],"g":null,"h":1,"\u0068":true,"i":"\":"}'
    overflow_doc = '{"big": 1' + "0" * 50 + ', "over": 1e999, "": ""}'
    types = "float integer float string object array null boolean string".split()
    expected = {
        mixed_doc: list(zip("abcdefghi", types)),
        overflow_doc: [("big", "integer"), ("over", "float"), ("", "string")],
        " {} ": [],
        **dict.fromkeys(
            [
                None,
                "",
                "[{}]",
                "{'a': 1}",
                '{"a": 1',
                '{"a": 1} {}',
                '{"a": NaN}',
                '{"a": "\\x"}',
                "null",
            ]
        ),
    }
    documents_df = frame("text string", zip(expected))
    assert (
        dict(documents_df.select("text", json_field_types("text")).collect())
        == expected
    )
