"""The record parsers against Python's own, on generated text. All of it is made up for the tests."""

import csv
import json
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from pipekit.functions.records import csv_record, json_record
from pipekit.functions.text import decode_utf8, words
from pipekit.sources.schemas import parse_compact_schema
from pipekit.sources.tables import create_literal_df

# Each example triggers a Spark job, so generate a whole table per example.
property_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

TEXTS = st.text("ab ,\"'\\{}[]:é😀\t", max_size=4)
SCALARS = st.none() | st.booleans() | st.integers(-(2**64), 2**64) | st.floats() | TEXTS
VALUES = (
    SCALARS
    | st.lists(SCALARS, max_size=2)
    | st.dictionaries(st.sampled_from("snx"), SCALARS, max_size=2)
)
FIELDS = {
    "s": TEXTS | VALUES,
    "n": st.integers(-9, 9) | VALUES,
    "d": st.floats(-9, 9) | VALUES,
    "x": VALUES,
}


def table_strategy(row_strategy):
    return st.lists(row_strategy, min_size=40, max_size=40)


@st.composite
def documents(draw):
    """Generate a JSON object string, sometimes corrupted by deleting or inserting characters."""
    text = json.dumps(
        draw(st.fixed_dictionaries({}, optional=FIELDS)),
        ensure_ascii=draw(st.booleans()),
    )
    if draw(st.booleans()):
        return text
    index = draw(st.integers(0, len(text)))
    return text[:index] + draw(TEXTS) + text[index + draw(st.integers(0, 1)) :]


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_literal_df(spark, zip(values), f"v {data_type}")
        .select(expression)
        .collect()
    ]


def refuse_constant(name):
    raise ValueError(f"{name} is not standard JSON")


def parse_json_reference(text):
    try:
        document = json.loads(text, parse_constant=refuse_constant)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    s, n, d = map(document.get, "snd")
    type_checks = (
        s is None or type(s) is str,
        n is None or (type(n) is int and -(2**63) <= n < 2**63),
        d is None or type(d) in (int, float),
    )
    return (
        (s and s.encode(errors="replace").decode(), n, d and float(d))
        if all(type_checks)
        else None
    )


def parse_csv_reference(line):
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),){3}', line + ","):
        return None
    return tuple(field or None for field in next(csv.reader([line])))


def decode_by_hand(payload):
    try:
        return payload.decode()
    except UnicodeDecodeError:
        return None


@property_settings
@given(texts=table_strategy(documents()))
def test_json_record_matches_reference(spark, texts):
    record = json_record("v", parse_compact_schema("s:STRING,n:INTEGER,d:FLOAT"))
    assert dict(zip(texts, evaluate(spark, record, texts))) == {
        text: parse_json_reference(text) for text in texts
    }


@property_settings
@given(
    lines=table_strategy(
        st.lists(TEXTS | TEXTS.map('"{}"'.format), min_size=2, max_size=3).map(",".join)
    )
)
def test_csv_record_matches_reference(spark, lines):
    record = csv_record("v", parse_compact_schema("a:STRING,b:STRING,c:STRING"))
    assert dict(zip(lines, evaluate(spark, record, lines))) == {
        line: parse_csv_reference(line) for line in lines
    }


@property_settings
@given(
    payloads=table_strategy(
        st.tuples(TEXTS.map(str.encode), st.binary(max_size=3)).map(b"".join)
    )
)
def test_decode_utf8_matches_reference(spark, payloads):
    assert evaluate(spark, decode_utf8("v"), payloads, "binary") == list(
        map(decode_by_hand, payloads)
    )


@property_settings
@given(texts=table_strategy(st.text(st.characters(max_codepoint=0x52F), max_size=12)))
def test_words_in_latin_greek_and_cyrillic(spark, texts):
    assert evaluate(spark, words("v"), texts) == [
        re.findall(r"[\w']+", text) for text in texts
    ]
