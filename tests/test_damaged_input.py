"""Fuzz tests on randomly corrupted synthetic JSON and CSV, using Python's strict parsers as the reference."""

import csv
import json
import math
import random
import re
from decimal import Decimal

from skyledger.operators.messages import decode_messages, unpack_messages
from skyledger.operators.validation import validate_csv_lines, validate_posts
from skyledger.quality.topic import find_schema_drift
from skyledger.schema import RECORD_FIELDS, WIRE_NAMES, Field
from tests.builders import body, make_df, make_message, make_wire_record
from tests.compare import assert_same_rows

NUMBER_FIELDS = [field for field in RECORD_FIELDS if field.is_number]
FUZZ_FRAGMENTS = [
    *"\"{}[],:\\-.eE0 9\tx'",
    "",
    "null",
    "true",
    "NaN",
    '"city": 1,',
    '"is_day": "1",',
    '"is_day": 2,',
    "]}",
]


def make_corrupted_texts(texts: list[str], count: int) -> list[str]:
    rng = random.Random(12)

    def corrupt(text: str) -> str:
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(FUZZ_FRAGMENTS)
                + text[pos + rng.choice([0, 0, 0, 1, 1, 2, 999]) :]
            )
        return text

    return [corrupt(rng.choice(texts)) for _ in range(count)]


def parse_strict_json_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def is_in_type_range(number, field: Field) -> bool:
    limit = 2**63 if field.name == "location_id" else 2**31
    return -limit <= number < limit


def is_valid_value(value, field: Field) -> bool:
    if not field.is_number:
        return isinstance(value, str)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?0*\d{1,3})?", str(value)):
        return False
    number = Decimal(str(value))
    return (
        is_in_type_range(number, field) and number == int(number)
        if field.is_integer
        else math.isfinite(number)
    )


def get_expected_errors(fields: dict) -> str:
    return ",".join(
        field.wire_name
        for field in RECORD_FIELDS
        if not is_valid_value(fields.get(field.wire_name), field)
    )


CORRUPTED_BODIES = make_corrupted_texts(
    [body(), body(weather_code="3", tail='"extra": {"a": [1, "b"]}')], 6000
)


def test_decoding_matches_strict_parser(spark):
    def decode_value(value, field: Field):
        if field.is_integer:
            return (
                value if type(value) is int and is_in_type_range(value, field) else None
            )
        return float(value) if type(value) in (int, float) else None

    messages_df = make_df(
        spark,
        "topic_messages",
        [make_message(offset, text) for offset, text in enumerate(CORRUPTED_BODIES)],
    )
    columns = ["msg_offset", "payload", *[field.name for field in RECORD_FIELDS]]
    for row in unpack_messages(messages_df, columns).collect():
        parsed = parse_strict_json_object(CORRUPTED_BODIES[row.msg_offset])
        assert (row.payload is None) == (parsed is None), CORRUPTED_BODIES[
            row.msg_offset
        ]
        expected = [
            decode_value((parsed or {}).get(field.wire_name), field)
            for field in NUMBER_FIELDS
        ]
        assert [
            row[field.name] for field in NUMBER_FIELDS
        ] == expected, CORRUPTED_BODIES[row.msg_offset]


def test_json_validation_matches_strict_parser(spark):
    for row in (
        validate_posts(make_df(spark, "body STRING", zip(CORRUPTED_BODIES)))
        .select("body", "errors")
        .collect()
    ):
        parsed = parse_strict_json_object(row.body)
        assert row.errors == (
            "body" if parsed is None else get_expected_errors(parsed)
        ), row.body


def test_integer_validation_uses_exact_decimal_value(spark):
    cases = {
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "-1200e-2": -12,
        '"+0.00300E3"': 3,
        "0e99999": 0,
        **dict.fromkeys(
            ["1e-30", "1e-400", "1e19", '"3.0000000000000000001"', f"3.{'0' * 50}1"]
        ),
    }
    bodies = [
        (literal, body(city='12 "3"', tail=f'"location_id": {literal}'))
        for literal in cases
    ]
    validated_df = validate_posts(make_df(spark, "sent STRING, body STRING", bodies))
    expected = [
        (literal, value, "location_id" if value is None else "")
        for literal, value in cases.items()
    ]
    assert_same_rows(
        validated_df.select("sent", "record.location_id", "errors"), expected
    )


def test_csv_validation_matches_strict_parser(spark):
    def get_expected_csv_errors(line: str) -> str:
        try:
            fields = dict(
                zip(WIRE_NAMES, next(csv.reader([line], strict=True)), strict=True)
            )
        except (csv.Error, ValueError):
            return "fields"
        return get_expected_errors(
            {name: text for name, text in fields.items() if text or name == "city"}
        )

    valid_lines = [
        ",".join(template.format(value) for value in make_wire_record().values())
        for template in ("{}", '"{}"')
    ]
    lines = [line for line in make_corrupted_texts(valid_lines, 6000) if line] + [
        "," * 50_000
    ]
    actual = (
        validate_csv_lines(make_df(spark, "line_text STRING", zip(lines)))
        .select("line_text", "errors")
        .collect()
    )
    assert len(actual) == len(lines)
    for line, errors in actual:
        assert errors == get_expected_csv_errors(line), line
