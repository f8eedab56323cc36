import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType

from skyledger.functions import clock, geo, numbers, text
from tests.builders import INF, NAN, make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Apply a column function to each tuple of arguments and return the results in input order."""

    def run(column_fn, data_types, arguments):
        columns = [f"c{position}" for position in range(len(data_types))]
        schema = ", ".join(
            [
                "position INT",
                *[
                    f"{name} {data_type}"
                    for name, data_type in zip(columns, data_types)
                ],
            ]
        )
        df = make_df(
            spark,
            schema,
            [(position, *values) for position, values in enumerate(arguments)],
        )
        return [
            row[1]
            for row in sorted(df.select("position", column_fn(*columns)).collect())
        ]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    def run(column_fn, data_type, cases):
        assert (
            dict(
                zip(
                    cases,
                    evaluate(column_fn, [data_type], [(value,) for value in cases]),
                )
            )
            == cases
        )

    return run


@given(st.lists(st.floats(width=32), min_size=200, max_size=200))
def test_widen_float_uses_shortest_decimal_representation(evaluate, values):
    values += [0.1, 5.254, 16383.999, 33585848.0, 2.0**-27, 1e-10, 3e38, NAN, INF]
    expected = [
        float(str(np.float32(value))) if math.isfinite(value) else None
        for value in values
    ]
    assert (
        evaluate(numbers.widen_float, ["FLOAT"], [(value,) for value in values])
        == expected
    )


def test_truncate_to_int_rounds_toward_zero(check):
    check(
        numbers.truncate_to_int,
        "FLOAT",
        {2.9: 2, -2.9: -2, NAN: None, INF: None, 3e9: None, None: None},
    )


def test_totals_round_half_away_from_zero_despite_float_error(check):
    check(
        numbers.rounded_total,
        "DOUBLE",
        {1.005: 1.01, 1.0049999999999: 1.01, 1.004999: 1.0, -0.125: -0.13, INF: INF},
    )


def test_rounding_tolerance_scales_with_magnitude(check):
    cases = {
        2000000.125: 2000000.13,
        1.00499999995: 1.0,
        1e307: 1e307,
        1e12 + 0.004: 1e12,
        None: None,
    }
    check(numbers.rounded_total, "DOUBLE", cases)


def test_parse_double_accepts_only_finite_decimal_strings(check):
    cases = {
        "1.5": 1.5,
        "-.5e1": -5.0,
        "1.": 1.0,
        **dict.fromkeys(["", " 1", "1\n", "1d", "NaN", "1e999", "12,5"]),
    }
    check(numbers.parse_double, "STRING", cases)


def test_parse_integer_preserves_precision_and_rejects_overflow(check):
    long_cases = {
        "3.0": 3,
        "3.5": None,
        "1e2": 100,
        "9007199254740993.0": 2**53 + 1,
        str(2**63): None,
    }
    check(lambda value: numbers.parse_integer(value, LongType()), "STRING", long_cases)
    check(
        lambda value: numbers.parse_integer(value, IntegerType()),
        "STRING",
        {str(2**31): None, "-0": 0},
    )


def test_parse_utc_applies_offset_and_parse_local_ignores_it(check):
    midnight = datetime(2024, 1, 1)
    equivalent = [
        "2024-01-01 00:00:00+00:00",
        "2024-01-01T00:00:00Z",
        "2024-01-01 09:00:00+09:00",
        "2024-01-01 00:00:00",
    ]
    invalid = [
        "",
        "NaT",
        "2024-01-01",
        "2024-13-01 00:00:00",
        "2024-01-01 00:00:00 UTC",
        "2024-01-01 00:00:00+99:00",
    ]
    check(
        clock.parse_utc,
        "STRING",
        {**dict.fromkeys(equivalent, midnight), **dict.fromkeys(invalid)},
    )
    check(
        clock.parse_local,
        "STRING",
        {"2024-01-01T00:00:00+09:00": midnight, "unknown": None},
    )


def test_hour_in_session_timezone_dst_gap_is_preserved(check):
    gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        lambda timestamp: clock.hour_start(clock.hour_number(timestamp)),
        "TIMESTAMP_NTZ",
        {gap_time: gap_time.replace(minute=0)},
    )
    check(
        clock.format_utc,
        "TIMESTAMP_NTZ",
        {gap_time: "2024-03-10 02:30:00+00:00", None: None},
    )


def test_hour_number_floors_pre_epoch_timestamps(check):
    check(
        clock.hour_number,
        "TIMESTAMP_NTZ",
        {datetime(1969, 12, 31, 23, 59): -1, datetime(1970, 1, 1, 0, 59): 0},
    )


def test_from_epoch_seconds_rejects_milliseconds(check):
    check(
        clock.from_epoch_seconds,
        "BIGINT",
        {86_400: datetime(1970, 1, 2), 1_704_034_800_000: None},
    )


def test_message_key_pads_id_without_truncating(evaluate):
    cases = {
        ("2024-01-01 00:00:00", 1): "20240101000000001",
        ("2024-01-01 00:00:00", 1234): "202401010000001234",
        ("2024-01-01 00:00:00", -5): "20240101000000-05",
        ("2024-01-01T05:06:07", 1): "20240101T05060001",
        ("junk", 1): "junk001",
        ("junk", None): None,
    }
    assert evaluate(text.message_key, ["STRING", "BIGINT"], cases) == list(
        cases.values()
    )


def test_numeric_key_preserves_precision(check):
    check(
        text.numeric_key,
        "STRING",
        {"20240101000000001": 20240101000000001, "+1": None, "9" * 19: None, "": None},
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(evaluate):
    distances = evaluate(
        geo.great_circle_km,
        ["DOUBLE"] * 4,
        [(0.0, 179.5, 0.0, -179.5), (12.0, 0.0, -12.0, 180.0)],
    )
    assert distances == pytest.approx([111.194927, math.pi * 6371])
