"""Tests for reports and audits, using cases small enough to verify by hand."""

import math
from datetime import datetime, timedelta

import pytest

from skyledger.climate import jobs
from skyledger.climate.evapotranspiration import estimate_evapotranspiration
from skyledger.climate.precipitation import (
    compute_soil_water_balance,
    find_rain_events,
    find_peak_precipitation_periods,
)
from skyledger.quality.assertions import (
    find_orphans,
    find_duplicate_keys,
    run_tests,
    find_null_or_empty,
)
from skyledger.quality.continuity import fill_gaps, find_flatlines
from skyledger.quality.responses import find_unlanded_days
from skyledger.schema import MEASURES
from tests.builders import (
    collect_sorted_column,
    day,
    make_df,
    hour,
    make_hourly,
    make_landing_df,
    make_reading,
    make_response,
)
from tests.compare import assert_same_rows


def make_series_df(spark, measure, values_by_hour):
    return make_landing_df(
        spark,
        [
            make_reading(1, hour(h), **{measure: value})
            for h, value in dict(values_by_hour).items()
        ],
    )


def test_evapotranspiration_matches_published_brussels_example(spark):
    site = {
        "latitude": 50.8,
        "elevation": 100.0,
        "wind_speed_10m": 10.0,
        "sunshine_duration": 9.25 * 3600 / 24,
    }
    night = {"temperature_2m": 12.3, "relative_humidity_2m": 84.0}
    afternoon = {"temperature_2m": 21.5, "relative_humidity_2m": 63.0}
    start = datetime(2023, 7, 6)
    rows = [
        make_reading(
            1, start + timedelta(hours=h), **site, **(night if h < 12 else afternoon)
        )
        for h in range(30)
    ]
    (result,) = estimate_evapotranspiration(
        make_landing_df(spark, rows + rows)
    ).collect()
    assert result[2:] == pytest.approx((13.28, 0.589, 3.88), abs=0.01)


def test_evapotranspiration_stays_in_range_for_polar_night_and_edge_cases(
    spark, awkward_dir
):
    result = jobs.daily_evapotranspiration(spark, awkward_dir).collect()
    assert 9005 in {row.location_id for row in result}
    assert all(
        math.isfinite(row.net_radiation) and 0 <= row.evapotranspiration_mm < 15
        for row in result
    )


def test_extreme_outlier_does_not_mask_later_precipitation_peak(spark):
    readings = make_series_df(
        spark, "precipitation", {0: -3.4e38, 5: 0.335, 6: 0.335, 7: 0.335, 20: 1.005}
    )
    assert_same_rows(
        find_peak_precipitation_periods(readings, [3]), [(1, 3, 1.01, hour(7), 3)]
    )


def test_rain_events_split_when_wet_readings_are_over_six_hours_apart(spark):
    events = find_rain_events(
        make_series_df(spark, "precipitation", {0: 1.0, 3: 0.0, 6: 1.0, 13: 0.5})
    )
    first = (1, hour(0), hour(6), 2, 2.0, 1.0, hour(0))
    second = (1, hour(13), hour(13), 1, 0.5, 0.5, hour(13))
    assert_same_rows(events, [first, second])


def test_soil_water_balance_carries_over_across_months(spark):
    sunny_rows = [
        make_reading(1, hour(24 * d + h), sunshine_duration=3600.0)
        for d in (0, 40)
        for h in range(24)
    ]
    wet_rows = [make_reading(1, hour(24 * d), precipitation=15.0) for d in (41, 400)]
    balance = compute_soil_water_balance(
        make_landing_df(spark, sunny_rows + wet_rows)
    ).select("local_day", "water_mm", "runoff_mm", "deficit_mm")
    assert_same_rows(
        balance,
        [
            (day(0), 8, 0, 0),
            (day(40), 0, 0, 4),
            (day(41), 15, 0, 0),
            (day(400), 20, 10, 0),
        ],
    )


def test_only_short_gaps_are_filled(spark):
    filled = fill_gaps(
        make_series_df(spark, "temperature_2m", {0: 0.0, 3: -999.0, 7: 7.0, 15: 15.0})
    )
    assert collect_sorted_column(filled, "temperature") == [0, 1, 2, 3, 4, 5, 6, 7, 15]


def test_flatlines_split_on_value_change_or_gap(spark):
    values = [1.0] * 6 + [2.0] * 7 + [None] + [2.0] * 5
    runs = find_flatlines(
        make_series_df(spark, "temperature_2m", enumerate(values)), ["temperature_2m"]
    )
    assert_same_rows(
        runs.select("first_hour", "run_hours", "reading"),
        [(hour(0), 6, 1.0), (hour(6), 7, 2.0)],
    )


def test_hour_is_stale_only_if_no_landed_version_matches_response(spark):
    responses = make_df(
        spark,
        "archive_responses",
        [make_response(1, hourly=make_hourly([1.0, 2.0, 3.0]))],
    )
    rows = [
        make_reading(1, hour(h), **dict.fromkeys(MEASURES, value))
        for h, value in ((0, 1), (0, 9), (1, 9))
    ]
    assert_same_rows(
        find_unlanded_days(responses, make_landing_df(spark, rows)),
        [(1, day(0), 3, 1, 1)],
    )


def test_data_quality_tests_store_failures_and_report_all_results(spark, folder):
    df = make_df(spark, "id INT, name STRING", [(1, "a"), (1, ""), (2, None)])
    tests = {
        "unique": find_duplicate_keys(df, "id"),
        "named": find_null_or_empty(df, "name"),
        "known": find_orphans(df, df, "id"),
    }
    assert_same_rows(
        run_tests(tests, folder),
        [("unique", 1, False), ("named", 2, False), ("known", 0, True)],
    )
    assert collect_sorted_column(
        spark.read.parquet(f"{folder}/test_name=unique"), "failure"
    ) == ['{"id":1,"count":2}']
