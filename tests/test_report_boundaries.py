"""Boundary tests for reports and audits, with all expected values calculated by hand."""

import math
from datetime import date

import pytest

from skyledger.climate import planning, precipitation, summaries, temperature
from skyledger.learning.smoothing import backtest_smoothing
from skyledger.learning.wind_resource import estimate_yield
from skyledger.operators.locations import build_location_history
from skyledger.operators.revisions import build_resolved_daily_fact
from skyledger.quality import continuity, responses, topic
from skyledger.quality.landed import (
    audit_keys_and_timestamps,
    find_revision_conflicts,
    profile_measures,
)
from skyledger.spatial import maps, neighbours
from tests.builders import (
    KM_PER_DEGREE,
    NAN,
    body,
    day,
    make_df,
    hour,
    make_landing_df,
    make_message,
    make_place,
    make_reading,
    make_response,
)
from tests.compare import assert_same_rows


@pytest.fixture
def codes(spark):
    return make_df(
        spark, "weather_codes", [(0, "clear"), (3, "cloud"), (45, "fog"), (71, "snow")]
    )


def make_hourly_readings(
    measure: str, values_by_hour, location_id: int = 1, **overrides
) -> list[dict]:
    return [
        make_reading(location_id, hour(h), **{measure: value}, **overrides)
        for h, value in dict(values_by_hour).items()
    ]


def make_full_day_readings(
    measure: str, values_by_day, location_id: int = 1, **overrides
) -> list[dict]:
    values = {
        24 * d + h: value for d, value in dict(values_by_day).items() for h in range(24)
    }
    return make_hourly_readings(measure, values, location_id, **overrides)


def test_location_history_adds_version_on_revert_but_not_on_gap_or_midnight(spark):
    rows = make_hourly_readings(
        "city", {0: "A", 23: "B", 24: "B", 25: "A", 48: "A", 900: "A", 960: "C"}
    )
    rows += make_hourly_readings("city", {23: None, 960: "D"})
    assert_same_rows(
        build_location_history(make_landing_df(spark, rows)).select(
            "version_no", "city", "valid_from", "valid_to"
        ),
        [
            (1, "A", hour(0), hour(23)),
            (2, "B", hour(23), hour(25)),
            (3, "A", hour(25), hour(960)),
        ]
        + [(4, "C", hour(960), None)],
    )


def test_resolved_daily_fact_deduplicates_hours_and_keeps_last_known_city(spark):
    rows = make_hourly_readings(
        "precipitation", {0: 1.0, 1: 0.5}
    ) + make_hourly_readings("precipitation", {0: 2.0}, temperature_2m=-999.0)
    rows += make_hourly_readings("precipitation", {24: NAN}, city="")
    expected = [
        (1, day(0), "Aoba", 5.25, 5.25, 2.5, 1.0),
        (1, day(1), "Aoba", 5.25, 5.25, None, None),
    ]
    assert_same_rows(
        build_resolved_daily_fact(make_landing_df(spark, rows + rows)), expected
    )


def test_lateness_thresholds_are_exclusive(spark):
    payloads = [
        make_reading(1, hour(200)),
        make_reading(2, hour(199)),
        make_reading(2, hour(176)),
        make_reading(2, hour(31)),
        "junk",
    ]
    messages = make_df(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    assert_same_rows(
        topic.measure_lateness(messages),
        [(1, 1, 0, 0, 0, 0), (2, 3, 2, 1, 1, 169 * 3600)],
    )


def test_schema_drift_uses_json_type_of_last_value_per_field(spark):
    payloads = [body(is_day=1.0, precipitation=0), body(tail='"city": 7, "City": []')]
    payloads += [body().replace("timezone", "tz"), "["]
    drift = topic.find_schema_drift(
        make_df(
            spark,
            "topic_messages",
            [make_message(*entry) for entry in enumerate(payloads)],
        )
    )
    assert_same_rows(
        drift.filter("NOT conforms").select("field_name", "json_type", "first_offset"),
        [
            ("is_day", "decimal", 0),
            ("city", "integer", 1),
            ("City", "array", 1),
            ("", "unreadable", 3),
        ]
        + [("timezone", "absent", 2), ("tz", "string", 2)],
    )


def test_key_and_timestamp_errors_are_counted_separately(spark):
    rows = [
        make_reading(),
        make_reading(),
        make_reading(msg_key=None),
        make_reading(msg_key="9" * 19),
        make_reading(msg_key="1"),
    ]
    rows += [make_reading(utc_offset_seconds=0), make_reading(1, hour(0.5))]
    assert_same_rows(
        audit_keys_and_timestamps(make_landing_df(spark, rows)), [(1, 6, 1, 1, 2, 1, 1)]
    )


def test_revision_conflicts_distinguish_null_from_nan(spark):
    rows = [
        make_reading(temperature_2m=1.0, elevation=None),
        make_reading(temperature_2m=3.5, elevation=NAN),
        make_reading(2),
    ] * 2
    expected = [(1, hour(0), 2, "temperature_2m,elevation", 2.5, 0.0)]
    assert_same_rows(find_revision_conflicts(make_landing_df(spark, rows)), expected)


def test_profile_statistics_exclude_null_and_nan_but_include_implausible_values(spark):
    rows = make_hourly_readings(
        "dew_point_2m", enumerate([-999.0, 1.0, 1.0, None, NAN])
    )
    profile = (
        profile_measures(make_landing_df(spark, rows + rows))
        .filter("measure = 'dew_point_2m'")
        .drop("measure")
    )
    assert_same_rows(
        profile, [(day(0), 5, 1, 1, 2, -999.0, 1.0, -997 / 3, 1000 / math.sqrt(3))]
    )


def test_hour_with_any_reading_is_not_a_gap(spark):
    rows = make_hourly_readings("temperature_2m", dict.fromkeys([0, 1.99, 3, 30]))
    assert_same_rows(
        continuity.find_gaps(make_landing_df(spark, rows)),
        [(1, hour(2), hour(2), 1), (1, hour(4), hour(29), 26)],
    )


def test_spike_requires_deviation_over_eight_degrees_and_five_hours_of_data(spark):
    series = {
        1: [0.1, 0.1, 8.1, 0.1, 0.1],
        2: [0.0, 0.0, -8.01, 0.0, 0.0],
        3: [0.0, 50.0, 0.0, 0.0],
    }
    rows = [
        row
        for key, values in series.items()
        for row in make_hourly_readings("temperature_2m", enumerate(values), key)
    ]
    assert_same_rows(
        continuity.find_spikes(make_landing_df(spark, rows)),
        [(2, hour(2), -8.01, 0.0, -8.01)],
    )


def test_dominant_weather_family_breaks_ties_alphabetically(spark, codes):
    rows = make_hourly_readings("weather_code", {0: 71, 1: 45, 2: 99})
    rows += make_hourly_readings(
        "weather_code", {3: 99}, is_day=1, precipitation=0.1, sunshine_duration=1800.0
    )
    expected = [(1, day(0), 4, 1, 1, 60.0, 0.5, 9.0, "fog")]
    assert_same_rows(
        summaries.summarise_days(make_landing_df(spark, rows), codes), expected
    )


def test_monthly_summary_reports_earliest_extreme_and_counts_one_millimetre_as_wet(
    spark,
):
    rows = make_hourly_readings("temperature_2m", {0: 2.0, 1: 9.0}, precipitation=0.5)
    rows += make_hourly_readings(
        "temperature_2m", {24: 9.0, 48: 0.0}, precipitation=0.99
    )
    expected = [(1, day(0), 3, 6.0, 11 / 3, 9.0, day(0), 0.0, day(2), 2.98, 1)]
    assert_same_rows(summaries.summarise_months(make_landing_df(spark, rows)), expected)


def test_transitions_span_midnight_but_not_unknown_weather_codes(spark, codes):
    rows = make_hourly_readings("weather_code", {22: 0, 23: 0, 24: 3, 25: 99, 26: 0})
    expected = [(1, "clear", "clear", 1, 0.5), (1, "clear", "cloud", 1, 0.5)]
    assert_same_rows(
        summaries.count_transitions(make_landing_df(spark, rows), codes), expected
    )


def test_wind_sector_lower_bound_is_inclusive(spark):
    rows = make_hourly_readings(
        "wind_direction_10m",
        enumerate([11.24, 11.25, 348.74, 348.75, 360.0, 361.0]),
        wind_speed_10m=5.0,
    )
    wind_rose = summaries.build_wind_rose(make_landing_df(spark, rows)).filter(
        "height_m = 10"
    )
    assert_same_rows(
        wind_rose,
        [(1, 10, 0, 5, 3, 0.6), (1, 10, 1, 5, 1, 0.2), (1, 10, 15, 5, 1, 0.2)],
    )


def test_diurnal_percentiles_are_interpolated(spark):
    rows = make_hourly_readings(
        "temperature_2m", {0: 0.0, 24: 10.0, 48: 50.0, 72: 61.0, 1: 4.0}
    )
    expected = [
        (1, day(0), 0, 3, 20.0, 2.0, 10.0, 42.0),
        (1, day(0), 1, 1, 4.0, 4.0, 4.0, 4.0),
    ]
    assert_same_rows(
        temperature.compute_diurnal_percentiles(make_landing_df(spark, rows)), expected
    )


def test_anomaly_baseline_requires_five_of_previous_thirty_days(spark):
    rows = make_full_day_readings(
        "temperature_2m", {0: 1.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: 3.0, 30: 4.0}
    )
    anomalies = temperature.compute_temperature_anomalies(
        make_landing_df(spark, rows)
    ).filter("local_day >= DATE '2024-01-05'")
    assert_same_rows(
        anomalies,
        [(1, day(4), 3.0, 4, None, None, False), (1, day(30), 4.0, 5, 2.0, 2.0, True)],
    )


def test_cumulative_degree_days_reset_each_year(spark):
    rows = make_hourly_readings("temperature_2m", {-2: 4.0, -1: 12.0, 0: 20.0, 48: 3.0})
    assert_same_rows(
        temperature.accumulate_degree_days(make_landing_df(spark, rows)).drop(
            "location_id"
        ),
        [(day(-1), 8.0, 3.0, 10.0, 3.0, 10.0), (day(0), 20.0, 15.0, 0.0, 15.0, 0.0)]
        + [(day(2), 3.0, 0.0, 15.0, 15.0, 15.0)],
    )


def test_incomplete_day_ends_dry_spell_even_without_rain(spark):
    rows = make_full_day_readings(
        "precipitation", {**dict.fromkeys([0, 1, 4, 5, 6, 8, 9], 0.0), 2: 0.04}
    )
    rows += make_hourly_readings("precipitation", {24 * 3: 0.0, 24 * 7: 1.0})
    expected = [(1, day(0), day(2), 3, 0.96, False), (1, day(4), day(6), 3, 0.0, True)]
    assert_same_rows(
        precipitation.find_dry_spells(make_landing_df(spark, rows)), expected
    )


def test_frost_night_spans_6pm_to_8am_and_requires_subzero_temperature(spark):
    rows = make_hourly_readings(
        "temperature_2m", {17: -9.0, 18: 0.0, 19: -1.0, 32: -2.5, 33: -9.0}
    )
    assert_same_rows(
        temperature.find_frost_nights(make_landing_df(spark, rows)),
        [(1, day(0), 3, 2, hour(19), -2.5, 3.5)],
    )


def test_event_window_requires_four_consecutive_suitable_hours(spark):
    rows = make_hourly_readings(
        "apparent_temperature", {0: 5.0, 1: 30.0, 2: 10.0, 3: 15.0}, is_day=1
    )
    rows += make_hourly_readings(
        "apparent_temperature", dict.fromkeys([5, 6, 7, 9], 9.0), is_day=1
    )
    rows += make_hourly_readings(
        "apparent_temperature", {4: 9.0}, is_day=1, wind_speed_10m=20.0
    )
    assert_same_rows(
        planning.find_event_windows(make_landing_df(spark, rows)),
        [(1, hour(0), hour(3), 4, 15.0, 9.0)],
    )


def test_ice_hazard_lookback_spans_week_boundary(spark, codes):
    rows = make_hourly_readings("precipitation", {-1: 0.1}) + make_hourly_readings(
        "wind_speed_10m", {2: 40.0, 3: 39.9}, temperature_2m=0.0
    )
    expected = [
        (1, date(2023, 12, 25), 1, 0, 0, 0, 0, 0),
        (1, day(0), 2, 1, 0, 0, 1, 1),
    ]
    assert_same_rows(
        planning.count_hazard_hours(make_landing_df(spark, rows), codes), expected
    )


def test_tied_cities_share_rank_and_next_rank_is_skipped(spark):
    sunshine = {"A": 1800.0, "B": 3600.0, "C": 1799.0}
    rows = [
        make_reading(key, city=city, is_day=1, sunshine_duration=sunshine[city])
        for key, city in enumerate(sunshine)
    ]
    ranks = planning.rank_cities(make_landing_df(spark, rows)).select("city", "rank_no")
    assert_same_rows(ranks, [("A", 1), ("B", 1), ("C", 3)])


def test_region_rollup_weights_hours_equally_and_unmatched_location_has_empty_state(
    spark,
):
    rows = make_hourly_readings(
        "temperature_2m", {0: 1.0, 24: 2.0}
    ) + make_hourly_readings("temperature_2m", {0: 9.0}, 2, latitude=35.0)
    rolled_up = maps.roll_up_regions(
        make_landing_df(spark, rows),
        make_df(spark, "gazetteer", [make_place(1, state="West")]),
    )
    assert_same_rows(
        rolled_up.filter("grain != 'state_day'").select(
            "state", "local_day", "locations", "mean_temperature"
        ),
        [("West", None, 1, 1.5), ("", None, 1, 9.0)]
        + [(None, day(0), 2, 5.0), (None, day(1), 1, 2.0), (None, None, 2, 4.0)],
    )


def test_grid_uses_inverse_squared_distance_weights_across_antimeridian(spark):
    rows = [make_reading(1, temperature_2m=10.0, latitude=0.0, longitude=-180.0)]
    rows += [
        make_reading(
            2, temperature_2m=20.0, latitude=0.0, longitude=180 - 2 / KM_PER_DEGREE
        )
    ]
    grid = maps.interpolate_highs(make_landing_df(spark, rows)).filter(
        "grid_latitude = 0 AND grid_longitude = -180"
    )
    assert_same_rows(grid.select("locations", "high"), [(2, 12.0)])


def test_suspect_flag_requires_deviation_over_two_degrees_and_three_neighbours(spark):
    rows = [
        row
        for key in (1, 2, 3)
        for row in make_full_day_readings(
            "temperature_2m", dict.fromkeys([0, 1, 2], 5.0), key
        )
    ]
    rows += make_full_day_readings("temperature_2m", {0: 7.0, 1: 7.01}, 4)
    result = neighbours.check_against_neighbours(make_landing_df(spark, rows)).select(
        "location_id", "local_day", "suspect"
    )
    assert_same_rows(
        result,
        [(key, day(d), (key, d) == (4, 1)) for key in (1, 2, 3, 4) for d in (0, 1)],
    )


def test_smoothing_tracks_trend_and_breaks_ties_by_smallest_alpha(spark):
    series = {1: [1.0, 2.0, 3.0, 4.0, 5.0], 2: [7.0] * 5, 3: [1.0] * 4}
    rows = [
        row
        for key, highs in series.items()
        for row in make_full_day_readings("temperature_2m", enumerate(highs), key)
    ]
    assert_same_rows(
        backtest_smoothing(make_landing_df(spark, rows)),
        [(1, 5, 1.0, 1.0, 5.0), (2, 5, 0.1, 0.0, 7.0)],
    )


def test_turbine_generates_up_to_and_including_cut_out_speed(spark):
    rows = make_hourly_readings("wind_speed_100m", enumerate([7.2, 21.6, 90.0, 90.1]))
    full_load_hours = 1 + (6**3 - 3**3) / (12**3 - 3**3)
    assert_same_rows(
        estimate_yield(make_landing_df(spark, rows)),
        [(1, day(0), 4, 1, 1, 3 * full_load_hours, full_load_hours / 4)],
    )


def test_each_archive_call_has_exactly_one_outcome(spark):
    calls = [
        make_response(i, 1, status)
        for i, status in enumerate([500, 504, 429, 400, 200])
    ]
    report = responses.report_calls(
        make_df(spark, "archive_responses", calls), daily_quota=10
    )
    assert_same_rows(report, [(day(0), 5, 1, 1, 1, 2, 1, 0.5)])
