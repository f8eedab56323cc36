import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.sketches import jobs
from skyledger.sketches.analogues import CurveSearch
from skyledger.sketches.summaries import (
    MAIN_MEASURES,
    PERCENTILES,
    find_heavy_hitter_locations,
)
from tests.brute_force import group_by_first_column
from tests.builders import day, make_df
from tests.compare import fetch_reference_rows

CURVE_SCHEMA = "location_id BIGINT, local_day DATE, curve ARRAY<DOUBLE>"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values = group_by_first_column(
        ((ts.date().replace(day=1), measure), value)
        for _, ts, measure, value in fetch_reference_rows(data_dir, "measure_values")
        if ts
        and measure in MAIN_MEASURES
        and value is not None
        and math.isfinite(value)
    )
    result = jobs.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*key, percentile) for key in values for percentile in PERCENTILES
    )
    for month, measure, percentile, estimate, count in result:
        group = np.array(values[month, measure])
        assert count == len(group) and estimate in group
        assert (group < estimate).sum() <= math.ceil(count * (percentile + 0.5) / 100)
        assert (group <= estimate).sum() >= math.floor(count * (percentile - 0.5) / 100)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = group_by_first_column(
        (period, key, location_id)
        for ts, key, location_id in fetch_reference_rows(
            data_dir, "weather_data", "date_local, msg_key, location_id"
        )
        if ts
        for period in [
            ("day", ts.date()),
            ("month", ts.date().replace(day=1)),
            ("all", None),
        ]
    )
    result = jobs.approx_distinct_readings(spark, data_dir).collect()
    assert {row[:2]: row.landed_rows for row in result} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for row in result:
        for estimate, values in zip(row[3:], zip(*rows_by_period[row[:2]])):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    location = (
        F.when(bucket < 333, -1)
        .when(bucket < 383, -2)
        .when(bucket < 427, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(200_000, numPartitions=16).select(
        location.alias("location_id"),
        F.lit(day(0)).cast("timestamp_ntz").alias("date_local"),
    )
    estimates = {
        row.location_id: row.estimated_rows
        for row in find_heavy_hitter_locations(df).collect()
    }
    assert estimates == pytest.approx({-1: 66_600, -2: 10_000}, abs=1000)


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    rows = fetch_reference_rows(data_dir, "weather_data", "date_local, location_id")
    keys_by_month = group_by_first_column(
        (ts.date().replace(day=1), key) for ts, key in rows if ts and key is not None
    )
    heavy_hitters = {
        row[:2]: row for row in jobs.approx_heavy_locations(spark, data_dir).collect()
    }
    for month, keys in keys_by_month.items():
        for key, count in Counter(keys).items():
            if row := heavy_hitters.get((month, key)):
                assert count >= 0.045 * len(keys) and row.month_rows == len(keys)
                assert abs(row.estimated_rows - count) <= 0.005 * len(keys)
            else:
                assert count < 0.05 * len(keys)


def compute_neighbour_recall(result, curves) -> float:
    """Return recall@5, asserting that each curve has a full, ordered set of earlier-day matches with exact distances."""
    matrix = np.array([row[2] for row in curves])
    days = np.array([row[1] for row in curves])
    index_by_key = {row[:2]: i for i, row in enumerate(curves)}
    matches = group_by_first_column(
        (row[:2], row.rank_no, index_by_key[row[3:5]], row.distance) for row in result
    )
    hits = []
    for key, i in index_by_key.items():
        distances = np.linalg.norm(matrix - matrix[i], axis=1)
        nearest_distances = np.sort(distances[days < key[1]])[:5]
        ranks, match_indices, match_distances = (
            map(list, zip(*sorted(matches[key]))) if matches[key] else ([], [], [])
        )
        assert ranks == list(range(1, len(nearest_distances) + 1)) and len(
            set(match_indices)
        ) == len(nearest_distances)
        assert (days[match_indices] < key[1]).all() and match_distances == sorted(
            match_distances
        ) == pytest.approx(distances[match_indices])
        hits += [
            distance <= nearest_distances[-1] + 1e-9 for distance in match_distances
        ]
    return np.mean(hits)


def test_approx_similar_days_recall_is_at_least_ninety_percent(spark, data_dir):
    curves = fetch_reference_rows(
        data_dir, "complete_days", "location_id, local_day, curve"
    )
    assert (
        compute_neighbour_recall(
            jobs.approx_similar_days(spark, data_dir).collect(), curves
        )
        >= 0.9
    )


def test_search_at_full_thoroughness_is_exact_with_two_levels_shards_and_duplicate_curves(
    spark,
):
    rng = np.random.default_rng(10)
    curves = [
        (key, day(d), rng.normal(0, 1, 24).cumsum().tolist())
        for key in range(30)
        for d in range(20)
    ]
    curves += [
        (key, day(d), [1.0] * 24) for key in range(30, 45) for d in range(20)
    ] + [(0, day(-1), [9.0] * 24)]
    search = CurveSearch(
        count=5, thoroughness=1.0, leaf_rows=30, fan_out=8, shard_rows=50
    )
    result = search.run(make_df(spark, CURVE_SCHEMA, curves))
    assert compute_neighbour_recall(result.collect(), curves) == 1
