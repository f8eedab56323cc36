import math
import random
import statistics
from datetime import timedelta
from itertools import combinations, permutations

import numpy as np
import pytest

from skyledger.operators.proximity import assign_tiles
from skyledger.spatial import jobs
from skyledger.spatial.coverage import plan_sites
from skyledger.spatial.homogenization import find_shifts, homogenize
from skyledger.spatial.neighbours import (
    correlate_with_lags,
    fill_long_gaps,
    with_neighbour_median,
)
from skyledger.spatial.storms import track_storms
from tests.brute_force import (
    find_connected_components,
    group_by_first_column,
    haversine_km,
)
from tests.builders import (
    KM_PER_DEGREE,
    NAN,
    day,
    make_df,
    hour,
    make_landing_df,
    make_place,
    make_reading,
)
from tests.compare import assert_same_rows, fetch_reference_rows


def test_rain_systems_match_brute_force(spark, awkward_dir):
    positions = {
        row[0]: row[1:]
        for row in fetch_reference_rows(awkward_dir, "location_positions")
    }
    hourly_rows = fetch_reference_rows(
        awkward_dir, "hourly_values", "local_hour, location_id, mm"
    )
    mm_by_cell = {
        (ts, key): value
        for ts, key, value in hourly_rows
        if (value or 0) >= 1 and key in positions
    }
    edges = [((ts, key), (ts + timedelta(hours=1), key)) for ts, key in mm_by_cell]
    for ts, keys in group_by_first_column(mm_by_cell).items():
        edges += [
            ((ts, a), (ts, b))
            for a, b in combinations(keys, 2)
            if haversine_km(positions[a], positions[b]) <= 30
        ]
    expected = [
        (
            *min(cells),
            max(cells)[0],
            len({key for _, key in cells}),
            len(cells),
            sum(values),
            max(values),
        )
        for cells in find_connected_components(mm_by_cell, edges)
        for values in [[mm_by_cell[cell] for cell in cells]]
    ]
    assert_same_rows(jobs.rain_systems(spark, awkward_dir), expected)


def make_equator_station_readings(
    wet_stations_by_hour: list[set[int]], num_stations: int = 30
) -> list[dict]:
    """Build readings for stations 10 km apart, running west to east along the equator across the antimeridian."""
    return [
        make_reading(
            station,
            hour(h),
            latitude=0.0,
            longitude=(179.5 + station * 10 / KM_PER_DEGREE + 180) % 360 - 180,
            precipitation=2.0 * (station in wet_stations),
        )
        for h, wet_stations in enumerate(wet_stations_by_hour)
        for station in range(num_stations)
    ]


def test_storm_tracking_estimates_speed_heading_and_arrivals(spark):
    rows = make_equator_station_readings(
        [set(range(2 * h, 2 * h + 3)) for h in range(5)]
    )
    invalid_rows = [
        make_reading(None),
        make_reading(99, precipitation=NAN),
        make_reading(98, precipitation=9.0, latitude=None),
    ]
    tracks, arrivals = track_storms(make_landing_df(spark, rows + rows + invalid_rows))
    steps = tracks.orderBy("local_hour").collect()
    assert {step.track_id for step in steps} == {"2024010100-0"}
    assert [step.origin for step in steps] == ["formed"] + ["continued"] * 4
    assert [step.fate for step in steps] == ["continues"] * 4 + ["ends"]
    assert steps[0].speed_kmh is None
    for step in steps[1:]:
        assert (step.speed_kmh, step.heading_degrees) == pytest.approx(
            (20, 90), abs=0.01
        )

    lead_by_station = {
        row.location_id: row.lead_hours
        for row in arrivals.collect()
        if row.local_hour == hour(4)
    }
    assert set(range(11, 22)) <= set(lead_by_station) <= set(range(11, 25))
    assert all(
        abs(lead - (station - 10) / 2) <= 1 for station, lead in lead_by_station.items()
    )
    assert (steps[-1].next_location_id, steps[-1].next_arrival) == (11, hour(5))


def test_storm_tracking_handles_split_and_merge(spark):
    merged, split = set(range(10)), {0, 1, 2, 3, 4, 9}
    tracks, _ = track_storms(
        make_landing_df(
            spark, make_equator_station_readings([merged, split, split, merged])
        )
    )
    main, branch = "2024010100-0", "2024010101-9"
    assert_same_rows(
        tracks.select(
            "track_id", "local_hour", "origin", "split_from", "fate", "merges_into"
        ),
        [
            (main, hour(0), "formed", None, "continues", None),
            (main, hour(1), "continued", None, "continues", None),
            (main, hour(2), "continued", None, "continues", None),
            (main, hour(3), "continued", None, "ends", None),
            (branch, hour(1), "split", main, "continues", None),
            (branch, hour(2), "continued", None, "merges", main),
        ],
    )


def test_predicted_arrivals_outperform_base_rate(spark, medium_dir, folder):
    jobs.storm_tracks(spark, medium_dir, folder)
    hourly_rows = fetch_reference_rows(
        medium_dir, "hourly_values", "location_id, local_hour, mm"
    )
    is_wet = {row[:2]: (row[2] or 0) > 0 for row in hourly_rows}
    arrivals = (
        spark.read.parquet(f"{folder}/storm_arrivals")
        .select("location_id", "expected_at")
        .collect()
    )
    assert np.mean(
        [is_wet[tuple(row)] for row in arrivals if tuple(row) in is_wet]
    ) > 2 * np.mean(list(is_wet.values()))


def test_storm_tracking_estimates_velocity_of_front_wider_than_network(spark):
    rng = random.Random(3)
    speed = 25
    heading = math.radians(60)
    rows = []
    for station in range(60):
        east = rng.uniform(0, 200)
        north = rng.uniform(0, 200)
        arrival_hour = (
            2 + (east * math.sin(heading) + north * math.cos(heading)) / speed
        )
        position = {
            "latitude": north / KM_PER_DEGREE,
            "longitude": east / KM_PER_DEGREE,
        }
        rows += [
            make_reading(
                station, hour(h), precipitation=2.0 * (h >= arrival_hour), **position
            )
            for h in range(16)
        ]
    tracks, _ = track_storms(make_landing_df(spark, rows))
    later_steps = [row for row in tracks.collect() if row.local_hour >= hour(10)]
    assert later_steps
    for row in later_steps:
        assert row.speed_kmh == pytest.approx(speed, rel=0.15)
        assert row.heading_degrees == pytest.approx(60, abs=10)


def test_january_velocity_predicts_later_rain_better_than_reversed_or_zero_lag(
    spark, large_dir
):
    """Uses the large dataset because the smaller ones cover little more than one town."""
    tracks = jobs.storm_tracks(spark, large_dir).filter("month(local_hour) = 1")
    velocity_exprs = [
        f"median(speed_kmh * {trig_fn}(radians(heading_degrees)))"
        for trig_fn in ("cos", "sin")
    ]
    velocity = np.array(tracks.selectExpr(*velocity_exprs).first())

    positions = {
        row[0]: np.array(row[1:])
        for row in fetch_reference_rows(large_dir, "location_positions")
    }
    hourly_rows = fetch_reference_rows(
        large_dir, "hourly_values", "location_id, local_hour, mm"
    )
    wet_hours = group_by_first_column(
        (key, (ts - hour(0)) // timedelta(hours=1))
        for key, ts, mm in hourly_rows
        if (mm or 0) >= 0.5
    )
    holdout_rain = {
        key: np.isin(range(31 * 24, 91 * 24), wet_hours[key]) for key in positions
    }
    correlations = []
    for a, b in permutations(
        [key for key in holdout_rain if holdout_rain[key].any()], 2
    ):
        offset_km = (
            (positions[b] - positions[a])
            * (1, math.cos(math.radians(positions[a][0])))
            * KM_PER_DEGREE
        )
        delay = round(offset_km @ velocity / (velocity @ velocity))
        if (
            delay >= 4
            and math.hypot(*offset_km) <= 200
            and math.hypot(*offset_km - delay * velocity) <= 30
        ):
            correlations.append(
                [
                    np.corrcoef(np.roll(holdout_rain[a], lag), holdout_rain[b])[0, 1]
                    for lag in (delay, 0, -delay)
                ]
            )
    fitted_corr, zero_lag_corr, reversed_corr = np.mean(correlations, axis=0)
    assert fitted_corr > 1.1 * zero_lag_corr and fitted_corr > 2 * reversed_corr


def make_clustered_positions(
    num_points: int, seed: int = 4
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [
        (rng.gauss(60, 0.15), (rng.gauss(180, 0.3) + 180) % 360 - 180)
        for _ in range(num_points)
    ]


def test_neighbour_medians_match_brute_force_in_sharded_dense_region(spark):
    rng = random.Random(5)
    points = [*make_clustered_positions(70), (0.0, 0.0)]
    rows = [
        (key, day(d), *points[key % 71], float(rng.randrange(9)))
        for key in range(90)
        for d in (0, 1, 40)
    ]
    rows = rng.sample(rows, 230)
    expected = []
    for row in rows:
        neighbour_values = [
            other[4]
            for other in rows
            if other != row and other[1] == row[1] and is_in_range(row[2:4], other[2:4])
        ]
        expected.append(
            (
                *row,
                len(neighbour_values),
                statistics.median(neighbour_values) if neighbour_values else None,
            )
        )
    daily_df = make_df(
        spark,
        "location_id BIGINT, local_day DATE, latitude DOUBLE, longitude DOUBLE, value DOUBLE",
        rows,
    )
    assert_same_rows(
        with_neighbour_median(daily_df, "value", 10.0, spots_per_tile=4), expected
    )


def is_in_range(a, b) -> bool:
    return haversine_km(a, b) <= 10


def test_tile_assignments_scale_linearly_with_clustered_point_count(spark):
    point_dfs = [
        make_df(
            spark,
            "latitude DOUBLE, longitude DOUBLE",
            make_clustered_positions(num_points),
        )
        for num_points in (1000, 2000)
    ]
    small_count, large_count = (assign_tiles(df, 30.0).count() for df in point_dfs)
    assert large_count < 2.1 * small_count <= 2.1 * 8 * 1000


def test_lagged_correlation_spans_year_boundary(spark):
    rng = random.Random(6)
    mm_by_hour = {h: rng.random() for h in range(-30, 30) if h != 5}
    rows = [
        make_reading(key, hour(h + 2 * (key == 2)), precipitation=mm)
        for h, mm in mm_by_hour.items()
        for key in (1, 2)
    ]
    rows += [
        make_reading(3, hour(h), precipitation=mm, latitude=35.0)
        for h, mm in mm_by_hour.items()
    ]
    expected = []
    for lag in range(-3, 4):
        pairs = [
            (mm, mm_by_hour[h + lag - 2])
            for h, mm in mm_by_hour.items()
            if h + lag - 2 in mm_by_hour
        ]
        expected.append((1, 2, lag, len(pairs), statistics.correlation(*zip(*pairs))))
    assert_same_rows(correlate_with_lags(make_landing_df(spark, rows)), expected)


def test_only_gaps_over_six_hours_are_filled_from_neighbours_with_enough_overlap(spark):
    missing_hours = {*range(-3, 4), *range(20, 26)}
    rows = [
        make_reading(1, hour(h), temperature_2m=h / 10)
        for h in range(-30, 40)
        if h not in missing_hours
    ]
    rows += [
        make_reading(2, hour(h), temperature_2m=h / 10 + 2)
        for h in range(-30, 40)
        if h != 0
    ]
    rows += [
        make_reading(3, hour(h), temperature_2m=h / 10 - 5 + (h in missing_hours))
        for h in range(-30, 31)
        if h != 0
    ]
    rows += [make_reading(4, hour(h), temperature_2m=30.0) for h in range(-30, 30)]
    expected = [(1, hour(h), 2, h / 10 + 0.5) for h in (-3, -2, -1, 1, 2, 3)]
    assert_same_rows(fill_long_gaps(make_landing_df(spark, rows + rows)), expected)


def test_site_plan_covers_all_places_with_site_count_close_to_greedy_baseline(spark):
    rng = random.Random(7)
    points = [
        *make_clustered_positions(150),
        *((rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 3)) for _ in range(250)),
        (90.0, 5.0),
    ]
    points += points[:20]
    gazetteer = make_df(
        spark,
        "gazetteer",
        [
            make_place(999, None),
            *(make_place(key, *point) for key, point in enumerate(points)),
        ],
    )
    readings = [
        make_reading(1, latitude=0.0, longitude=0.0),
        make_reading(None, latitude=0.0, longitude=1.0),
    ]
    plan = plan_sites(make_landing_df(spark, readings), gazetteer).collect()

    uncovered = {
        key for key, point in enumerate(points) if not is_in_range(point, (0, 0))
    }
    sites = {row.site_id for row in plan}
    nearest = {
        key: min((haversine_km(points[key], points[site]), site) for site in sites)
        for key in uncovered
    }
    assert_same_rows(
        plan, [(key, site, distance) for key, (distance, site) in nearest.items()]
    )
    assert sites <= uncovered and max(nearest.values())[0] <= 10
    coverage = [
        {other for other in uncovered if is_in_range(points[key], points[other])}
        for key in sorted(uncovered)
    ]
    greedy_count = 0
    while uncovered:
        uncovered, greedy_count = (
            uncovered - max(coverage, key=lambda covered: len(covered & uncovered)),
            greedy_count + 1,
        )
    assert len(sites) <= 1.1 * greedy_count


@pytest.mark.parametrize(
    "tiling", [{}, {"spots_per_tile": 5}], ids=["whole cubes", "split cubes"]
)
def test_dense_region_site_plan_matches_greedy_baseline_regardless_of_tiling(
    spark, tiling
):
    rng = random.Random(3)
    points = [
        (north / 200, east / 200)
        for north, east in rng.sample(list(permutations(range(-40, 40), 2)), 150)
    ]
    # Add a line of points where each greedy selection determines the next, from the far end inwards.
    points += [(1.0, (110 - 9 * step) / KM_PER_DEGREE) for step in range(22)]
    gazetteer = make_df(
        spark,
        "gazetteer",
        [make_place(key, *point) for key, point in enumerate(points)],
    )
    plan = plan_sites(
        make_landing_df(spark, [make_reading(1, latitude=50.0, longitude=50.0)]),
        gazetteer,
        **tiling,
    ).collect()

    coverage = [
        {key for key, other in enumerate(points) if is_in_range(point, other)}
        for point in points
    ]
    uncovered, greedy_sites = set(range(len(points))), set()
    while uncovered:
        site = max(range(len(points)), key=lambda key: len(coverage[key] & uncovered))
        uncovered, greedy_sites = uncovered - coverage[site], greedy_sites | {site}
    assert len(plan) == len(points) and {row.site_id for row in plan} == greedy_sites


def test_homogenization_keeps_all_complete_days_and_adjusts_to_latest_level(
    spark, medium_dir
):
    series = (
        jobs.series_homogenization(spark, medium_dir).orderBy("local_day").collect()
    )
    ids_with_position = {
        row[0] for row in fetch_reference_rows(medium_dir, "location_positions")
    }
    complete_days = fetch_reference_rows(
        medium_dir, "complete_days", "location_id, local_day, mean"
    )
    expected = [row for row in complete_days if row[0] in ids_with_position]
    assert_same_rows(
        [(row.location_id, row.local_day, row.mean_temperature) for row in series],
        expected,
    )
    for rows in group_by_first_column(
        (row.location_id, row) for row in series
    ).values():
        for i, row in enumerate(rows):
            adjustment = sum(other.shift or 0 for other in rows[i + 1 :])
            assert row.adjusted_temperature == pytest.approx(
                row.mean_temperature + adjustment
            )


def test_homogenization_removes_injected_shift_without_changing_neighbours(spark):
    rng = random.Random(8)
    baseline = [0.2 * d + rng.gauss(0, 4) for d in range(40)]
    rows = [make_reading(None), make_reading(0, hour(3), temperature_2m=NAN)]
    for station in range(7):
        latitude = 50.0 if station == 6 else 34 + station / 50
        for d in range(20 if station == 5 else 0, 40):
            temperature = (
                baseline[d]
                + station
                + rng.gauss(0, 0.15)
                + 2.5 * (station in (0, 6) and d >= 15)
            )
            overrides = {"temperature_2m": temperature, "latitude": latitude}
            rows += [
                make_reading(station, hour(24 * d + h), **overrides) for h in range(24)
            ]
    result = homogenize(make_landing_df(spark, rows)).collect()
    assert len(result) == 6 * 40 + 20
    assert [(row.location_id, row.local_day) for row in result if row.shift] == [
        (0, day(15))
    ]
    for row in result:
        expected = 2.5 if row.location_id == 0 and row.local_day < day(15) else 0
        assert row.adjusted_temperature - row.mean_temperature == pytest.approx(
            expected, rel=0.1
        )


def test_find_shifts_ignores_noise_and_detects_start_and_end_of_temporary_shift():
    series = np.random.default_rng(9).normal(0, 0.3, 120)
    series[[5, 60]] = np.nan
    assert not find_shifts(series, 1.0, 7).any()
    assert not find_shifts(np.full(30, np.nan), 1.0, 7).any()
    series[40:80] += 2
    shifts = find_shifts(series, 1.0, 7)
    assert {i: round(shifts[i]) for i in np.flatnonzero(shifts)} == {40: 2, 80: -2}
