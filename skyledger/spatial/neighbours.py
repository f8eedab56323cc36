"""Compare each location's time series with those of its neighbours.

Series are replicated to nearby spatial tiles and compared within each tile, so shuffle volume scales with the number
of locations rather than the number of location pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour, hour_start
from skyledger.functions.geo import great_circle_km, great_circle_matrix
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.locations import location_positions
from skyledger.operators.proximity import POSITIONS_PER_TILE, assign_tiles
from skyledger.operators.series import (
    HOURS_PER_DAY,
    hourly_window,
    complete_days,
    build_daily_curves,
    build_hourly_series,
    plausible_temperature,
)
from skyledger.operators.shuffles import repartition_for_explode
from skyledger.sources.scratch import materialize

LAPSE_RATE_PER_METRE = 0.0065
DAYS_PER_GROUP = 32
MAX_DISTANCES_PER_CHUNK = 2**22

_POSITION_COLUMNS = ["latitude", "longitude"]


def compute_daily_sea_level_means(readings: DataFrame) -> DataFrame:
    """Return the `mean` temperature and its sea-level equivalent per complete day for locations with coordinates."""
    days = complete_days(readings).join(location_positions(readings), "location_id")
    sea_level_mean = F.col("mean") + F.col("elevation") * LAPSE_RATE_PER_METRE
    return days.select(
        "location_id",
        "local_day",
        *_POSITION_COLUMNS,
        "mean",
        sea_level_mean.alias("sea_level_mean"),
    )


def with_neighbour_median(
    days: DataFrame,
    value_col: str,
    radius_km: float,
    spots_per_tile: int = POSITIONS_PER_TILE,
) -> DataFrame:
    """Add the count (`neighbours`) and exact `neighbour_median` of same-day values from other locations in range.

    Values are ranked once per position and day, including those at the position itself. Excluding one value shifts the
    median by at most one rank, so the three middle values are enough for any number of co-located locations.
    """

    def compute_tile_candidates(tile: pa.Table) -> pa.Table:
        return _compute_median_candidates(tile, radius_km)

    indexed_days = days.withColumn("day_no", F.unix_date("local_day"))
    tiled = indexed_days.join(
        assign_tiles(days, radius_km, spots_per_tile), _POSITION_COLUMNS
    )
    tiled = tiled.select(
        "tile", "is_home", *_POSITION_COLUMNS, "day_no", F.col(value_col).alias("value")
    )
    partitioned = repartition_for_explode(
        tiled.withColumn("weeks", F.floor(F.col("day_no") / DAYS_PER_GROUP)),
        "tile",
        "weeks",
    )
    schema = "latitude DOUBLE, longitude DOUBLE, day_no INT, neighbours BIGINT, middles ARRAY<DOUBLE>"
    median_candidates = partitioned.groupBy("tile", "weeks").applyInArrow(
        compute_tile_candidates, schema
    )

    def get_candidate_excluding_self(index: int) -> Column:
        candidates = F.col("middles")
        return F.when(
            candidates[index] < F.col(value_col), candidates[index]
        ).otherwise(candidates[index + 1])

    count = F.col("neighbours")
    median = F.when(count % 2 == 1, get_candidate_excluding_self(0)).when(
        count > 0,
        (get_candidate_excluding_self(0) + get_candidate_excluding_self(1)) / 2,
    )
    joined = indexed_days.join(median_candidates, [*_POSITION_COLUMNS, "day_no"])
    return joined.select(*days.columns, "neighbours", median.alias("neighbour_median"))


def _compute_median_candidates(tile: pa.Table, radius_km: float) -> pa.Table:
    """Return the neighbour count and the three middle values in range for each day and home position of a tile."""
    tile = tile.sort_by([("day_no", "ascending"), ("value", "ascending")])
    days, values, is_home = (
        tile[name].to_numpy() for name in ("day_no", "value", "is_home")
    )
    positions, position_ids = np.unique(
        np.stack([tile[name].to_numpy() for name in _POSITION_COLUMNS], 1),
        axis=0,
        return_inverse=True,
    )
    home_ids = np.unique(position_ids[is_home])
    results = []
    for chunk in np.array_split(
        home_ids, len(home_ids) * len(positions) // MAX_DISTANCES_PER_CHUNK + 1
    ):
        in_range = great_circle_matrix(positions[chunk], positions) <= radius_km
        for day_rows in np.split(
            np.arange(len(days)), np.flatnonzero(np.diff(days)) + 1
        ):
            has_value = np.isin(chunk, position_ids[day_rows])
            ranks = np.cumsum(
                in_range[has_value][:, position_ids[day_rows]], axis=1, dtype=np.int32
            )
            neighbour_counts = ranks[:, -1].astype(np.int64) - 1
            indices = np.stack(
                [
                    (ranks < ((neighbour_counts + 1) // 2 + i)[:, None]).sum(axis=1)
                    for i in range(3)
                ],
                1,
            )
            candidates = pa.FixedSizeListArray.from_arrays(
                values[day_rows].take(indices, mode="clip").ravel(), 3
            )
            summary = {
                "day_no": days[day_rows[:1]].repeat(len(ranks)),
                "neighbours": neighbour_counts,
            }
            coordinates = dict(zip(_POSITION_COLUMNS, positions[chunk[has_value]].T))
            results.append(
                pa.table(
                    coordinates
                    | summary
                    | {"middles": candidates.cast(pa.list_(pa.float64()))}
                )
            )
    return pa.concat_tables(results).combine_chunks()


def check_against_neighbours(
    readings: DataFrame,
    radius_km: float = 30.0,
    min_neighbours: int = 3,
    max_difference: float = 2.0,
) -> DataFrame:
    """Flag days when a location's sea-level mean differs from its neighbours' median by more than `max_difference`."""
    with_medians = with_neighbour_median(
        materialize(compute_daily_sea_level_means(readings)),
        "sea_level_mean",
        radius_km,
    )
    is_suspect = (
        F.abs(F.round(F.col("sea_level_mean") - F.col("neighbour_median"), 6))
        > max_difference
    )
    return with_medians.filter(F.col("neighbours") >= min_neighbours).select(
        "location_id",
        "local_day",
        "sea_level_mean",
        "neighbours",
        "neighbour_median",
        is_suspect.alias("suspect"),
    )


def correlate_with_lags(
    readings: DataFrame,
    radius_km: float = 30.0,
    max_lag_hours: int = 3,
    min_matches: int = 48,
) -> DataFrame:
    """Cross-correlate hourly precipitation between nearby locations, sampling `location_b` `lag_hours` later."""
    if not 0 <= max_lag_hours <= HOURS_PER_DAY:
        raise ValueError("max_lag_hours must lie in 0..24")
    pairs = _join_neighbour_series(
        _build_yearly_series(readings, finite_or_null("precipitation")), radius_km
    )
    aligned_hours = _align_lagged_hours(
        pairs.filter("location_a < location_b"), max_lag_hours
    )
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    grouped = aligned_hours.groupBy("location_a", "location_b", "lag_hours")
    correlations = grouped.agg(
        F.count("*").alias("matched_hours"), correlation.alias("correlation")
    )
    return correlations.filter(F.col("matched_hours") >= min_matches)


def fill_long_gaps(
    readings: DataFrame,
    radius_km: float = 30.0,
    max_short_gap_hours: int = 6,
    min_shared_hours: int = 48,
) -> DataFrame:
    """Impute temperatures in long gaps as the median of neighbour values, each adjusted by the pair's mean offset.

    Only hours observed by at least one neighbour are returned, so cost is bounded by the available data even for a
    gap of decades.
    """
    yearly_series = _build_yearly_series(readings, plausible_temperature())
    observed = build_hourly_series(readings, plausible_temperature(), "temperature")
    gaps = observed.select(
        F.col("location_id").alias("location_a"),
        (F.lag("hour_no").over(hourly_window()) + 1).alias("gap_start"),
        F.col("hour_no").alias("gap_end"),
    )
    gaps = materialize(
        gaps.filter(F.col("gap_end") - F.col("gap_start") > max_short_gap_hours)
    )

    shared_hours = _align_lagged_hours(
        _join_neighbour_series(yearly_series, radius_km).filter(
            "location_a != location_b"
        ),
        max_lag_hours=0,
    )
    offsets = shared_hours.groupBy("location_a", "location_b").agg(
        F.expr("avg(a - b) AS offset"), F.count("*").alias("n")
    )
    gap_years = F.sequence(
        *(F.year(day_of_hour(bound)) for bound in ("gap_start", "gap_end"))
    )
    gap_donors = gaps.join(offsets.filter(F.col("n") >= min_shared_hours), "location_a")
    gap_donors = gap_donors.withColumn("year", F.explode(gap_years))

    start = F.greatest("gap_start", "year_start", "first_no")
    end = F.least("gap_end", "year_end")
    gap_slice = F.slice(
        "values", (start - F.col("first_no") + 1).cast("int"), (end - start).cast("int")
    )
    donor_values = gap_donors.join(
        yearly_series.withColumnRenamed("location_id", "location_b"),
        ["location_b", "year"],
    ).filter(start < end)
    donor_values = donor_values.select(
        "location_a",
        "offset",
        start.alias("start"),
        F.posexplode(gap_slice).alias("hour", "value"),
    )
    local_hour = hour_start(F.col("start") + F.col("hour")).alias("local_hour")
    grouped = donor_values.filter(F.isnotnull("value")).groupBy(
        F.col("location_a").alias("location_id"), local_hour
    )
    return grouped.agg(
        F.count("*").alias("neighbours"),
        F.median(F.col("value") + F.col("offset")).alias("temperature"),
    )


def _build_yearly_series(readings: DataFrame, value: Column) -> DataFrame:
    """Build an array of hourly `values` per `year` for each location with coordinates, with nulls for missing hours.

    The array starts at hour `first_no` and overlaps each adjacent year by up to a day. The year itself covers the
    hours from `year_start` (inclusive) to `year_end` (exclusive).
    """

    def get_first_hour(day: Column) -> Column:
        return F.unix_date(day).cast("long") * HOURS_PER_DAY

    years = F.array_distinct(
        F.array(*(F.year(F.date_add("local_day", shift)) for shift in (-1, 1)))
    )
    days = build_daily_curves(readings, value).withColumn("year", F.explode(years))
    day_struct = F.struct(get_first_hour(F.col("local_day")).alias("hour_no"), "curve")
    days_by_year = days.groupBy("location_id", "year").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )

    def pad_missing_days(day: Column, index: Column) -> Column:
        missing_hours = F.coalesce(
            day["hour_no"] - F.get("days", index - 1)["hour_no"] - HOURS_PER_DAY,
            F.lit(0),
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), missing_hours.cast("int")),
            day["curve"],
        )

    series = days_by_year.join(location_positions(readings), "location_id").select(
        "location_id",
        *_POSITION_COLUMNS,
        "year",
        get_first_hour(F.expr("make_date(year, 1, 1)")).alias("year_start"),
        get_first_hour(F.expr("make_date(year + 1, 1, 1)")).alias("year_end"),
        F.col("days")[0]["hour_no"].alias("first_no"),
        F.flatten(F.transform("days", pad_missing_days)).alias("values"),
    )
    return materialize(series)


def _join_neighbour_series(yearly_series: DataFrame, radius_km: float) -> DataFrame:
    """Self-join yearly series to pair each `location_a` with every `location_b` in range, including itself."""
    tiled = repartition_for_explode(
        yearly_series.join(assign_tiles(yearly_series, radius_km), _POSITION_COLUMNS),
        "tile",
        "year",
    )
    neighbour_cols = [
        F.col(name).alias(f"other_{name}")
        for name in (*_POSITION_COLUMNS, "first_no", "values")
    ]
    neighbours = tiled.select(
        "tile", "year", F.col("location_id").alias("location_b"), *neighbour_cols
    )
    pairs = (
        tiled.filter("is_home")
        .withColumnRenamed("location_id", "location_a")
        .join(neighbours, ["tile", "year"])
    )
    return pairs.filter(
        great_circle_km(*_POSITION_COLUMNS, "other_latitude", "other_longitude")
        <= radius_km
    )


def _align_lagged_hours(pairs: DataFrame, max_lag_hours: int) -> DataFrame:
    """Explode to non-null values `a` and `b` per hour and lag. Aggregate the result directly to avoid shuffling it."""
    hour_no = F.col("first_no") + F.col("hour")
    return (
        pairs.withColumn(
            "lag_hours",
            F.explode(F.lit(list(range(-max_lag_hours, max_lag_hours + 1)))),
        )
        .select("*", F.posexplode("values").alias("hour", "a"))
        .withColumn(
            "b",
            F.get(
                "other_values",
                (hour_no + F.col("lag_hours") - F.col("other_first_no")).cast("int"),
            ),
        )
        .filter(
            F.isnotnull("a")
            & F.isnotnull("b")
            & (hour_no >= F.col("year_start"))
            & (hour_no < F.col("year_end"))
        )
    )
