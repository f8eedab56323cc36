"""Grid interpolation and regional aggregation of readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, day_of_hour
from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle_km
from skyledger.operators.geocoding import with_nearest_place
from skyledger.operators.locations import location_positions
from skyledger.operators.series import (
    aggregate_hourly,
    filter_with_location_and_time,
    plausible_temperature,
)
from skyledger.sources.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]


def interpolate_highs(
    readings: DataFrame, step_degrees: float = 0.25, radius_km: float = 30.0
) -> DataFrame:
    """Interpolate daily highs to a regular grid by inverse squared distance weighting, with a 1 km minimum distance.

    Locations with the same position are pre-aggregated, then joined to the grid points within `radius_km`.
    """
    positions = location_positions(readings).drop("elevation")
    daily_highs = (
        filter_with_location_and_time(readings)
        .filter(plausible_temperature().isNotNull())
        .groupBy("location_id", day_of("date_local").alias("local_day"))
        .agg(F.max("temperature_2m").alias("high"))
    )
    by_position_day = daily_highs.join(positions, "location_id").groupBy(
        *_POSITION_COLUMNS, "local_day"
    )
    position_totals = by_position_day.agg(
        F.count("*").alias("ids"), F.sum("high").alias("highs")
    )
    weights = _get_nearby_grid_points(
        positions.select(_POSITION_COLUMNS).distinct(), step_degrees, radius_km
    )
    weight = F.col("weight")
    return (
        position_totals.join(weights, _POSITION_COLUMNS)
        .groupBy("local_day", "grid_latitude", "grid_longitude")
        .agg(
            F.sum("ids").alias("locations"),
            (F.sum(weight * F.col("highs")) / F.sum(weight * F.col("ids"))).alias(
                "high"
            ),
        )
    )


def _get_nearby_grid_points(
    positions: DataFrame, step: float, radius_km: float
) -> DataFrame:
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    num_cols = round(360 / step)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    lon_delta = F.when(F.abs(latitude) + lat_delta >= 90, 180.0).otherwise(
        F.degrees(
            F.asin(
                F.least(
                    math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0)
                )
            )
        )
    )
    grid_rows = F.sequence(
        F.floor((latitude - lat_delta) / step), F.ceil((latitude + lat_delta) / step)
    )
    west_idx = F.floor((longitude - lon_delta) / step)
    east_idx = F.least(F.ceil((longitude + lon_delta) / step), west_idx + num_cols - 1)
    return (
        positions.withColumn("row", F.explode(grid_rows))
        .withColumn("column", F.explode(F.sequence(west_idx, east_idx)))
        .select(
            *_POSITION_COLUMNS,
            (F.col("row") * step).alias("grid_latitude"),
            (
                (
                    F.pmod(F.col("column") + num_cols // 2, F.lit(num_cols))
                    - num_cols // 2
                )
                * step
            ).alias("grid_longitude"),
        )
        .withColumn(
            "km", great_circle_km(*_POSITION_COLUMNS, "grid_latitude", "grid_longitude")
        )
        .filter((F.col("km") <= radius_km) & (F.abs("grid_latitude") <= 90))
        .withColumn("weight", F.pow(F.greatest("km", F.lit(1.0)), -2))
    )


def roll_up_regions(readings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by state and day, with subtotals and a grand total.

    All location-hours are weighted equally.
    """
    location_states = with_nearest_place(
        materialize(location_positions(readings)), gazetteer, "state"
    )
    hourly = aggregate_hourly(
        readings, "precipitation", temperature=plausible_temperature()
    ).dropna()
    daily = hourly.groupBy(
        "location_id", day_of_hour("hour_no").alias("local_day")
    ).agg(
        F.count("*").alias("hours"),
        F.sum("temperature").alias("temperature_sum"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.sum("precipitation").alias("precipitation_sum"),
    )
    cube = daily.join(
        location_states.select("location_id", "state"), "location_id"
    ).cube("state", "local_day")
    totals = cube.agg(
        F.get(
            F.lit(["state_day", "state", "day", "all"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.count_distinct("location_id").alias("locations"),
        F.sum("hours").alias("hour_count"),
        (F.sum("temperature_sum") / F.sum("hours")).alias("mean_temperature"),
        F.min("low").alias("min_temperature"),
        F.max("high").alias("max_temperature"),
        (F.sum("precipitation_sum") / F.sum("hours")).alias("mean_precipitation"),
    )
    return totals.select("grain", *totals.drop("grain").columns)
