"""Location positions, city names and attribute history derived from readings."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, epoch
from skyledger.functions.geo import is_valid_position
from skyledger.functions.numbers import finite_or_null, nan_to_null
from skyledger.operators.series import daily_window, filter_with_location_and_time
from skyledger.schema import LOCATION_ATTRIBUTES
from skyledger.sources.scratch import materialize


def location_positions(readings: DataFrame) -> DataFrame:
    """Return the minimum valid position and minimum `elevation` (default 0) of each location with a valid position."""
    by_position = readings.filter(F.col("location_id").isNotNull()).groupBy(
        "location_id", "latitude", "longitude"
    )
    position = F.when(is_valid_position(), F.struct("latitude", "longitude"))
    return (
        by_position.agg(F.min(finite_or_null("elevation")).alias("elevation"))
        .groupBy("location_id")
        .agg(
            F.min(position).alias("position"),
            F.coalesce(F.min("elevation"), F.lit(0.0)).alias("elevation"),
        )
        .filter(F.col("position").isNotNull())
        .select("location_id", "position.*", "elevation")
    )


def get_latest_cities(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest non-empty `city` per location and `extra_keys`. Ties go to the name that sorts first."""
    with_city = filter_with_location_and_time(readings).filter(F.col("city") != "")
    last_used = with_city.groupBy("location_id", *extra_keys, "city").agg(
        (epoch() - F.max("date_local")).alias("age")
    )
    return last_used.groupBy("location_id", *extra_keys).agg(
        F.min_by("city", F.struct("age", "city")).alias("city")
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location dimension, with a new version whenever attributes change between readings.

    Conflicts at the same timestamp resolve to the minimum attributes, nulls last. Changes are numbered within each
    day and linked across days through a daily summary, so no task holds all changes of a location.
    """
    numeric_cols = {
        name: nan_to_null(name) for name in ("latitude", "longitude", "elevation")
    }
    cleaned = (
        filter_with_location_and_time(readings)
        .withColumns(numeric_cols)
        .select("location_id", "date_local", *LOCATION_ATTRIBUTES)
    )
    nulls_last = [
        sort_key
        for name in LOCATION_ATTRIBUTES
        for sort_key in (F.isnull(name), F.col(name))
    ]
    deduplicated = cleaned.groupBy("location_id", "date_local").agg(
        F.min_by(F.struct(*LOCATION_ATTRIBUTES), F.struct(*nulls_last)).alias(
            "attributes"
        )
    )
    day_key = ["location_id", "local_day"]
    intraday_window = Window.partitionBy(day_key).orderBy("date_local")
    is_changed = ~F.col("attributes").eqNullSafe(
        F.lag("attributes").over(intraday_window)
    )
    changes = (
        deduplicated.withColumn("local_day", day_of("date_local"))
        .withColumn("changed", is_changed)
        .filter("changed")
    )
    intraday_cols = {
        "place": F.row_number().over(intraday_window),
        "next_in_day": F.lead("date_local").over(intraday_window),
    }
    changes = materialize(changes.withColumns(intraday_cols))
    versions = changes.join(
        _get_day_boundaries(changes.groupBy(day_key)), day_key
    ).filter(F.col("place") > F.col("continued"))
    return versions.select(
        "location_id",
        (F.col("versions_before") + F.col("place") - F.col("continued"))
        .cast("int")
        .alias("version_no"),
        "attributes.*",
        F.col("date_local").alias("valid_from"),
        F.coalesce("next_in_day", "next_start").alias("valid_to"),
    )


def _get_day_boundaries(changes_by_day: GroupedData) -> DataFrame:
    """Return, per location-day, the number of earlier versions and the start of the first version on a later day.

    `continued` is 1 if the day starts with the attributes that the previous day ended with.
    """
    days = changes_by_day.agg(
        F.count("*").alias("changes"),
        F.min_by("attributes", "place").alias("opening"),
        F.max_by("attributes", "place").alias("closing"),
        F.min("date_local").alias("first_time"),
        F.min("next_in_day").alias("second_time"),
    )
    days = days.withColumn(
        "continued",
        F.col("opening").eqNullSafe(F.lag("closing").over(daily_window())).cast("int"),
    )
    new_version_count = F.col("changes") - F.col("continued")
    first_valid_from = F.when(F.col("continued") == 1, F.col("second_time")).otherwise(
        F.col("first_time")
    )
    later_days_window = (
        Window.partitionBy("location_id")
        .orderBy(F.desc("local_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return days.select(
        "location_id",
        "local_day",
        "continued",
        (F.sum(new_version_count).over(daily_window()) - new_version_count).alias(
            "versions_before"
        ),
        F.min(first_valid_from).over(later_days_window).alias("next_start"),
    )
