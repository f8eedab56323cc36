"""Conflict resolution for readings with multiple versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    day_of,
    day_of_hour,
    from_epoch_seconds,
    hour_number,
)
from skyledger.functions.numbers import finite_or_null, rounded_total
from skyledger.operators import archive
from skyledger.operators.locations import get_latest_cities
from skyledger.operators.series import (
    daily_window,
    filter_with_location_and_time,
    plausible_temperature,
)
from skyledger.operators.shuffles import aggregate_mostly_unique
from skyledger.operators.staging import deduplicate_readings
from skyledger.schema import MEASURES
from skyledger.sources.scratch import materialize

SOURCES_TYPE = "ARRAY<STRUCT<fetched_at: TIMESTAMP_NTZ, response_id: BIGINT>>"

_HOUR_KEY = ("location_id", "date_utc")
_VERSION = ("fetched_at", "response_id")


def build_resolved_daily_fact(readings: DataFrame) -> DataFrame:
    """Build a daily fact with exactly one row per location and day, counting each hour once.

    `overcount_mm` is the excess precipitation that the plain daily model reports by summing every revision. `city` is
    the location's latest name as of that day.
    """
    measurements = deduplicate_readings(filter_with_location_and_time(readings)).select(
        "location_id",
        hour_number("date_local").alias("hour_no"),
        plausible_temperature().alias("temperature"),
        finite_or_null("precipitation").alias("precipitation"),
    )
    hours = aggregate_mostly_unique(
        materialize(measurements),
        ["location_id", "hour_no"],
        F.max("temperature").alias("temperature"),
        F.max("precipitation").alias("precipitation"),
        F.sum("precipitation").alias("all_versions"),
    )
    days = hours.groupBy("location_id", day_of_hour("hour_no").alias("local_day")).agg(
        F.round(F.max("temperature"), 2).alias("max_temperature"),
        F.round(F.min("temperature"), 2).alias("min_temperature"),
        rounded_total(F.sum("precipitation")).alias("precipitation_mm"),
        rounded_total(F.sum("all_versions") - F.sum("precipitation")).alias(
            "overcount_mm"
        ),
    )
    daily_cities = get_latest_cities(
        readings.withColumn("local_day", day_of("date_local")), "local_day"
    )
    with_city = daily_cities.join(days, ["location_id", "local_day"], "right")
    return with_city.withColumn(
        "city", F.last("city", ignorenulls=True).over(daily_window())
    )


def get_latest_versions(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest `msg_offset` for each key."""
    value_cols = [name for name in messages.columns if name not in keys]
    latest = messages.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "msg_offset").alias("latest")
    )
    return latest.select(*keys, "latest.*").select(messages.columns)


def build_versioned_hours(responses: DataFrame) -> DataFrame:
    """Explode responses that have a location into hourly rows, versioned by `fetched_at` and `response_id`.

    `sources` is null until a row retains a value from an older response. It then holds each measure's source response.
    """
    hours = archive.explode_hourly(responses, ("location_id", *_VERSION)).dropna(
        subset=_HOUR_KEY
    )
    return hours.withColumn("sources", F.lit(None).cast(SOURCES_TYPE))


def find_unmergeable_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses that `build_versioned_hours` fully or partly drops, with a `reason` column."""
    last_time_sql = "try_add(hourly.time_start, try_multiply(hourly.step_seconds, size(get(hourly.variables, 0)) - 1))"
    reason = (
        F.when(archive.shape_status() != "ok", archive.shape_status())
        .when(F.isnull("location_id"), "no_location")
        .when(
            F.isnull(from_epoch_seconds("hourly.time_start"))
            | F.isnull(from_epoch_seconds(last_time_sql)),
            "off_calendar",
        )
    )
    return (
        archive.filter_successful(responses)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )


def newest_values(rows: DataFrame) -> DataFrame:
    """Merge versioned hours into one row per location and timestamp, keeping each measure's latest non-null value."""

    def latest_value_sql(index: int, name: str) -> str:
        version_sql = ", ".join(
            f"nvl(sources[{index}].{field}, {field}) AS {field}" for field in _VERSION
        )
        return f"max(IF({name} IS NULL, NULL, struct({version_sql}, {name} AS value))) AS {name}"

    merged = rows.groupBy(*_HOUR_KEY).agg(
        F.max(F.struct(*_VERSION)).alias("newest"),
        *[F.expr(latest_value_sql(*measure)) for measure in enumerate(MEASURES)],
    )
    has_older_value = " OR ".join(
        f"{name}.response_id != newest.response_id" for name in MEASURES
    )
    sources_sql = ", ".join(
        f"struct({name}.fetched_at, {name}.response_id)" for name in MEASURES
    )
    value_exprs = [f"{name}.value AS {name}" for name in MEASURES]
    return merged.selectExpr(
        *_HOUR_KEY,
        *value_exprs,
        "newest.*",
        f"IF({has_older_value}, array({sources_sql}), NULL) AS sources",
    )
