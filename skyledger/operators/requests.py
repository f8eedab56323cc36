"""Archive requests, their coverage of landed readings, and backfill planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, explode_days, month_of
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.running import with_preceding_sum
from skyledger.operators.series import (
    HOURS_PER_DAY,
    count_distinct_hours,
    filter_with_location_and_time,
    with_run_id,
)
from skyledger.schema import MEASURES
from skyledger.sources.scratch import materialize

DAILY_REQUEST_QUOTA = 10_000


def build_requests(
    locations: DataFrame,
    variables: Sequence[str] = MEASURES,
    timezone: str = "Asia/Tokyo",
) -> DataFrame:
    """Build one archive request per distinct `location_id, latitude, longitude, start_date, end_date`."""
    requests = locations.select(
        "location_id", "latitude", "longitude", "start_date", "end_date"
    ).distinct()
    requests = requests.withColumns(
        {"variables": F.lit(list(variables)), "timezone": F.lit(timezone)}
    )
    return requests.select(
        F.xxhash64(*requests.columns).alias("request_id"),
        "*",
        F.localtimestamp().alias("requested_at"),
    )


def explode_requested_days(requests: DataFrame) -> DataFrame:
    """Return one row per requested `location_id` and `local_day`. Bit n of `measure_bits` marks measure n as requested."""
    measure_mask = sum(
        F.when(F.array_contains("variables", name), 1 << index).otherwise(0)
        for index, name in enumerate(MEASURES)
    )
    date_ranges = (
        requests.filter(
            F.col("location_id").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
        )
        .groupBy("location_id", "start_date", "end_date")
        .agg(F.bit_or(measure_mask).alias("measure_bits"))
    )
    days = date_ranges.withColumn("local_day", explode_days("start_date", "end_date"))
    return days.groupBy("location_id", "local_day").agg(
        F.bit_or("measure_bits").alias("measure_bits")
    )


def get_requested_readings(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct finite values covered by any request, unpivoted into `measure` and `reading`.

    Requests are reduced to one row per location-day first, so overlapping requests cannot fan out the join.
    """
    with_day = filter_with_location_and_time(readings).withColumn(
        "local_day", day_of("date_local")
    )
    matched = with_day.join(
        materialize(explode_requested_days(requests)), ["location_id", "local_day"]
    )
    requested_measures = [
        F.when(
            F.bit_get("measure_bits", F.lit(index)) == 1,
            finite_or_null(name).cast("double"),
        ).alias(name)
        for index, name in enumerate(MEASURES)
    ]
    keys = ["location_id", "date_local"]
    unpivoted = matched.select(*keys, *requested_measures).unpivot(
        keys, list(MEASURES), "measure", "reading"
    )
    return unpivoted.filter(F.col("reading").isNotNull()).distinct()


def plan_backfill(
    requests: DataFrame, readings: DataFrame, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Plan one request for each run of consecutive requested but incomplete days, per location and month.

    Requests are numbered oldest first and scheduled with at most `daily_quota` per `run_day`.
    """
    landed_hours = (
        filter_with_location_and_time(readings)
        .groupBy("location_id", day_of("date_local").alias("local_day"))
        .agg(count_distinct_hours(F.hour("date_local")).alias("hours"))
    )
    incomplete_days = (
        explode_requested_days(requests)
        .join(landed_hours, ["location_id", "local_day"], "left")
        .withColumns(
            {
                "missing": HOURS_PER_DAY - F.coalesce("hours", F.lit(0)),
                "month": month_of("local_day"),
            }
        )
        .filter(F.col("missing") > 0)
    )
    runs = (
        with_run_id(incomplete_days, ["location_id", "month"], F.unix_date("local_day"))
        .groupBy("location_id", "month", "run")
        .agg(
            F.min("local_day").alias("start_date"),
            F.max("local_day").alias("end_date"),
            F.sum("missing").alias("missing_hours"),
        )
        .drop("month", "run")
    )
    numbered_runs = with_preceding_sum(
        runs, "earlier", F.lit(1), order=["start_date", "location_id"]
    )
    request_index = F.col("earlier")
    return numbered_runs.select(
        *runs.columns,
        (request_index + 1).alias("request_no"),
        (F.floor(request_index / daily_quota) + 1).alias("run_day"),
    )
