"""Regular hourly time series built from landed readings.

Duplicates and revisions are resolved by taking each measure's maximum valid value per hour. This happens before the
first shuffle and caps each location at 8,784 hours a year regardless of its input size, so windows partitioned by
location are safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.clock import day_of, hour_number
from skyledger.functions.numbers import array_sum, finite_or_null, in_range_or_null
from skyledger.operators.shuffles import repartition_for_explode

HOURS_PER_DAY = 24


def plausible_temperature() -> Column:
    return in_range_or_null("temperature_2m", -90, 60)


def plausible_humidity() -> Column:
    return in_range_or_null("relative_humidity_2m", 0, 100)


def filter_with_location_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `location_id` and `date_local`."""
    return readings.filter("location_id IS NOT NULL AND date_local IS NOT NULL")


def filter_by_local_days(
    records: DataFrame, first_day: date | Column, last_day: date | Column
) -> DataFrame:
    """Keep records whose local day is between `first_day` and `last_day`, inclusive."""
    return records.filter(day_of("date_local").between(first_day, last_day))


def aggregate_hourly(
    readings: DataFrame, *measures: str, **named_exprs: Column
) -> DataFrame:
    """Aggregate readings to one row per `location_id` and `hour_no`.

    Each row has the maximum finite value of each named measure and the maximum of each expression in `named_exprs`.
    """
    value_exprs = {**{name: finite_or_null(name) for name in measures}, **named_exprs}
    by_hour = filter_with_location_and_time(readings).groupBy(
        "location_id", hour_number("date_local").alias("hour_no")
    )
    return by_hour.agg(
        *[F.max(value).alias(name) for name, value in value_exprs.items()]
    )


def build_daily_curves(readings: DataFrame, value: Column) -> DataFrame:
    """Build a `curve` array of 24 hourly values, and `hours_present`, for each location-day with any non-null value.

    Pivoting the day in a single aggregation shuffles one row per day instead of one per hour.
    """
    hours = filter_with_location_and_time(readings).select(
        "location_id",
        day_of("date_local").alias("local_day"),
        F.hour("date_local").alias("hour"),
        value.alias("value"),
    )
    curve_sql = ", ".join(
        f"max(IF(hour = {hour}, value, NULL))" for hour in range(HOURS_PER_DAY)
    )
    return (
        hours.filter(F.col("value").isNotNull())
        .groupBy("location_id", "local_day")
        .agg(
            F.expr(f"array({curve_sql})").alias("curve"),
            count_distinct_hours("hour").alias("hours_present"),
        )
    )


def count_distinct_hours(hour: ColumnOrName) -> Column:
    """Return an aggregate that counts distinct hours of the day, using a bitmask to avoid a second shuffle."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), as_column(hour)))
    )


def complete_days(readings: DataFrame) -> DataFrame:
    """Return the `curve`, `high` and `mean` of location-days with a plausible temperature in all 24 hours."""
    days = build_daily_curves(readings, plausible_temperature()).filter(
        F.col("hours_present") == HOURS_PER_DAY
    )
    mean = array_sum("curve") / HOURS_PER_DAY
    return days.select(
        "location_id",
        "local_day",
        "curve",
        F.array_max("curve").alias("high"),
        mean.alias("mean"),
    )


def build_hourly_series(
    readings: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return one row per `location_id` and `hour_no` with a non-null value, partitioned by location for windowing."""
    days = repartition_for_explode(build_daily_curves(readings, value), "location_id")
    hours = days.select(
        "location_id",
        "local_day",
        F.posexplode_outer("curve").alias("hour", output_col),
    )
    hour_no = F.unix_date("local_day").cast("long") * HOURS_PER_DAY + F.col("hour")
    return hours.filter(F.col(output_col).isNotNull()).select(
        "location_id", hour_no.alias("hour_no"), output_col
    )


def hourly_window() -> WindowSpec:
    """Return a per-location window ordered by hour. Range frames are measured in clock hours."""
    return Window.partitionBy("location_id").orderBy("hour_no")


def daily_window() -> WindowSpec:
    """Return a per-location window ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("location_id").orderBy(F.unix_date("local_day"))


def value_at_hour_offset(value: ColumnOrName, hours: int) -> Column:
    """Return the value exactly `hours` clock hours later (earlier if negative), or null if that hour is missing."""
    if abs(hours) == 1:
        # The target hour can only be the adjacent row, and `lead` is much faster than a range frame.
        is_adjacent = (
            F.lead("hour_no", hours).over(hourly_window()) == F.col("hour_no") + hours
        )
        return F.when(is_adjacent, F.lead(value, hours).over(hourly_window()))
    return F.max(value).over(hourly_window().rangeBetween(hours, hours))


def moving_sum(value: ColumnOrName, window: WindowSpec, start: int, end: int) -> Column:
    """Return the sum over the range frame from `start` to `end`, or 0 if the frame is empty.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same for any frame
    size, and is equally precise as long as the values are of similar magnitude.
    """
    sum_through_end = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, end)
    )
    sum_before_start = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, start - 1)
    )
    return F.coalesce(sum_through_end - sum_before_start, sum_through_end, F.lit(0))


def moving_average(value: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Return the mean over the range frame from `start` to `end`, or null if it has no non-null values."""
    non_null_count = moving_sum(value.isNotNull().cast("int"), window, start, end)
    return F.try_divide(moving_sum(value, window, start, end), non_null_count)


def with_run_id(
    df: DataFrame,
    by: Sequence[str],
    start: ColumnOrName,
    max_gap: int | Column = 1,
    end: ColumnOrName | None = None,
) -> DataFrame:
    """Add a gaps-and-islands `run` id per group. A row starting more than `max_gap` after all prior rows opens a run.

    Rows are treated as points unless `end` is given, in which case they are intervals and may overlap.
    """
    window = Window.partitionBy(*by).orderBy("_start")
    preceding_max_end = F.max("_start" if end is None else end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(
        F.col("_start") - preceding_max_end > max_gap, F.lit(True)
    )
    flagged = df.withColumn("_start", as_column(start)).withColumn(
        "_opens_run", is_run_start
    )
    return flagged.withColumn("run", F.count_if("_opens_run").over(window)).drop(
        "_start", "_opens_run"
    )


def with_weather_family(df: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Add the `family` of each row's `weather_code`; null if the code is null or unknown."""
    return df.join(weather_codes, "weather_code", "left")
