"""Temperature reports, based on the maximum plausible reading per hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour, hour_of_day, hour_start, month_of
from skyledger.functions.numbers import array_sum, sorted_percentile
from skyledger.operators.series import (
    HOURS_PER_DAY,
    daily_window,
    complete_days,
    build_daily_curves,
    build_hourly_series,
    plausible_temperature,
)

FIRST_NIGHT_HOUR = 18
LAST_NIGHT_HOUR = 8


def compute_diurnal_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles per location, month and hour of day. Each group has at most 31 values."""
    daily = build_daily_curves(readings, plausible_temperature())
    monthly = daily.groupBy(
        "location_id", month_of("local_day").alias("local_month")
    ).agg(F.collect_list("curve").alias("curves"))
    values_at_hour = F.transform("curves", lambda curve: F.get(curve, "hour_of_day"))
    hourly = monthly.withColumn(
        "hour_of_day", F.explode(F.lit(list(range(HOURS_PER_DAY))))
    )
    hourly = hourly.filter(
        F.exists("curves", lambda curve: F.get(curve, "hour_of_day").isNotNull())
    )
    return hourly.withColumn(
        "ascending", F.sort_array(F.array_compact(values_at_hour))
    ).select(
        "location_id",
        "local_month",
        "hour_of_day",
        F.size("ascending").cast("long").alias("readings"),
        (array_sum("ascending") / F.size("ascending")).alias("mean"),
        *[
            sorted_percentile("ascending", percent / 100).alias(f"p{percent}")
            for percent in (10, 50, 90)
        ],
    )


def compute_temperature_anomalies(
    readings: DataFrame, baseline_days: int = 30, min_baseline_days: int = 5
) -> DataFrame:
    """Compute the z-score of each complete day's high against the preceding calendar days, and flag record highs."""
    baseline = daily_window().rangeBetween(-baseline_days, -1)
    high = F.col("high")
    daily_stats = complete_days(readings).select(
        "location_id",
        "local_day",
        "high",
        F.count(high).over(baseline).cast("int").alias("baseline_days"),
        F.avg(high).over(baseline).alias("mean"),
        F.when(
            F.min(high).over(baseline) < F.max(high).over(baseline),
            F.stddev(high).over(baseline),
        ).alias("spread"),
        F.max(high)
        .over(daily_window().rangeBetween(Window.unboundedPreceding, -1))
        .alias("record"),
    )
    baseline_mean = F.when(F.col("baseline_days") >= min_baseline_days, F.col("mean"))
    return daily_stats.select(
        "location_id",
        "local_day",
        "high",
        "baseline_days",
        baseline_mean.alias("baseline_mean"),
        F.try_divide(high - baseline_mean, F.col("spread")).alias("z_score"),
        F.coalesce(high > F.col("record"), F.lit(False)).alias("is_record"),
    )


def accumulate_degree_days(
    readings: DataFrame, growing_base: float = 5.0, heating_base: float = 18.0
) -> DataFrame:
    """Compute growing and heating degree days from the midpoint of each day's range, with year-to-date totals."""
    midpoint = F.col("mid_temperature")
    daily = build_daily_curves(readings, plausible_temperature()).select(
        "location_id",
        "local_day",
        ((F.array_max("curve") + F.array_min("curve")) / 2).alias("mid_temperature"),
    )
    daily = daily.withColumns(
        {
            "growing": F.greatest(midpoint - growing_base, F.lit(0.0)),
            "heating": F.greatest(heating_base - midpoint, F.lit(0.0)),
        }
    )
    year_to_date = Window.partitionBy("location_id", F.year("local_day")).orderBy(
        "local_day"
    )
    return daily.withColumns(
        {
            f"{name}_to_date": F.sum(name).over(year_to_date)
            for name in ("growing", "heating")
        }
    )


def find_frost_nights(readings: DataFrame) -> DataFrame:
    """Return frost onset, duration and severity for each night with frost. Nights are keyed by their start date."""
    temperature = F.col("temperature")
    is_frost = temperature < 0
    return (
        build_hourly_series(readings, plausible_temperature(), "temperature")
        .filter(
            ~hour_of_day("hour_no").between(LAST_NIGHT_HOUR + 1, FIRST_NIGHT_HOUR - 1)
        )
        .groupBy(
            "location_id",
            day_of_hour(F.col("hour_no") - FIRST_NIGHT_HOUR).alias("night_of"),
        )
        .agg(
            F.count("*").cast("int").alias("hours_present"),
            F.count_if(is_frost).cast("int").alias("frost_hours"),
            hour_start(F.min(F.when(is_frost, F.col("hour_no")))).alias("first_frost"),
            F.min(temperature).alias("lowest"),
            F.sum(F.when(is_frost, -temperature)).alias("degree_hours"),
        )
        .filter(F.col("frost_hours") > 0)
    )
