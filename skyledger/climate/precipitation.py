"""Precipitation reports. They use the maximum finite reading per hour, so revised hours are not double-counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour, hour_start, month_of
from skyledger.functions.numbers import (
    array_sum,
    finite_or_null,
    rounded_total,
    in_range_or_null,
)
from skyledger.operators.series import (
    HOURS_PER_DAY,
    daily_window,
    hourly_window,
    build_daily_curves,
    aggregate_hourly,
    build_hourly_series,
    moving_sum,
    with_run_id,
)

WET_DAY_MM = 1.0


def find_peak_precipitation_periods(
    readings: DataFrame, durations: Sequence[int] = (1, 3, 6, 24, 72)
) -> DataFrame:
    """Find the maximum rolling total per location and duration in hours. Ties go to the earliest period."""
    # Sum extreme outliers separately so they cannot cause precision loss in windows that do not contain them.
    parts = (F.expr("IF(abs(mm) < 1e4, mm, 0)"), F.expr("IF(abs(mm) < 1e4, 0, mm)"))

    def build_rolling_stats(hours: int) -> Column:
        inlier_sum, outlier_sum, count = (
            moving_sum(part, hourly_window(), 1 - hours, 0)
            for part in (*parts, F.lit(1))
        )
        return F.struct(
            rounded_total(inlier_sum + outlier_sum).alias("peak_mm"),
            (-F.col("hour_no")).alias("earliness"),
            count.cast("int").alias("hours_present"),
            F.lit(hours).alias("duration_hours"),
        )

    rolling_stats = {f"over_{hours}": build_rolling_stats(hours) for hours in durations}
    hourly = build_hourly_series(
        readings, finite_or_null("precipitation"), "mm"
    ).withColumns(rolling_stats)
    peaks = hourly.groupBy("location_id").agg(
        F.array(*[F.max(name) for name in rolling_stats]).alias("peaks")
    )
    return peaks.select("location_id", F.inline("peaks")).select(
        "location_id",
        "duration_hours",
        "peak_mm",
        hour_start(-F.col("earliness")).alias("last_hour"),
        "hours_present",
    )


def find_rain_events(readings: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Sessionize wet hours into events. Successive wet hours in an event start at most `max_step_hours` apart."""
    wet_hours = build_hourly_series(
        readings.filter(finite_or_null("precipitation") > 0),
        F.col("precipitation"),
        "mm",
    )
    by_event = with_run_id(
        wet_hours, ["location_id"], "hour_no", max_step_hours
    ).groupBy("location_id", "run")
    return by_event.agg(
        hour_start(F.min("hour_no")).alias("first_hour"),
        hour_start(F.max("hour_no")).alias("last_hour"),
        F.count("*").alias("wet_hours"),
        F.sum("mm").alias("total_mm"),
        F.max("mm").alias("peak_mm"),
        hour_start(F.max_by("hour_no", F.struct("mm", -F.col("hour_no")))).alias(
            "peak_hour"
        ),
    ).drop("run")


def find_dry_spells(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of dry days and flag those ended by a wet day. An incomplete day can count as wet, but never as dry."""
    daily = build_daily_curves(readings, finite_or_null("precipitation")).withColumn(
        "mm", rounded_total(array_sum("curve"))
    )
    daily = daily.withColumn(
        "next_mm", F.max("mm").over(daily_window().rangeBetween(1, 1))
    )
    dry_days = daily.filter(
        (F.col("hours_present") == HOURS_PER_DAY) & (F.col("mm") < WET_DAY_MM)
    )
    return (
        with_run_id(dry_days, ["location_id"], F.unix_date("local_day"))
        .groupBy("location_id", "run")
        .agg(
            F.min("local_day").alias("first_day"),
            F.max("local_day").alias("last_day"),
            F.count("*").cast("int").alias("dry_days"),
            rounded_total(F.sum("mm")).alias("total_mm"),
            (F.count_if(F.col("next_mm") >= WET_DAY_MM) > 0).alias("ended_by_rain"),
        )
        .filter(F.col("dry_days") >= min_days)
        .drop("run")
    )


def compute_soil_water_balance(
    readings: DataFrame, capacity_mm: float = 20.0, loss_mm_per_sun_hour: float = 0.5
) -> DataFrame:
    """Compute the daily topsoil water balance, runoff and deficit, starting at full capacity.

    Any sequence of daily updates composes into one: add the net total, then clamp between the ending levels for
    initially empty and initially full soil. Each month is pre-aggregated to those three values, so a day depends only
    on its own month and one row per preceding month.
    """

    def apply_daily_changes(initial_level: Column, days: Column) -> Column:
        return F.aggregate(
            days,
            initial_level,
            lambda acc, day: _clamp(acc + day["net_mm"], zero, capacity),
        )

    zero = F.lit(0.0)
    capacity = F.lit(float(capacity_mm))
    hourly = aggregate_hourly(
        readings,
        "precipitation",
        sunshine=in_range_or_null("sunshine_duration", 0, 3600),
    )
    loss = F.coalesce(F.sum("sunshine"), zero) * loss_mm_per_sun_hour / 3600
    daily = hourly.groupBy(
        "location_id", day_of_hour("hour_no").alias("local_day")
    ).agg((F.coalesce(F.sum("precipitation"), zero) - loss).alias("net_mm"))
    monthly = daily.groupBy("location_id", month_of("local_day").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("local_day", "net_mm"))).alias("days"),
        F.sum("net_mm").alias("net"),
    )
    month_days = F.col("days")
    summary = F.struct(
        "net",
        apply_daily_changes(zero, month_days).alias("low"),
        apply_daily_changes(capacity, month_days).alias("high"),
    )
    prior_months = (
        Window.partitionBy("location_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_level = F.aggregate(
        "earlier",
        capacity,
        lambda acc, month: _clamp(acc + month["net"], month["low"], month["high"]),
    )
    monthly = monthly.withColumn(
        "earlier", F.collect_list(summary).over(prior_months)
    ).withColumn("opening", opening_level)

    daily = monthly.select(
        "location_id",
        "opening",
        "days",
        F.posexplode("days").alias("days_before", "day"),
    )
    raw_level = apply_daily_changes(
        F.col("opening"), F.slice("days", 1, F.col("days_before"))
    ) + F.col("day.net_mm")
    return daily.select("location_id", "day.*", raw_level.alias("level")).select(
        "location_id",
        "local_day",
        "net_mm",
        _clamp(F.col("level"), zero, capacity).alias("water_mm"),
        F.greatest(F.col("level") - capacity, zero).alias("runoff_mm"),
        F.greatest(zero - F.col("level"), zero).alias("deficit_mm"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)
