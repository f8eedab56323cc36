"""Time series checks on each location's hourly readings: gaps, flatlines and spikes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import hour_start
from skyledger.functions.numbers import finite_or_null, sorted_percentile
from skyledger.operators.series import (
    hourly_window,
    build_hourly_series,
    value_at_hour_offset,
    plausible_temperature,
    with_run_id,
)


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return every range of missing hours between two observed hours of a location."""
    series = build_hourly_series(readings, F.lit(True), "present").withColumn(
        "next_no", F.lead("hour_no").over(hourly_window())
    )
    current_hour = F.col("hour_no")
    next_hour = F.col("next_no")
    return series.filter(next_hour - current_hour > 1).select(
        "location_id",
        hour_start(current_hour + 1).alias("first_missing"),
        hour_start(next_hour - 1).alias("last_missing"),
        (next_hour - current_hour - 1).alias("missing_hours"),
    )


def fill_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly temperatures, linearly interpolating gaps of up to `max_gap_hours`. Longer gaps stay unfilled."""
    series = build_hourly_series(
        readings, plausible_temperature(), "temperature"
    ).withColumns(
        {
            "span": F.lead("hour_no").over(hourly_window()) - F.col("hour_no"),
            "rise": F.lead("temperature").over(hourly_window()) - F.col("temperature"),
        }
    )
    span, step = F.col("span"), F.col("step")
    steps = F.sequence(
        F.lit(0), F.when(span <= max_gap_hours + 1, span - 1).otherwise(0)
    )
    return series.withColumn("step", F.explode(steps)).select(
        "location_id",
        hour_start(F.col("hour_no") + step).alias("local_hour"),
        (
            F.col("temperature")
            + F.when(step > 0, F.col("rise") * step / span).otherwise(0.0)
        ).alias("temperature"),
        (step > 0).alias("filled"),
    )


def find_flatlines(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_2m", "wind_speed_10m"),
    min_hours: int = 6,
) -> DataFrame:
    """Return runs of consecutive hours in which a measure is constant, which suggests a stuck sensor."""

    def find_measure_flatlines(measure: str) -> DataFrame:
        series = build_hourly_series(
            readings, finite_or_null(measure), "reading"
        ).withColumn("before", value_at_hour_offset("reading", -1))
        repeats = with_run_id(
            series.filter(F.col("reading") == F.col("before")),
            ["location_id"],
            "hour_no",
        )
        # A run starts one hour before its first repeated value.
        runs = repeats.groupBy("location_id", "reading", "run").agg(
            hour_start(F.min("hour_no") - 1).alias("first_hour"),
            hour_start(F.max("hour_no")).alias("last_hour"),
            (F.count("*") + 1).alias("run_hours"),
        )
        return runs.filter(F.col("run_hours") >= min_hours).select(
            "location_id",
            F.lit(measure).alias("measure"),
            "first_hour",
            "last_hour",
            "run_hours",
            "reading",
        )

    return reduce(DataFrame.unionByName, map(find_measure_flatlines, measures))


def find_spikes(readings: DataFrame, max_deviation: float = 8.0) -> DataFrame:
    """Return temperatures far from their centred 7-hour rolling median, skipping windows with fewer than 5 values."""
    window_values = F.collect_list("temperature").over(
        hourly_window().rangeBetween(-3, 3)
    )
    series = build_hourly_series(
        readings, finite_or_null("temperature_2m"), "temperature"
    ).withColumn("around", window_values)
    # The deviation from the median cannot exceed the window's range, which rules out most rows without sorting.
    candidates = series.filter(
        (F.size("around") >= 5)
        & (F.array_max("around") - F.array_min("around") > max_deviation)
    )
    return (
        candidates.withColumn("around", F.sort_array("around"))
        .withColumn("local_median", sorted_percentile("around", 0.5))
        .withColumn("deviation", F.col("temperature") - F.col("local_median"))
        .filter(F.abs(F.round("deviation", 6)) > max_deviation)
        .select(
            "location_id",
            hour_start("hour_no").alias("local_hour"),
            "temperature",
            "local_median",
            "deviation",
        )
    )
