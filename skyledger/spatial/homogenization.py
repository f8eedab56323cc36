"""Detect and correct persistent level shifts in a series, such as those caused by a relocated or replaced sensor."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.shuffles import repartition_for_explode
from skyledger.sources.scratch import materialize
from skyledger.spatial.neighbours import (
    compute_daily_sea_level_means,
    with_neighbour_median,
)

# With fewer neighbours, a shift in one of them would move the median and be misattributed to this location.
MIN_NEIGHBOURS = 3

# Minimum shift size, in standard errors, to be significant against day-to-day noise.
MIN_T_STATISTIC = 5.0


def homogenize(
    readings: DataFrame,
    radius_km: float = 50.0,
    min_shift: float = 1.0,
    min_days: int = 7,
) -> DataFrame:
    """Return daily mean temperatures with earlier segments adjusted to each location's latest level.

    Neighbours share the same weather, so a location's `departure` from their median is stable unless the location
    itself changed. A step of at least `min_shift` degrees, with at least `min_days` days on either side, is reported
    as `shift` on the first day of the new segment. Locations with too few neighbours are not adjusted.
    """
    departures = _compute_departures(
        materialize(compute_daily_sea_level_means(readings)), radius_km
    )

    @F.pandas_udf("array<double>")
    def find_shifts_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: find_shifts(
                np.asarray(values, dtype=float), min_shift, min_days
            )
        )

    # Each location's collected array is bounded at one element per calendar day.
    day_struct = F.struct(
        "local_day", F.col("mean").alias("mean_temperature"), "neighbours", "departure"
    )
    by_location = repartition_for_explode(departures, "location_id").groupBy(
        "location_id"
    )
    location_series = by_location.agg(
        F.sort_array(F.collect_list(day_struct)).alias("day")
    )
    daily_steps = (
        location_series.withColumn("step", find_shifts_udf("day.departure"))
        .select("location_id", F.inline(F.arrays_zip("day", "step")))
        .select("location_id", "day.*", "step")
    )
    adjustment = F.sum("step").over(
        Window.partitionBy("location_id").orderBy(F.desc("local_day"))
    ) - F.col("step")
    return (
        daily_steps.withColumns(
            {"shift": F.nullif("step", F.lit(0.0)), "adjustment": adjustment}
        )
        .withColumn(
            "adjusted_temperature", F.col("mean_temperature") + F.col("adjustment")
        )
        .drop("step")
    )


def _compute_departures(daily_means: DataFrame, radius_km: float) -> DataFrame:
    """Compute departures from the neighbour median in two passes.

    Removing each location's median offset first keeps the neighbour median stable when the set of neighbours changes.
    """
    first_pass = with_neighbour_median(daily_means, "sea_level_mean", radius_km)
    offset = F.median(F.col("sea_level_mean") - F.col("neighbour_median")).over(
        Window.partitionBy("location_id")
    )
    centred = first_pass.select(
        *daily_means.columns,
        (F.col("sea_level_mean") - F.coalesce(offset, F.lit(0.0))).alias("centred"),
    )
    second_pass = with_neighbour_median(materialize(centred), "centred", radius_km)
    departure = F.when(
        F.col("neighbours") >= MIN_NEIGHBOURS,
        F.col("centred") - F.col("neighbour_median"),
    )
    return second_pass.withColumn("departure", departure)


def find_shifts(departures: np.ndarray, min_shift: float, min_days: int) -> np.ndarray:
    """Return the size of the level shift starting on each day, or 0 if there is none. NaN days are skipped.

    Uses binary segmentation: the series is split recursively at its most significant changepoint. Small or
    insignificant steps are pruned only afterwards, weakest first, so shifts that later revert are also detected.
    """
    valid_idx = np.flatnonzero(~np.isnan(departures))
    values = departures[valid_idx]
    changepoints, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_changepoint(values[start:end], min_days):
            changepoints.append(start + split)
            pending += [(start, start + split), (start + split, end)]

    changepoints.sort()
    shifts = np.zeros(len(departures))
    while changepoints:
        segments = np.split(values, changepoints)
        steps = np.diff([np.median(segment) for segment in segments])
        scores = np.abs(steps) / np.maximum(
            min_shift, MIN_T_STATISTIC * _compute_step_standard_errors(segments)
        )
        if scores.min() >= 1:
            shifts[valid_idx[changepoints]] = steps
            break
        del changepoints[scores.argmin()]
    return shifts


def _compute_step_standard_errors(segments: list[np.ndarray]) -> np.ndarray:
    """Compute each step's standard error, using effective sample sizes because daily weather is autocorrelated."""
    residuals = np.concatenate([segment - segment.mean() for segment in segments])
    autocorrelation = np.clip(
        residuals[1:] @ residuals[:-1] / max(residuals @ residuals, 1e-12), 0, 0.95
    )
    effective_sizes = (
        np.array([len(segment) for segment in segments])
        * (1 - autocorrelation)
        / (1 + autocorrelation)
    )
    return residuals.std() * np.sqrt(1 / effective_sizes[1:] + 1 / effective_sizes[:-1])


def _find_best_changepoint(values: np.ndarray, min_days: int) -> int | None:
    """Return the split index that explains the most variance, or None if no split is significant."""
    count = len(values)
    if count < max(2 * min_days, 3):
        return None
    centred = values - values.mean()
    splits = np.arange(min_days, count - min_days + 1)
    explained_ss = (
        np.cumsum(centred)[splits - 1] ** 2 * count / (splits * (count - splits))
    )
    residual_var = (centred @ centred - explained_ss.max()) / (count - 2)
    return (
        int(splits[explained_ss.argmax()])
        if explained_ss.max() > MIN_T_STATISTIC**2 * max(residual_var, 1e-12)
        else None
    )
