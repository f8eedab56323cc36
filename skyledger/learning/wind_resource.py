"""Wind resource assessment for each location at turbine hub height."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour, month_of
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.series import build_hourly_series

KMH_PER_METRE_PER_SECOND = 3.6
AIR_DENSITY = 1.225


@dataclass(frozen=True)
class Turbine:
    """A turbine power curve: cubic in wind speed from `cut_in` to `rated_speed`, zero above `cut_out` (all in m/s)."""

    rated_mw: float = 3.0
    cut_in: float = 3.0
    rated_speed: float = 12.0
    cut_out: float = 25.0


def assess_wind(readings: DataFrame, min_hours: int = 48) -> DataFrame:
    """Compute the mean speed, power density and Weibull fit over the hours with positive wind speed at 100 metres.

    Spark aggregates each location's speeds into a histogram of a few hundred values, which the UDF then fits.
    """

    @F.pandas_udf("weibull_shape DOUBLE, weibull_scale DOUBLE")
    def fit_weibull_udf(speeds: pd.Series, counts: pd.Series) -> pd.DataFrame:
        fits = [fit_weibull(*histogram) for histogram in zip(speeds, counts)]
        return pd.DataFrame(
            fits, columns=["weibull_shape", "weibull_scale"], dtype=float
        )

    speed, hours = F.col("speed"), F.col("count")
    hourly = build_hourly_series(
        readings, finite_or_null("wind_speed_100m") / KMH_PER_METRE_PER_SECOND, "speed"
    )
    location_stats = (
        hourly.where(speed > 0)
        .groupBy("location_id", "speed")
        .count()
        .groupBy("location_id")
        .agg(
            F.sum(hours).alias("hour_count"),
            (F.sum(speed * hours) / F.sum(hours)).alias("mean_speed"),
            (F.sum(F.pow(speed, 3) * hours) / F.sum(hours) * AIR_DENSITY / 2).alias(
                "power_density"
            ),
            F.collect_list(F.struct(speed, hours)).alias("histogram"),
        )
        .where(F.col("hour_count") >= min_hours)
    )
    fitted = location_stats.withColumn(
        "fit", fit_weibull_udf("histogram.speed", "histogram.count")
    )
    return fitted.select(
        "location_id", "hour_count", "mean_speed", "power_density", "fit.*"
    )


def estimate_yield(readings: DataFrame, turbine: Turbine = Turbine()) -> DataFrame:
    """Estimate a turbine's energy yield at 100 metres hub height per location and month, over the observed hours."""
    speed = F.col("speed")
    ramp = (F.pow(speed, 3) - turbine.cut_in**3) / (
        turbine.rated_speed**3 - turbine.cut_in**3
    )
    load_factor = F.when(
        speed.between(turbine.cut_in, turbine.cut_out), F.least(ramp, F.lit(1.0))
    ).otherwise(0.0)
    hourly = build_hourly_series(
        readings, finite_or_null("wind_speed_100m") / KMH_PER_METRE_PER_SECOND, "speed"
    ).where(speed >= 0)
    return hourly.groupBy(
        "location_id", month_of(day_of_hour("hour_no")).alias("local_month")
    ).agg(
        F.count("*").alias("hour_count"),
        F.count_if(speed < turbine.cut_in).alias("calm_hours"),
        F.count_if(speed > turbine.cut_out).alias("storm_hours"),
        (F.sum(load_factor) * turbine.rated_mw).alias("energy_mwh"),
        F.avg(load_factor).alias("capacity_factor"),
    )


def fit_weibull(
    speeds: np.ndarray, counts: np.ndarray
) -> tuple[float, float] | tuple[None, None]:
    """Return the maximum-likelihood Weibull shape and scale for distinct positive speeds and their counts.

    The likelihood equation increases monotonically with the shape, so bracketed Newton iterations always converge.
    """
    log_speeds = np.log(speeds / speeds.max())
    mean_log = np.average(log_speeds, weights=counts)
    if mean_log == 0:
        return None, None
    shape = low = -1 / mean_log
    high = math.inf
    while True:
        weights = counts * np.exp(shape * log_speeds)
        weighted_mean = np.average(log_speeds, weights=weights)
        residual = weighted_mean - mean_log - 1 / shape
        step = residual / (
            np.average((log_speeds - weighted_mean) ** 2, weights=weights) + shape**-2
        )
        low, high = (low, shape) if residual > 0 else (shape, high)
        if min(abs(step), high - low) <= 1e-12 * shape:
            return float(shape), float(
                speeds.max() * (weights.sum() / counts.sum()) ** (1 / shape)
            )
        shape = shape - step if low < shape - step < high else (low + high) / 2
