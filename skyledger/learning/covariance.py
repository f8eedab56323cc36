"""Per-location regression and outlier scores, from means and covariances computed in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import prevent_inlining
from skyledger.functions.clock import hour_start
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.series import (
    aggregate_hourly,
    plausible_humidity,
    plausible_temperature,
)

MIN_HOURS = 48

# A variable is treated as collinear if the others leave less than this fraction of its variance unexplained.
SINGULARITY_TOLERANCE = 1e-11

_PREDICTORS = ("degree", "humidity", "wind")
_VARIABLES = (*_PREDICTORS, "felt")


def fit_apparent_temperature(readings: DataFrame) -> DataFrame:
    """Fit apparent temperature on air temperature, humidity and wind by least squares; null if they are collinear."""
    swept = _sweep(_compute_moments(_select_hourly_variables(readings)), _PREDICTORS)
    slopes = {
        predictor: _covariance_col(predictor, "felt") for predictor in _PREDICTORS
    }
    estimates = {
        "intercept": F.col("mean_felt")
        - sum(slope * F.col(f"mean_{name}") for name, slope in slopes.items()),
        **{f"per_{name}": slope for name, slope in slopes.items()},
        "rmse": F.sqrt(F.abs(_covariance_col("felt", "felt"))),
    }
    return swept.select(
        "location_id",
        "hour_count",
        *[value.alias(name) for name, value in estimates.items()],
    )


def find_unusual_hours(readings: DataFrame, max_score: float = 25.0) -> DataFrame:
    """Return the hours whose squared Mahalanobis distance from their location's mean exceeds `max_score`."""
    # Repartition once so that the moments aggregation and the join share a single shuffle.
    hourly = _select_hourly_variables(readings).repartition("location_id")
    joined = hourly.join(_sweep(_compute_moments(hourly), _VARIABLES), "location_id")
    centred = {name: F.col(name) - F.col(f"mean_{name}") for name in _VARIABLES}
    quad_form = sum(
        centred[a] * centred[b] * _covariance_col(a, b) * (-1 if a == b else -2)
        for a, b in _variable_pairs()
    )
    score = prevent_inlining(quad_form * (1 - 1 / F.col("hour_count")))
    scores = joined.select(
        "location_id", hour_start("hour_no").alias("local_hour"), score.alias("score")
    )
    return scores.filter(F.col("score") > max_score)


def _select_hourly_variables(readings: DataFrame) -> DataFrame:
    return aggregate_hourly(
        readings,
        degree=plausible_temperature(),
        humidity=plausible_humidity(),
        wind=finite_or_null("wind_speed_10m"),
        felt=finite_or_null("apparent_temperature"),
    ).dropna()


def _variable_pairs() -> list[tuple[str, str]]:
    return list(combinations_with_replacement(_VARIABLES, 2))


def _covariance_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _covariance_col(a: str, b: str) -> Column:
    return F.col(_covariance_name(a, b))


def _compute_moments(hourly: DataFrame) -> DataFrame:
    """Compute each location's means and population covariance matrix, with one column per entry."""
    moments = hourly.groupBy("location_id").agg(
        F.count("*").alias("hour_count"),
        *[F.avg(name).alias(f"mean_{name}") for name in _VARIABLES],
        *[
            F.covar_pop(a, b).alias(_covariance_name(a, b))
            for a, b in _variable_pairs()
        ],
    )
    return moments.filter(F.col("hour_count") >= MIN_HOURS)


def _sweep(moments: DataFrame, pivots: Sequence[str]) -> DataFrame:
    """Apply the sweep operator to the covariance matrix. All entries become null if the pivots are collinear.

    Entries among the swept variables become the negated inverse. Entries between a swept and an unswept variable become
    regression coefficients, and entries among the unswept variables become residual covariances.
    """
    matrix = moments.withColumns(
        {f"variance_{name}": _covariance_col(name, name) for name in pivots}
    )
    for pivot in pivots:
        diagonal = _covariance_col(pivot, pivot)
        is_independent = diagonal > F.col(f"variance_{pivot}") * SINGULARITY_TOLERANCE
        matrix = matrix.withColumn("inverse", F.when(is_independent, 1 / diagonal))
        matrix = matrix.withColumns(
            {
                _covariance_name(a, b): _swept_entry(a, b, pivot)
                for a, b in _variable_pairs()
            }
        )
    return matrix


def _swept_entry(a: str, b: str, pivot: str) -> Column:
    inverse = F.col("inverse")
    if a == b == pivot:
        return -inverse
    if pivot in (a, b):
        return _covariance_col(a, b) * inverse
    return (
        _covariance_col(a, b)
        - _covariance_col(a, pivot) * _covariance_col(pivot, b) * inverse
    )
