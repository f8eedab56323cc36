"""A network-wide temperature index that is robust to locations being added or removed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.components import with_component
from skyledger.operators.series import daily_window, complete_days
from skyledger.sources.scratch import cached, materialize

# Convergence threshold, in degrees, for the largest absolute daily mean residual.
TOLERANCE = 1e-11


def fit_network_index(readings: DataFrame) -> DataFrame:
    """Model each complete day's mean as a daily index plus a location offset, fitted by least squares.

    Centring each location on its own mean eliminates the offsets, leaving a linear system in the daily levels. It is
    solved by the conjugate gradient method, with one pass over the location-days per iteration. The levels are then
    shifted so that offsets sum to zero within each connected component of locations that share days.
    """
    observed = materialize(
        complete_days(readings).select("location_id", "local_day", "mean")
    )
    with cached(observed.repartition("location_id")) as by_location:
        levels = _solve_conjugate_gradient(by_location)

    day_no = F.unix_date("local_day").cast("long")
    edges = observed.select(
        day_no.alias("a"), F.lag(day_no).over(daily_window()).alias("b")
    ).dropna()
    fitted = observed.join(
        with_component(levels.withColumn("node", day_no), edges), "local_day"
    )
    offsets = fitted.groupBy("component", "location_id").agg(
        F.avg(F.col("mean") - F.col("level")).alias("offset")
    )
    corrections = offsets.groupBy("component").agg(F.avg("offset").alias("correction"))
    daily = fitted.groupBy("local_day", "component", "level").agg(
        F.count("*").alias("locations"), F.avg("mean").alias("plain_mean")
    )
    return daily.join(corrections, "component").select(
        "local_day",
        "locations",
        "plain_mean",
        (F.col("level") + F.col("correction")).alias("index_temperature"),
    )


def _centred_totals(location_days: DataFrame, column: str) -> DataFrame:
    """Subtract each location's mean from `column` and sum the centred values per day."""
    centred = location_days.withColumn(
        "centred", F.col(column) - F.avg(column).over(Window.partitionBy("location_id"))
    )
    return centred.groupBy("local_day").agg(
        F.sum("centred").alias("total"), F.count("*").alias("locations")
    )


def _solve_conjugate_gradient(observed: DataFrame) -> DataFrame:
    """Solve for each day's `level`. Vectors are DataFrame columns, and only scalars are collected to the driver."""
    residual, direction, matvec, weight = map(
        F.col, ("residual", "direction", "total", "locations")
    )
    initial = {"level": F.lit(0.0), "residual": matvec, "direction": matvec / weight}
    state = materialize(_centred_totals(observed, "mean").withColumns(initial)).drop(
        "total"
    )
    for _ in range(10 * state.count() + 1):
        matvec_df = _centred_totals(
            observed.join(state.select("local_day", "direction"), "local_day"),
            "direction",
        )
        state = materialize(state.join(matvec_df.drop("locations"), "local_day"))
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.agg(
                F.max(F.abs(residual / weight)),
                F.sum(residual * residual / weight),
                F.sum(direction * matvec),
                F.sum(residual * matvec / weight),
                F.sum(matvec * matvec / weight),
            ).first()
        )
        if (max_residual or 0) <= TOLERANCE:
            return state.select("local_day", "level")
        alpha = residual_norm_sq / curvature
        beta = (
            max(
                0.0,
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq,
            )
            / residual_norm_sq
        )
        next_residual = residual - alpha * matvec
        updates = {
            "level": F.col("level") + alpha * direction,
            "direction": next_residual / weight + beta * direction,
        }
        state = state.withColumns({**updates, "residual": next_residual}).drop("total")
    raise ArithmeticError("The network index did not converge.")
