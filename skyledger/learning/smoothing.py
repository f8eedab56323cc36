"""Tuning exponential smoothing of daily highs by backtesting on each location's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.series import complete_days

ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))


def backtest_smoothing(
    readings: DataFrame, alphas: Sequence[float] = ALPHAS, min_days: int = 5
) -> DataFrame:
    """Return each location's smoothing factor with the lowest one-day-ahead RMSE, and its forecast of the next high.

    Each location's history is collected into an array with one value per calendar day and aggregated once per alpha.
    """
    sorted_days = F.sort_array(F.collect_list(F.struct("local_day", "high")))
    series = (
        complete_days(readings)
        .groupBy("location_id")
        .agg(sorted_days["high"].alias("highs"))
    )
    series = series.withColumn("day_count", F.size("highs")).filter(
        F.col("day_count") >= max(min_days, 2)
    )

    def evaluate_alpha(alpha: Column) -> Column:
        def make_state(level: Column, sse: Column) -> Column:
            return F.struct(level.alias("level"), sse.alias("squares"))

        def update(acc: Column, high: Column) -> Column:
            level = acc["level"]
            return make_state(
                alpha * high + (1 - alpha) * level,
                acc["squares"] + F.pow(high - level, 2),
            )

        def finish(acc: Column) -> Column:
            rmse = F.sqrt(acc["squares"] / (F.col("day_count") - 1))
            return F.struct(
                F.round(rmse, 9),
                alpha.alias("alpha"),
                rmse.alias("rmse"),
                acc["level"].alias("next_high"),
            )

        return F.aggregate(
            F.slice("highs", 2, F.col("day_count")),
            make_state(F.get("highs", 0), F.lit(0.0)),
            update,
            finish,
        )

    tuned = series.withColumn(
        "best", F.array_min(F.transform(F.lit(list(alphas)), evaluate_alpha))
    )
    return tuned.select(
        "location_id", "day_count", "best.alpha", "best.rmse", "best.next_high"
    )
