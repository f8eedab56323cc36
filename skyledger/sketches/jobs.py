"""Entry points for the approximate analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sketches import analogues, summaries
from skyledger.sources.scratch import resolve_output_dir
from skyledger.sources.tables import read_readings, overwrite_table


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the main measures over all locations, for chart scales and alert thresholds."""
    return summaries.compute_monthly_quantiles(read_readings(spark, data_dir))


def approx_distinct_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct message keys and active locations per day, month and overall, from stored daily sketches."""
    daily_sketches = summaries.build_daily_sketches(read_readings(spark, data_dir))
    return summaries.estimate_distinct_counts(
        overwrite_table(
            daily_sketches, resolve_output_dir(spark, output_dir, "day_summaries")
        )
    )


def approx_heavy_locations(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Find each month's heavy-hitter locations in the landing table without computing exact per-location counts."""
    return summaries.find_heavy_hitter_locations(
        read_readings(spark, data_dir), min_share
    )


def approx_similar_days(
    spark: SparkSession, data_dir: str, count: int = 5, thoroughness: float = 0.4
) -> DataFrame:
    """For each location-day, find the earlier days at any location with the most similar temperature curves."""
    return analogues.find_similar_days(
        read_readings(spark, data_dir), count, thoroughness
    )
