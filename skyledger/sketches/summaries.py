"""Quantiles, distinct counts and heavy hitters from bounded-size sketches merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, month_of
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.series import filter_with_location_and_time
from skyledger.operators.staging import deduplicate_readings

MAIN_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A HyperLogLog sketch with 2^15 buckets uses 32 KB and has a standard error of 0.6%.
DISTINCT_LOG2_BUCKETS = 15

# Tracking this many items keeps the frequency error within 0.2% of the total row count.
TRACKED_ITEMS = 1_500


def compute_monthly_quantiles(
    raw_readings: DataFrame,
    measures: Sequence[str] = MAIN_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate monthly percentiles of each measure's finite values.

    Each estimate is an observed value whose rank is within 0.1 percentage points of the target.
    """

    def summarize(name: str) -> Column:
        estimates = F.percentile_approx(
            finite_or_null(name),
            [percent / 100 for percent in percentiles],
            QUANTILE_ACCURACY,
        )
        return F.struct(
            estimates.alias("estimate"), F.count(finite_or_null(name)).alias("readings")
        ).alias(name)

    readings = deduplicate_readings(raw_readings.filter(F.isnotnull("date_local")))
    monthly = readings.groupBy(month_of("date_local").alias("local_month")).agg(
        *map(summarize, measures)
    )
    unpivoted = monthly.unpivot("local_month", list(measures), "measure", "summary")
    unpivoted = unpivoted.select(
        "local_month", "measure", "summary.*", F.lit(list(percentiles)).alias("pct")
    )
    return unpivoted.select(
        "local_month", "measure", F.inline(F.arrays_zip("pct", "estimate")), "readings"
    )


def build_daily_sketches(raw_readings: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of message keys and locations for each local day."""

    def build_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_LOG2_BUCKETS
        )

    by_day = raw_readings.filter(F.isnotnull("date_local")).groupBy(
        day_of("date_local").alias("local_day")
    )
    return by_day.agg(
        F.count("*").alias("rows"),
        build_sketch("msg_key").alias("keys"),
        build_sketch("location_id").alias("locations"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys and locations per day, per month and overall, using only the daily sketches."""
    period_starts = {
        "day": F.col("local_day"),
        "month": month_of("local_day"),
        "all": F.lit(None).cast("date"),
    }
    with_periods = daily_sketches.withColumns(period_starts)
    unpivoted = with_periods.unpivot(
        ["rows", "keys", "locations"], list(period_starts), "grain", "period_start"
    )
    return unpivoted.groupBy("grain", "period_start").agg(
        F.sum("rows").alias("landed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("distinct_locations"),
    )


def find_heavy_hitter_locations(
    raw_readings: DataFrame, min_share: float = 0.05
) -> DataFrame:
    """Find the locations that account for at least `min_share` of a month's rows.

    Locations up to 0.5 percentage points below the threshold may also be returned.
    """
    tolerance = 0.0025
    if min_share <= 2 * tolerance:
        raise ValueError(f"min_share must be above {2 * tolerance}")
    max_candidates = int(1 / (min_share - 2 * tolerance)) + 1
    monthly = (
        filter_with_location_and_time(raw_readings)
        .groupBy(month_of("date_local").alias("local_month"))
        .agg(
            F.expr(
                f"approx_top_k(location_id, {max_candidates}, {TRACKED_ITEMS})"
            ).alias("leaders"),
            F.count("*").alias("month_rows"),
        )
    )
    candidates = monthly.select(
        "local_month",
        F.inline("leaders").alias("location_id", "estimated_rows"),
        "month_rows",
    )
    return candidates.filter(
        F.col("estimated_rows") >= F.col("month_rows") * (min_share - tolerance)
    )
