"""Estimate precipitation motion from its start and stop times at neighbouring stations.

A straight edge moving at constant speed passes two stations with a delay proportional to their separation along its
direction of travel. Fitting the delays of many pairs gives its velocity, even if the area is wider than the network.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import to_east_north, to_position
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.proximity import join_within_radius, with_block
from skyledger.operators.series import (
    build_hourly_series,
    value_at_hour_offset,
    moving_sum,
)
from skyledger.sources.scratch import materialize

# Maximum distance and delay for two starts or two stops to be treated as the same edge.
PAIR_KM, PAIR_HOURS = 80.0, 4
# Growth and decay mask the motion of any single area, so observations are pooled over a region and a lookback window.
REGION_KM, MEMORY_HOURS = 150.0, 30 * 24
# Edges are tracked at these multiples of the minimum precipitation threshold.
CONTOURS = (0.2, 1.0, 3.0)

_AXES = ("x", "y", "z")
_MOMENTS = ("ee", "en", "nn", "et", "nt", "tt")


def compute_edge_delay_moments(
    readings: DataFrame, positions: DataFrame, min_mm: float, block_km: float
) -> DataFrame:
    """Sum the products of east (e), north (n) and time (t) differences between edges, per hour and region.

    Stations in a block that make the same threshold crossing in the same hour are collapsed to their centroid, so
    densely instrumented areas are not overweighted.
    """
    hourly = build_hourly_series(readings, finite_or_null("precipitation"), "mm")
    changes = hourly.withColumn("before", value_at_hour_offset("mm", -1)).filter(
        "mm != before"
    )
    crossings = changes.withColumn(
        "level", F.explode(F.lit([min_mm * contour for contour in CONTOURS]))
    )
    crossings = crossings.filter("(mm >= level) != (before >= level)").join(
        positions, "location_id"
    )
    transitions = with_block(
        crossings.withColumn("edge", F.expr("sign(mm - before) * level")), block_km
    )
    centroid_aggs = [F.avg(axis).alias(axis) for axis in _AXES]
    edges = (
        transitions.groupBy("hour_no", "edge", "block")
        .agg(*centroid_aggs)
        .withColumns(to_position())
    )
    edges = materialize(
        edges.select(
            "hour_no", "edge", "latitude", "longitude", F.struct(*_AXES).alias("at")
        )
    )

    lagged = edges.withColumn("t", F.explode(F.lit(list(range(PAIR_HOURS + 1)))))
    pairs = join_within_radius(
        edges,
        lagged.withColumn("hour_no", F.expr("hour_no + t")),
        PAIR_KM,
        on=["hour_no", "edge"],
    )
    east, north = to_east_north(
        *(F.expr(f"at.{axis} - other_at.{axis}") for axis in _AXES)
    )
    deltas = {"e": east, "n": north, "t": F.col("other_t")}
    # Pairs within the same hour appear in both orders, so halve their weight.
    weight = F.when(F.col("other_t") == 0, 0.5).otherwise(1.0)
    moment_aggs = [
        F.sum(weight * deltas[a] * deltas[b]).alias(a + b) for a, b in _MOMENTS
    ]
    regions = (
        with_block(pairs, REGION_KM / 3)
        .groupBy("hour_no", "block")
        .agg(*centroid_aggs, *moment_aggs)
    )
    return regions.withColumns(to_position()).drop(*_AXES)


def estimate_edge_velocities(areas: DataFrame, delay_moments: DataFrame) -> DataFrame:
    """Estimate `edge_east` and `edge_north` in km/h for each `area` with nearby edge motion, as of the area's hour.

    The heading comes from a least-squares plane fitted to the delays. Distances and delays are both noisy, so speed
    is estimated as the ratio of their spreads, which noise does not bias towards zero or infinity.
    """
    region_window = Window.partitionBy("block").orderBy("hour_no")
    rolling_sums = {
        name: moving_sum(name, region_window, 1 - MEMORY_HOURS, 0) for name in _MOMENTS
    }
    valid_until = F.least(
        F.lead("hour_no").over(region_window), F.col("hour_no") + MEMORY_HOURS
    )
    rolling_moments = delay_moments.withColumns(
        {**rolling_sums, "superseded": valid_until}
    )
    rolling_moments = rolling_moments.withColumn(
        "hour_no", F.explode(F.sequence("hour_no", F.col("superseded") - 1))
    )
    nearby_moments = join_within_radius(
        areas.select("area", "hour_no", "latitude", "longitude"),
        rolling_moments,
        REGION_KM,
        on=["hour_no"],
    )
    pooled_moments = nearby_moments.groupBy("area").agg(
        *[F.sum(f"other_{name}").alias(name) for name in _MOMENTS]
    )
    return (
        # Ridge regularization keeps the heading well defined when all stations are collinear.
        pooled_moments.withColumn("ridge", F.expr("1e-3 * (ee + nn)"))
        .withColumns(
            {
                "e": F.expr("(nn + ridge) * et - en * nt"),
                "n": F.expr("(ee + ridge) * nt - en * et"),
            }
        )
        .withColumn(
            "spread",
            F.expr("sqrt(try_divide(e * e * ee + 2 * e * n * en + n * n * nn, tt))"),
        )
        .withColumn("scale", F.expr("try_divide(spread, e * e + n * n)"))
        .selectExpr("area", "e * scale AS edge_east", "n * scale AS edge_north")
    )
