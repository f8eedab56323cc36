"""Geospatial distance joins, implemented as equi-joins on grid cells.

Points are converted to Earth-centred Cartesian coordinates on a cubic grid, so the poles and the antimeridian need
no special handling. Where dense clusters could cause a join explosion, points are first aggregated into the bounding
boxes of small cells ("blocks"), of which only a bounded number can lie near any point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_km, great_circle_km, to_cartesian
from skyledger.sources.scratch import materialize

_AXES = ("x", "y", "z")

# Euclidean distance is only a prefilter. This tolerance keeps floating-point error from dropping a candidate.
_MARGIN_KM = 1e-6

POSITIONS_PER_TILE = 4096


def join_within_radius(
    points: DataFrame, other_points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the `other_points` that match its `on` columns and are at most `radius_km` away.

    Both sides must have valid `latitude` and `longitude`. The result has `distance_km`, and the right side's non-key
    columns prefixed with `other_`. Pass distinct positions, and join co-located ids back in afterwards.
    """
    max_chord_km = chord_km(radius_km) + _MARGIN_KM
    candidates = _grid_join(
        _with_cartesian(points),
        _add_other_prefix(_with_cartesian(other_points), on),
        "other_{}",
        max_chord_km,
        on,
    )
    candidates = candidates.filter(
        _vector_norm("{0} - other_{0}") <= max_chord_km
    ).drop(*_AXES, *[f"other_{axis}" for axis in _AXES])
    return candidates.withColumn("distance_km", _distance_to_other()).filter(
        F.col("distance_km") <= radius_km
    )


def assign_tiles(
    points: DataFrame, radius_km: float, positions_per_tile: int = POSITIONS_PER_TILE
) -> DataFrame:
    """Map each distinct valid position to the tiles it is replicated to: `latitude, longitude, tile, is_home`.

    Each position has one home tile, which also receives every position within the radius. A tile is a grid cell, or a
    hash bucket of a dense cell, so each position goes to at most eight cells regardless of its neighbour count.
    """
    max_chord_km = chord_km(radius_km) + _MARGIN_KM
    positions = _with_cartesian(points.select("latitude", "longitude").distinct())
    cell_cols = {
        f"cube_{axis}": F.floor(F.col(axis) / (2 * max_chord_km)) for axis in _AXES
    }
    cells = (
        positions.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.ceil(F.count("*") / positions_per_tile).alias("shares"))
    )
    nearby_cells = _grid_join(
        positions,
        cells,
        f"((cube_{{}} + 0.5) * {2 * max_chord_km}D)",
        max_chord_km,
        on=(),
    )
    replicated = nearby_cells.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    tile = F.array(*cell_cols, "share")
    home_tile = F.array(
        *cell_cols.values(), F.pmod(F.xxhash64("latitude", "longitude"), "shares")
    )
    return replicated.select(
        "latitude",
        "longitude",
        tile.alias("tile"),
        (tile == home_tile).alias("is_home"),
    )


def find_nearest_within_radius(
    points: DataFrame, other_points: DataFrame, radius_km: float, tie_break: str
) -> DataFrame:
    """For each distinct valid position in `points`, find the nearest neighbour in `other_points` within `radius_km`.

    The result has `latitude`, `longitude`, `distance_km` and the neighbour's remaining columns. Blocks that cannot
    contain the nearest neighbour are pruned, so dense clusters farther out in the radius add no point comparisons.
    """
    position_cols = ["latitude", "longitude"]
    passthrough_cols = [
        name for name in other_points.columns if name not in position_cols
    ]
    block_km = radius_km / 16
    block_points = with_block(other_points, block_km)
    boxes = _join_nearby_boxes(
        _with_cartesian(points.select(position_cols).distinct()),
        _build_bounding_boxes(block_points),
        radius_km,
        block_km,
    )
    max_distance = _vector_norm("greatest({0} - low_{0}, high_{0} - {0})")
    candidate_blocks = (
        boxes.select(
            *position_cols, "block", "gap_km", max_distance.alias("farthest_km")
        )
        .withColumn(
            "bound_km", F.min("farthest_km").over(Window.partitionBy(position_cols))
        )
        .filter(F.col("gap_km") <= F.col("bound_km") + _MARGIN_KM)
    )
    candidate = F.struct(
        "distance_km",
        *[F.col(f"other_{name}").alias(name) for name in passthrough_cols],
    )
    return (
        candidate_blocks.join(_add_other_prefix(block_points, ["block"]), "block")
        .withColumn("distance_km", _distance_to_other())
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(position_cols)
        .agg(
            F.min_by(candidate, F.struct("distance_km", f"other_{tie_break}")).alias(
                "nearest"
            )
        )
        .select(*position_cols, "nearest.*")
    )


def build_proximity_graph(
    points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph whose connected components link points at most `radius_km` apart within each `on` group.

    Returns the points with a `node` column, and the edges `a, b`. A node is a block small enough that all its points
    are within the radius of each other. Edges come from a semi join, which stops at the first match, so dense
    clusters are never expanded into all pairs.
    """
    block_km = (chord_km(radius_km) - _MARGIN_KM) / math.sqrt(3)
    block_key = [*on, "block"]
    block_points = materialize(with_block(points, block_km))
    # Numbering blocks in key order gives neighbours close ids, so connected components converges faster.
    numbered_boxes = (
        _build_bounding_boxes(block_points, on)
        .orderBy(block_key)
        .withColumn("node", F.monotonically_increasing_id())
    )
    boxes = materialize(numbered_boxes)
    node_points = block_points.join(boxes.select(*block_key, "node"), block_key).drop(
        "block"
    )

    other_boxes = boxes.drop("block").withColumnRenamed("node", "b")
    positions = node_points.select(*on, "node", "latitude", "longitude").distinct()
    probes = _with_cartesian(positions).withColumnRenamed("node", "a")
    probes = _join_nearby_boxes(probes, other_boxes, radius_km, block_km, on).filter(
        F.col("a") < F.col("b")
    )
    other_positions = _add_other_prefix(positions)
    join_condition = (F.col("b") == F.col("other_node")) & (
        _distance_to_other() <= radius_km
    )
    edges = probes.join(other_positions, join_condition, "left_semi").select("a", "b")
    return node_points.drop(*_AXES), edges


def with_block(points: DataFrame, block_km: float) -> DataFrame:
    """Add `x`, `y`, `z` and `block`, the index of the cell with edge length `block_km` that contains the point."""
    block = F.struct(
        *[F.expr(f"floor({axis} / {block_km}D) AS {axis}") for axis in _AXES]
    )
    return _with_cartesian(points).withColumn("block", block)


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian())


def _add_other_prefix(points: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    return points.toDF(
        *[name if name in exclude else f"other_{name}" for name in points.columns]
    )


def _distance_to_other() -> Column:
    return great_circle_km("latitude", "longitude", "other_latitude", "other_longitude")


def _vector_norm(component_sql: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for one component with `{0}` as the axis."""
    return F.expr(
        "sqrt("
        + " + ".join(f"pow({component_sql.format(axis)}, 2)" for axis in _AXES)
        + ")"
    )


def _build_bounding_boxes(block_points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in _AXES]
    return block_points.groupBy(*on, "block").agg(*lower_bounds, *upper_bounds)


def _join_nearby_boxes(
    points: DataFrame,
    boxes: DataFrame,
    radius_km: float,
    block_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the bounding boxes within the radius, adding `gap_km`, its Euclidean distance to the box."""
    max_chord_km = chord_km(radius_km) + _MARGIN_KM
    min_distance = _vector_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    candidates = _grid_join(points, boxes, "low_{}", max_chord_km + block_km, on)
    return candidates.withColumn("gap_km", min_distance).filter(
        F.col("gap_km") <= max_chord_km
    )


def _grid_join(
    points: DataFrame,
    targets: DataFrame,
    anchor_sql: str,
    max_offset_km: float,
    on: Sequence[str],
) -> DataFrame:
    """Join each point to a superset of the targets whose anchor is within `max_offset_km` on every axis.

    Each pair appears once. Cells are twice `max_offset_km` wide, so a point's search box overlaps only two per axis.
    """
    cell_width = 2 * max_offset_km
    for axis in _AXES:
        lower_cell = f"floor(({axis} - {max_offset_km}D) / {cell_width}D)"
        points = points.withColumn(
            f"grid_{axis}", F.expr(f"explode(array({lower_cell}, {lower_cell} + 1))")
        )
    targets = targets.selectExpr(
        "*",
        *[
            f"floor({anchor_sql.format(axis)} / {cell_width}D) AS grid_{axis}"
            for axis in _AXES
        ],
    )
    cell_key = [f"grid_{axis}" for axis in _AXES]
    return points.join(targets, [*on, *cell_key]).drop(*cell_key)
