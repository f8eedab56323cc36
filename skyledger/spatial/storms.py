"""Track precipitation areas from hour to hour.

An *area* is a connected component of nearby wet locations in one hour. Its *parent* and *child* are the areas with the
highest link weight in the previous and next hour. A *track* continues while the parent-child match is mutual. An area
is a split if its parent has a different child, and merges if its child has a different parent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import format_local, hour_start
from skyledger.functions.geo import from_east_north, to_east_north, to_position
from skyledger.operators.components import with_component
from skyledger.operators.locations import location_positions
from skyledger.operators.proximity import (
    build_proximity_graph,
    join_within_radius,
    with_block,
)
from skyledger.sources.scratch import materialize
from skyledger.spatial.fronts import (
    compute_edge_delay_moments,
    estimate_edge_velocities,
)
from skyledger.spatial.groups import get_wet_cells

_AXES = ("x", "y", "z")

# Number of salt buckets for the path-to-station join, which is skewed because paths of all hours hit the same stations.
_TURNS = 16


@dataclass(frozen=True)
class TrackingConfig:
    """Configuration for storm tracking."""

    min_mm: float = 0.5
    link_km: float = 30.0
    # Areas are binned into patches of this size, so the number of pairs does not grow with station density.
    patch_km: float = 15.0
    max_speed_kmh: float = 60.0
    smoothing_hours: int = 3
    # Slower areas are treated as stationary and get no heading or predicted arrivals.
    min_speed_kmh: float = 2.0
    horizon_hours: int = 6


def track_storms(
    readings: DataFrame, settings: TrackingConfig = TrackingConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return storm tracks (one row per area and hour) and predicted arrivals at locations that are still dry.

    An area's motion and arrivals depend only on the current and earlier hours. Velocity is fitted to the delays in
    precipitation start and end times between neighbouring stations. Centroid velocity is used instead when there is no
    such fit or when the two agree, as for a shower that lies entirely within the network.
    """
    positions = materialize(location_positions(readings))
    cells, links = build_proximity_graph(
        get_wet_cells(readings, positions, settings.min_mm),
        settings.link_km,
        on=["hour_no"],
    )
    patches = materialize(_build_patches(with_component(cells, links), settings))
    areas = materialize(
        _with_parents_and_children(
            _aggregate_areas(patches), _compute_link_weights(patches, settings)
        )
    )
    delays = compute_edge_delay_moments(
        readings, positions, settings.min_mm, settings.patch_km
    )
    edge_velocities = estimate_edge_velocities(areas.withColumns(to_position()), delays)
    tracks = materialize(
        _with_motion(
            _assign_track_ids(areas).join(edge_velocities, "area", "left"),
            _compute_displacements(areas),
            settings,
        )
    )
    arrivals = materialize(
        _predict_arrivals(tracks, patches, positions, cells, settings)
    )
    return _build_track_report(tracks, arrivals), arrivals.drop("area")


def _weighted_centroid(weight_col: str) -> list[Column]:
    return [
        (F.sum(F.col(axis) * F.col(weight_col)) / F.sum(weight_col)).alias(axis)
        for axis in _AXES
    ]


def _build_patches(cells: DataFrame, settings: TrackingConfig) -> DataFrame:
    blocks = with_block(cells, settings.patch_km).groupBy(
        F.col("component").alias("area"), "hour_no", "block"
    )
    patches = blocks.agg(
        F.min("location_id").alias("first_id"),
        F.count("*").alias("locations"),
        F.sum("mm").alias("total_mm"),
        F.max("mm").alias("peak_mm"),
        *_weighted_centroid("mm"),
    )
    return patches.drop("block").withColumns(to_position())


def _aggregate_areas(patches: DataFrame) -> DataFrame:
    return patches.groupBy("area", "hour_no").agg(
        F.min("first_id").alias("first_id"),
        F.sum("locations").alias("locations"),
        F.sum("total_mm").alias("total_mm"),
        F.max("peak_mm").alias("peak_mm"),
        *_weighted_centroid("total_mm"),
    )


def _compute_link_weights(patches: DataFrame, settings: TrackingConfig) -> DataFrame:
    """Score links between `earlier` and `later` areas. Weights rise with precipitation and decay with distance."""
    points = patches.select(
        "area", "hour_no", "first_id", "total_mm", "latitude", "longitude"
    )
    next_hour_points = points.withColumn("hour_no", F.col("hour_no") - 1)
    pairs = join_within_radius(
        points, next_hour_points, settings.max_speed_kmh, on=["hour_no"]
    )
    weight = F.least("total_mm", "other_total_mm") / (
        1 + F.pow(F.col("distance_km") / settings.patch_km, 2)
    )
    return pairs.groupBy(
        F.col("area").alias("earlier"), F.col("other_area").alias("later")
    ).agg(
        F.struct(
            F.round(F.sum(weight), 9), F.min("first_id"), F.min("other_first_id")
        ).alias("strength")
    )


def _with_parents_and_children(areas: DataFrame, links: DataFrame) -> DataFrame:
    parents = links.groupBy(F.col("later").alias("area")).agg(
        F.max_by("earlier", "strength").alias("parent")
    )
    children = links.groupBy(F.col("earlier").alias("area")).agg(
        F.max_by("later", "strength").alias("child")
    )
    return areas.join(parents, "area", "left").join(children, "area", "left")


def _find_continuations(areas: DataFrame) -> DataFrame:
    """Return the area pairs `a, b` that are a mutual parent-child match."""
    return areas.selectExpr("area AS a", "child AS b").join(
        areas.selectExpr("parent AS a", "area AS b"), ["a", "b"]
    )


def _assign_track_ids(areas: DataFrame) -> DataFrame:
    """Derive each track's ID from its first hour and that hour's lowest location ID. A track has one area per hour."""
    track_window = Window.partitionBy("component").orderBy("hour_no")
    candidate_id = F.concat_ws(
        "-",
        F.substring(F.translate(format_local(hour_start("hour_no")), "- ", ""), 1, 10),
        "first_id",
    )
    origin = F.when(F.lag("area").over(track_window).isNotNull(), "continued").when(
        F.isnotnull("parent"), "split"
    )
    fate = F.when(F.lead("area").over(track_window).isNotNull(), "continues").when(
        F.isnotnull("child"), "merges"
    )
    return with_component(areas, _find_continuations(areas), "area").withColumns(
        {
            "track_id": F.first(candidate_id).over(track_window),
            "origin": origin.otherwise("formed"),
            "fate": fate.otherwise("ends"),
        }
    )


def _compute_displacements(areas: DataFrame) -> DataFrame:
    """Compute the one-hour centroid displacement for each `parent`.

    Each continuation compares the combined centroid of all its predecessors with that of all its successors, so
    splits and merges do not cause spurious jumps.
    """
    predecessors = areas.dropna(subset="child").groupBy(F.col("child").alias("b"))
    successors = areas.dropna(subset="parent").groupBy(F.col("parent").alias("a"))
    centroids = _find_continuations(areas).join(
        predecessors.agg(F.struct(*_weighted_centroid("total_mm")).alias("before")), "b"
    )
    centroids = centroids.join(
        successors.agg(F.struct(*_weighted_centroid("total_mm")).alias("after")), "a"
    )
    return centroids.selectExpr(
        "a AS parent", *[f"after.{axis} - before.{axis} AS d{axis}" for axis in _AXES]
    )


def _with_motion(
    areas: DataFrame, displacements: DataFrame, settings: TrackingConfig
) -> DataFrame:
    """Add velocity (`dx, dy, dz`), speed and heading. Centroid velocity is a trailing moving average per track."""
    smoothing_window = (
        Window.partitionBy("track_id")
        .orderBy("hour_no")
        .rangeBetween(1 - settings.smoothing_hours, 0)
    )
    smoothed = {f"d{axis}": F.avg(f"d{axis}").over(smoothing_window) for axis in _AXES}
    tracks = areas.join(displacements, "parent", "left").withColumns(
        {**smoothed, **to_position()}
    )
    tracks = tracks.withColumns(
        dict(zip(("east", "north"), to_east_north(*map(F.col, smoothed))))
    )
    edge_speed = F.hypot("edge_east", "edge_north")
    matches_edge_velocity = (
        F.expr("east * edge_east + north * edge_north")
        >= 0.75 * edge_speed * edge_speed
    )
    use_centroid = F.isnull("edge_east") | (
        matches_edge_velocity & (F.hypot("east", "north") <= 1.5 * edge_speed)
    )
    clamp_factor = settings.max_speed_kmh / F.greatest(
        edge_speed, F.lit(settings.max_speed_kmh)
    )
    east_north = {
        axis: F.when(use_centroid, F.col(axis)).otherwise(
            clamp_factor * F.col(f"edge_{axis}")
        )
        for axis in ("east", "north")
    }
    speed = F.hypot("east", "north")
    heading = F.when(
        speed >= settings.min_speed_kmh,
        (F.degrees(F.atan2("east", "north")) + 360) % 360,
    )
    velocity = dict(zip(smoothed, from_east_north(F.col("east"), F.col("north"))))
    return tracks.withColumns(east_north).withColumns(
        {**velocity, "speed_kmh": speed, "heading_degrees": heading}
    )


def _predict_arrivals(
    tracks: DataFrame,
    patches: DataFrame,
    positions: DataFrame,
    cells: DataFrame,
    settings: TrackingConfig,
) -> DataFrame:
    """Extrapolate each patch at its area's velocity and return the area's earliest arrival hour per dry location."""
    motion = tracks.dropna(subset="heading_degrees").select(
        "area", "track_id", "speed_kmh", "dx", "dy", "dz"
    )
    # Sample fast patches several times per hour to avoid gaps in their paths.
    steps_per_hour = F.ceil(F.col("speed_kmh") / settings.patch_km)
    lead_time = F.col("step") / steps_per_hour
    path = (
        patches.join(motion, "area")
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(1), steps_per_hour * settings.horizon_hours)),
        )
        .withColumns(
            to_position(
                *[F.col(axis) + F.col(f"d{axis}") * lead_time for axis in _AXES]
            )
        )
        .select(
            "area",
            "track_id",
            "hour_no",
            "latitude",
            "longitude",
            F.ceil(lead_time).cast("int").alias("lead_hours"),
        )
    )
    position_cols = ["latitude", "longitude"]
    salted_positions = (
        positions.select(position_cols)
        .distinct()
        .withColumn("turn", F.explode(F.lit(list(range(_TURNS)))))
    )
    return (
        join_within_radius(
            salted_positions,
            path.withColumn("turn", F.pmod("hour_no", F.lit(_TURNS))),
            settings.patch_km,
            on=["turn"],
        )
        .groupBy(
            *position_cols,
            *[
                F.col(f"other_{name}").alias(name)
                for name in ("area", "track_id", "hour_no")
            ],
        )
        .agg(F.min("other_lead_hours").alias("lead_hours"))
        .join(positions, position_cols)
        .join(cells, ["location_id", "hour_no"], "left_anti")
        .select(
            "area",
            "track_id",
            hour_start("hour_no").alias("local_hour"),
            "location_id",
            "lead_hours",
            hour_start(F.col("hour_no") + F.col("lead_hours")).alias("expected_at"),
        )
    )


def _build_track_report(tracks: DataFrame, arrivals: DataFrame) -> DataFrame:
    arrival_summary = arrivals.groupBy("area").agg(
        F.count("*").alias("locations_ahead"),
        F.min(F.struct("expected_at", "location_id")).alias("next"),
    )
    enriched = (
        tracks.join(
            tracks.selectExpr("area AS parent", "track_id AS parent_track"),
            "parent",
            "left",
        )
        .join(
            tracks.selectExpr("area AS child", "track_id AS child_track"),
            "child",
            "left",
        )
        .join(arrival_summary, "area", "left")
    )
    return enriched.select(
        "track_id",
        hour_start("hour_no").alias("local_hour"),
        "origin",
        F.when(F.col("origin") == "split", F.col("parent_track")).alias("split_from"),
        "fate",
        F.when(F.col("fate") == "merges", F.col("child_track")).alias("merges_into"),
        "latitude",
        "longitude",
        "locations",
        "total_mm",
        "peak_mm",
        "speed_kmh",
        "heading_degrees",
        F.coalesce("locations_ahead", F.lit(0)).alias("locations_ahead"),
        F.col("next.location_id").alias("next_location_id"),
        F.col("next.expected_at").alias("next_arrival"),
    )
