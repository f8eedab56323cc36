"""Cluster locations and wet hours using the connected components of proximity graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import hour_start
from skyledger.functions.geo import is_valid_position
from skyledger.functions.numbers import finite_or_null
from skyledger.operators.components import with_component
from skyledger.operators.locations import location_positions
from skyledger.operators.proximity import build_proximity_graph
from skyledger.operators.series import aggregate_hourly, value_at_hour_offset
from skyledger.operators.shuffles import join_skewed


def cluster_locations(readings: DataFrame, link_km: float = 10.0) -> DataFrame:
    """Cluster location ids within `link_km`, directly or transitively. A relocated id connects all its positions."""
    valid_readings = readings.filter(F.isnotnull("location_id") & is_valid_position())
    nodes, spatial_edges = build_proximity_graph(
        valid_readings.select("location_id", "latitude", "longitude").distinct(),
        link_km,
    )
    location_nodes = nodes.groupBy("location_id").agg(F.min("node").alias("node"))
    same_id_edges = join_skewed(
        nodes.withColumnRenamed("node", "a"),
        location_nodes.withColumnRenamed("node", "b"),
        ["location_id"],
    )
    members = with_component(
        location_nodes, spatial_edges.unionByName(same_id_edges.select("a", "b"))
    )
    clusters = members.groupBy("component").agg(
        F.min("location_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_skewed(members, clusters, ["component"]).select(
        "location_id", "cluster_id", "cluster_size"
    )


def get_wet_cells(
    readings: DataFrame, positions: DataFrame, min_mm: float
) -> DataFrame:
    """Return the `mm` and position of each location-hour with at least `min_mm` of precipitation."""
    wet_hours = aggregate_hourly(
        readings.filter(finite_or_null("precipitation") >= min_mm),
        mm=F.col("precipitation"),
    )
    return wet_hours.join(
        positions.select("location_id", "latitude", "longitude"), "location_id"
    )


def find_rain_systems(
    readings: DataFrame, link_km: float = 30.0, min_mm: float = 1.0
) -> DataFrame:
    """Group connected wet cells into precipitation systems and return one summary row per system.

    Cells are connected if they are within `link_km` in the same hour, or at the same location in consecutive hours.
    """
    cells, spatial_edges = build_proximity_graph(
        get_wet_cells(readings, location_positions(readings), min_mm),
        link_km,
        on=["hour_no"],
    )
    temporal_edges = cells.select(
        F.col("node").alias("a"), value_at_hour_offset("node", 1).alias("b")
    ).dropna()
    origin = F.min(F.struct("first_no", "location_id"))
    return (
        with_component(cells, spatial_edges.unionByName(temporal_edges))
        .groupBy("component", "location_id")
        .agg(
            F.min("hour_no").alias("first_no"),
            F.max("hour_no").alias("last_no"),
            F.count("*").alias("cells"),
            F.sum("mm").alias("total_mm"),
            F.max("mm").alias("peak_mm"),
        )
        .groupBy("component")
        .agg(
            hour_start(origin["first_no"]).alias("first_hour"),
            origin["location_id"].alias("origin_location_id"),
            hour_start(F.max("last_no")).alias("last_hour"),
            F.count("*").alias("locations"),
            F.sum("cells").alias("cells"),
            F.sum("total_mm").alias("total_mm"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .drop("component")
    )
