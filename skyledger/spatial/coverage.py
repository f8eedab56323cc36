"""Select new sites so that every gazetteer place is covered by nearby weather data.

Uses greedy set cover: repeatedly select the candidate that covers the most uncovered places. Marginal gains never
increase, so a candidate that ranks first for every place it would cover is guaranteed to be selected, and all such
candidates are selected in the same iteration. Scoring and ranking run in tiles of bounded size, which distributes dense
regions across many tasks. The number of iterations equals the length of the longest chain of dependent selections.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_matrix, is_valid_position
from skyledger.operators.proximity import (
    POSITIONS_PER_TILE,
    find_nearest_within_radius,
    assign_tiles,
    with_block,
)
from skyledger.sources.scratch import materialize

# Block edge length as a fraction of the radius. Places in a block are covered as a unit, bounding the points per tile.
BLOCK_EDGE = 1 / 200
MAX_PAIRS_PER_CHUNK = 2**20

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_BLOCK_COLUMNS = ["site_id", *_POSITION_COLUMNS, "places", "extent_km"]
_CANDIDATE_SCHEMA = "site_id BIGINT, latitude DOUBLE, longitude DOUBLE, places BIGINT, extent_km DOUBLE, offer_id BIGINT, gain BIGINT"


def plan_sites(
    readings: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 10.0,
    spots_per_tile: int = POSITIONS_PER_TILE,
) -> DataFrame:
    """Return the nearest new site's `site_id` and distance for each place with no reported position in range."""
    positions = (
        readings.filter(F.isnotnull("location_id") & is_valid_position())
        .select(_POSITION_COLUMNS)
        .distinct()
    )
    positions = materialize(
        positions.withColumn("spot", F.xxhash64(*_POSITION_COLUMNS))
    )
    places = gazetteer.filter(is_valid_position()).select(
        "place_id", *_POSITION_COLUMNS
    )
    uncovered = materialize(
        places.join(
            find_nearest_within_radius(places, positions, radius_km, "spot"),
            _POSITION_COLUMNS,
            "left_anti",
        )
    )
    sites = _choose_sites(uncovered, radius_km, spots_per_tile)
    nearest_sites = materialize(
        find_nearest_within_radius(uncovered, sites, radius_km, "site_id")
    )
    return uncovered.join(nearest_sites, _POSITION_COLUMNS).select(
        "place_id", "site_id", "distance_km"
    )


def _choose_sites(
    places: DataFrame, radius_km: float, spots_per_tile: int
) -> DataFrame:
    diagonal = F.sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in _AXES))
    representative = F.min_by(
        F.struct(F.col("place_id").alias("site_id"), *_POSITION_COLUMNS), "place_id"
    )
    blocks = with_block(places, BLOCK_EDGE * radius_km).groupBy("block")
    blocks = blocks.agg(
        representative.alias("first"),
        F.count("*").alias("places"),
        (1.001 * diagonal).alias("extent_km"),
    )
    remaining = blocks = materialize(blocks.select("first.*", "places", "extent_km"))
    tiles = materialize(assign_tiles(blocks, radius_km, spots_per_tile))

    def apply_per_tile(
        df: DataFrame, func: Callable[[pa.Table, float], pa.Table]
    ) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            return func(tile, radius_km)

        return (
            df.join(tiles, _POSITION_COLUMNS)
            .groupBy("tile")
            .applyInArrow(process_tile, _CANDIDATE_SCHEMA)
        )

    sites = blocks.select("site_id").limit(0)
    while not (
        candidates := materialize(
            apply_per_tile(
                apply_per_tile(remaining, _score_candidates), _select_best_candidates
            )
        )
    ).isEmpty():
        assigned_counts = candidates.groupBy("offer_id", "gain").agg(
            F.sum("places").alias("takers")
        )
        selected = assigned_counts.filter(F.col("takers") == F.col("gain")).select(
            "offer_id", F.lit(True).alias("served")
        )
        sites = sites.union(selected.select("offer_id"))
        # A covered block no longer contributes to any gain, but can still be selected as a site.
        uncovered_count = F.when(F.col("served"), 0).otherwise(F.col("places"))
        remaining = (
            candidates.join(selected, "offer_id", "left")
            .withColumn("places", uncovered_count)
            .select(_BLOCK_COLUMNS)
        )
    return materialize(
        blocks.join(sites, "site_id", "left_semi").select("site_id", *_POSITION_COLUMNS)
    )


def _score_candidates(tile: pa.Table, radius_km: float) -> pa.Table:
    """Return the tile's home blocks with a positive `gain`: the number of uncovered places each would cover."""
    home_blocks = tile.filter(tile["is_home"])
    uncovered_blocks = tile.filter(tile["places"].to_numpy() > 0)
    gain = np.zeros(len(home_blocks), np.int64)
    place_counts = uncovered_blocks["places"].to_numpy()
    for chunk, coverage_mask in _iter_coverage_masks(
        uncovered_blocks, home_blocks, radius_km
    ):
        gain += place_counts[chunk] @ coverage_mask
    return _with_candidate_columns(
        home_blocks, home_blocks["site_id"].to_numpy(), gain
    ).filter(pa.array(gain > 0))


def _select_best_candidates(tile: pa.Table, radius_km: float) -> pa.Table:
    """Assign each home block in the tile the highest-gain site that covers it, breaking ties by lowest id."""
    home_blocks = tile.filter(tile["is_home"])
    sites = tile.sort_by([("gain", "descending"), ("site_id", "ascending")])
    best_idx = np.zeros(len(home_blocks), np.int64)
    for chunk, coverage_mask in _iter_coverage_masks(home_blocks, sites, radius_km):
        best_idx[chunk] = coverage_mask.argmax(axis=1)
    return _with_candidate_columns(
        home_blocks,
        sites["site_id"].to_numpy()[best_idx],
        sites["gain"].to_numpy()[best_idx],
    )


def _with_candidate_columns(
    blocks: pa.Table, candidate_ids: np.ndarray, gain: np.ndarray
) -> pa.Table:
    return (
        blocks.select(_BLOCK_COLUMNS)
        .append_column("offer_id", pa.array(candidate_ids))
        .append_column("gain", pa.array(gain))
    )


def _iter_coverage_masks(
    blocks: pa.Table, sites: pa.Table, radius_km: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a row slice and a block-by-site mask per chunk, true where the site covers every place in the block."""
    block_coords, site_coords = (
        np.stack([table[name].to_numpy() for name in _POSITION_COLUMNS], 1)
        for table in (blocks, sites)
    )
    extent = blocks["extent_km"].to_numpy()
    chunk_size = 1 + MAX_PAIRS_PER_CHUNK // (1 + len(sites))
    for start in range(0, len(blocks), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, great_circle_matrix(block_coords[chunk], site_coords) + extent[
            chunk, None
        ] <= radius_km - 1e-9
