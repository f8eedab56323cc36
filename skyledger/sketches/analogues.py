"""Nearest-neighbour search for earlier days with similar temperature curves, using a tree of sampled pivots.

Each tree level samples pivots from every cell and assigns the cell's curves to their nearest pivot. A query first
searches its own leaf to get an upper bound on the distance to its nearest neighbours. It then traverses the tree from
the root, visiting every cell whose boundary is within a fraction of that bound. The number of cells is not capped,
and a fraction of 1 makes the search exact. Each level is stored as a table, so the tree scales with the data.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.series import HOURS_PER_DAY, complete_days
from skyledger.operators.shuffles import join_skewed
from skyledger.sources.scratch import materialize

_KEY_COLUMNS = ["location_id", "local_day"]
_CURVE_COLUMNS = [*_KEY_COLUMNS, "curve", "cell"]
_MATCH_SCHEMA = "location_id BIGINT, local_day DATE, similar_location_id BIGINT, similar_day DATE, distance DOUBLE"
_MAX_DISTANCES_PER_BATCH = 2**20


def find_similar_days(
    readings: DataFrame, count: int = 5, thoroughness: float = 0.4
) -> DataFrame:
    """Find the `count` nearest earlier curves across all locations for each complete day, by Euclidean distance."""
    return CurveSearch(count, thoroughness).run(
        complete_days(readings).select(*_KEY_COLUMNS, "curve")
    )


@dataclass(frozen=True)
class CurveSearch:
    """Nearest-neighbour search over curves. A task holds up to about `shard_rows` queries and as many candidates."""

    count: int
    thoroughness: float
    leaf_rows: int = 512
    fan_out: int = 512
    shard_rows: int = 10_000

    def run(self, curves: DataFrame) -> DataFrame:
        """The ranked matches for rows of `location_id, local_day, curve`."""
        root = F.lit(0).cast("long")
        curves, levels = self._grow_tree(
            materialize(curves.withColumns({"cell": root, "path": F.array(root)}))
        )
        # Among identical curves, only the earliest `count` are needed as candidates.
        candidates = materialize(self._earliest(curves, "curve"))
        # Index each cell's earliest curves under its parent cell. The `pioneers` column counts them.
        edges = F.arrays_zip(
            F.slice("path", 1, len(levels)), F.slice("path", 2, len(levels))
        )
        by_parent = candidates.select(
            *_KEY_COLUMNS, "curve", F.inline(edges).alias("cell", "child")
        )
        earliest_curves = materialize(self._earliest(by_parent, "child"))
        cell_stats = earliest_curves.groupBy("child").agg(
            F.min("local_day").alias("first_day"),
            F.max("local_day").alias("filled_by"),
            F.count("*").alias("pioneers"),
        )

        # If a query's leaf has too few earlier curves, also search the curves indexed under its ancestors.
        has_enough_earlier = (F.col("pioneers") == self.count) & (
            F.col("filled_by") < F.col("local_day")
        )
        start_cells = F.explode(
            F.when(has_enough_earlier, F.array("cell")).otherwise(F.col("path"))
        )
        queries = join_skewed(
            curves, cell_stats.withColumnRenamed("child", "cell"), ["cell"], "left"
        )
        all_candidates = candidates.select(_CURVE_COLUMNS).union(
            earliest_curves.select(_CURVE_COLUMNS)
        )
        initial_matches = materialize(
            self._best(
                self._search(queries.withColumn("cell", start_cells), all_candidates)
            )
        )

        bounded = curves.join(
            initial_matches.filter(F.col("rank_no") == self.count), _KEY_COLUMNS
        )
        radius = (F.col("distance") * self.thoroughness).alias("reach")
        queries = bounded.select(
            *_KEY_COLUMNS,
            "curve",
            F.col("cell").alias("home"),
            root.alias("cell"),
            radius,
        )
        for pivots in levels:
            queries = self._descend(
                queries, pivots.join(cell_stats.select("child", "first_day"), "child")
            )
        other_leaf_matches = self._search(
            queries.filter(F.col("cell") != F.col("home")), candidates
        )
        return self._best(
            initial_matches.drop("rank_no").unionByName(other_leaf_matches)
        )

    def _grow_tree(self, curves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Build the tree. Return the curves with their leaf `cell` and its `path`, and the pivots of each level."""
        num_curves = max(curves.count(), 1)
        num_leaves = max(num_curves / self.leaf_rows, 2)
        depth = math.ceil(math.log(num_leaves, self.fan_out))
        levels = []
        for level in range(1, depth + 1):
            hashed = curves.select(
                "cell", "curve", F.xxhash64(*_KEY_COLUMNS, F.lit(level)).alias("child")
            )
            ranked = hashed.withColumn(
                "rank", F.row_number().over(Window.partitionBy("cell").orderBy("child"))
            )
            is_sampled = (
                F.col("child") / 2.0**64 + 0.5
                < num_leaves ** (level / depth) / num_curves
            )
            pivots = ranked.filter(
                (F.col("rank") <= self.fan_out) & (is_sampled | (F.col("rank") == 1))
            ).drop("rank")
            levels.append(materialize(pivots))
            curves = self._descend(curves, levels[-1]).withColumn(
                "path", F.array_append("path", F.col("cell"))
            )
        return curves, levels

    def _descend(self, curves: DataFrame, pivots: DataFrame) -> DataFrame:
        """Assign each curve to its nearest pivot's child cell or, given a `reach` column, to all within that radius."""
        passthrough_cols = [name for name in curves.columns if name != "cell"]

        def assign_cells(cell_curves: pa.Table, cell_pivots: pa.Table) -> pa.Table:
            return cell_curves.select(passthrough_cols).append_column(
                "cell", _assign_child_cells(cell_curves, cell_pivots)
            )

        schema = f"{curves.select(passthrough_cols).schema.toDDL()}, cell ARRAY<BIGINT>"
        assigned = self._per_cell(
            curves, pivots, assign_cells, schema, right_rows=self.fan_out
        )
        return materialize(assigned).withColumn("cell", F.explode("cell"))

    def _search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        def find_matches(left: pa.Table, right: pa.Table) -> pa.Table:
            return _find_nearest_earlier(left, right, self.count)

        sides = queries.select(_CURVE_COLUMNS), candidates.select(_CURVE_COLUMNS)
        return self._per_cell(
            *sides, find_matches, _MATCH_SCHEMA, right_rows=self.shard_rows
        )

    def _per_cell(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable,
        schema: str,
        right_rows: int,
    ) -> DataFrame:
        """Cogroup both sides by `cell` and apply `func`. Large cells are sharded, with one call per pair of shards."""

        def count_shards(df: DataFrame, name: str, shard_size: int) -> DataFrame:
            return df.groupBy("cell").agg(F.ceil(F.count("*") / shard_size).alias(name))

        def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            row_hash = F.xxhash64(*[name for name in df.columns if name != "curve"])
            df = df.join(shard_counts, "cell").withColumn(
                salt_col, F.pmod(row_hash, salt_col)
            )
            return df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )

        shard_counts = materialize(
            count_shards(left, "left", self.shard_rows).join(
                count_shards(right, "right", right_rows), "cell"
            )
        )
        keys = ["cell", "left", "right"]
        groups = (
            add_salt(left, "left", "right")
            .groupBy(keys)
            .cogroup(add_salt(right, "right", "left").groupBy(keys))
        )
        return groups.applyInArrow(func, schema)

    def _earliest(self, curves: DataFrame, partition_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(partition_col).orderBy("local_day", "location_id")
        )
        return (
            curves.withColumn("rank", rank)
            .filter(F.col("rank") <= self.count)
            .drop("rank")
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        match_cols = ["similar_location_id", "similar_day"]
        rank = F.dense_rank().over(
            Window.partitionBy(_KEY_COLUMNS).orderBy("distance", *match_cols)
        )
        ranked = matches.select(
            *_KEY_COLUMNS, rank.alias("rank_no"), *match_cols, "distance"
        )
        return ranked.filter(F.col("rank_no") <= self.count).distinct()


def _assign_child_cells(table: pa.Table, pivots: pa.Table) -> pa.ListArray:
    pivots = pivots.sort_by("child")
    centres, unique_idx = np.unique(_to_curve_matrix(pivots), axis=0, return_index=True)
    pivots = pivots.take(unique_idx)
    curves = _to_curve_matrix(table)
    cell_mask = np.zeros((len(table), len(pivots)), dtype=bool)
    for batch in _batch_slices(len(table), len(pivots)):
        sq_distances = _squared_distances(curves[batch], centres)
        nearest = sq_distances.argmin(axis=1)
        if "reach" in table.column_names:
            # The boundary between two cells is the hyperplane halfway between their pivots.
            pivot_distances = np.sqrt(
                np.maximum(_squared_distances(centres[nearest], centres), 1e-12)
            )
            boundary_distances = (
                sq_distances - sq_distances.min(axis=1, keepdims=True)
            ) / (2 * pivot_distances)
            has_earlier = _days(pivots, "first_day") < _days(table[batch])[:, None]
            cell_mask[batch] = (
                boundary_distances <= table["reach"][batch].to_numpy()[:, None]
            ) & has_earlier
        else:
            np.put_along_axis(cell_mask[batch], nearest[:, None], True, axis=1)
    offsets = np.concatenate([[0], cell_mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pivots["child"].to_numpy()[cell_mask.nonzero()[1]]
    )


def _find_nearest_earlier(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    query_curves = _to_curve_matrix(queries)
    query_days = _days(queries)
    candidate_curves = _to_curve_matrix(candidates)
    candidate_days = _days(candidates)
    k = min(count, len(candidate_curves))
    index_pairs = [np.empty((2, 0), dtype=np.int64)]
    for batch in _batch_slices(len(query_curves), len(candidate_curves)):
        sq_distances = _squared_distances(query_curves[batch], candidate_curves)
        sq_distances[query_days[batch, None] <= candidate_days] = np.inf
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        row, column = np.nonzero(
            np.isfinite(np.take_along_axis(sq_distances, nearest, axis=1))
        )
        index_pairs.append(np.stack([row + batch.start, nearest[row, column]]))
    query_idx, match_idx = np.concatenate(index_pairs, axis=1)
    return pa.table(
        {
            "location_id": queries["location_id"].take(query_idx),
            "local_day": queries["local_day"].take(query_idx),
            "similar_location_id": candidates["location_id"].take(match_idx),
            "similar_day": candidates["local_day"].take(match_idx),
            "distance": np.linalg.norm(
                query_curves[query_idx] - candidate_curves[match_idx], axis=1
            ),
        }
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (-2 * left) @ right.T
    sq_distances += np.square(left).sum(axis=1)[:, None]
    sq_distances += np.square(right).sum(axis=1)
    return sq_distances


def _batch_slices(num_rows: int, num_cols: int) -> list[slice]:
    """Return row slices whose distance matrices fit in memory, or an empty list if there are no columns."""
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // max(num_cols, 1))
    return [
        slice(start, start + batch_size)
        for start in range(0, num_rows if num_cols else 0, batch_size)
    ]


def _to_curve_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["curve"]).to_numpy().reshape(-1, HOURS_PER_DAY)


def _days(table: pa.Table, name: str = "local_day") -> np.ndarray:
    return table[name].cast(pa.int32()).to_numpy()
