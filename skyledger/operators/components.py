"""Distributed connected components for graphs of any size and diameter."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def with_component(
    df: DataFrame, edges: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add a `component` label shared by rows whose nodes are connected by the edges `a, b`."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges `a, b` (64-bit ids) with its `component`, the id of one of its members.

    The graph is contracted iteratively. Each task finds the local components of a bounded partition of the edges, even
    for high-degree nodes, and local components that share a node form the next, smaller graph. Each is labeled with a
    random member, which shrinks even a long chain by a constant factor per iteration. The first iteration always uses
    the whole cluster; only an already contracted graph runs in a single task. Every iteration is materialized to
    shared storage.
    """
    parent_maps: list[DataFrame] = []
    parallelism = max(2, edges.sparkSession.sparkContext.defaultParallelism)
    edges = materialize(_normalize_edges(edges))
    while True:
        n_partitions = max(
            1 if parent_maps else parallelism, math.ceil(edges.count() / edges_per_task)
        )
        label_partition = partial(_find_local_components, seed=len(parent_maps))
        local_components = materialize(
            edges.repartitionByRange(n_partitions, "a", "b").mapInArrow(
                label_partition, "node BIGINT, piece BIGINT"
            )
        )
        if n_partitions == 1:
            break
        parent = F.min_by("piece", F.xxhash64("piece", F.lit(len(parent_maps))))
        parent_maps.append(
            materialize(local_components.groupBy("node").agg(parent.alias("parent")))
        )
        contracted_edges = local_components.join(parent_maps[-1], "node").select(
            F.col("piece").alias("a"), F.col("parent").alias("b")
        )
        edges = materialize(
            _normalize_edges(contracted_edges.filter(F.col("a") != F.col("b")))
        )

    labels = local_components.withColumnRenamed("piece", "component")
    for parent_map in reversed(parent_maps):
        parent_labels = parent_map.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = materialize(
            parent_labels.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    )
    return ordered.distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within one partition of edges."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    table = pa.Table.from_batches(edge_batches)
    nodes, endpoint_idx = np.unique(
        np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
        return_inverse=True,
    )
    priority_order = np.argsort(_hash_priorities(nodes, seed))
    left, right = np.split(np.argsort(priority_order)[endpoint_idx], 2)
    nodes = nodes[priority_order]
    yield pa.record_batch(
        {"node": nodes, "piece": nodes[find_component_roots(len(nodes), left, right)]}
    )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component of an in-memory graph, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _hash_priorities(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a pseudo-random priority that is consistent across tasks."""
    hashes = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=3, dtype=np.uint64
    ) | np.uint64(1):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier
    return hashes
