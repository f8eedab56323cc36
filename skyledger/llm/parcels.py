"""Shuffling many small records as compressed blocks.

Operators that emit several records per word would spend most of a shuffle on per-row overhead. Instead, they split
their keys into logical partitions (`slot`) of bounded size, serialize each partition's records into a block, and let
Spark shuffle the blocks.

A large corpus has so many partitions that a task would have very few records for each. The shuffle therefore runs in
stages, as in a tree aggregation: each intermediate partition merges its input, which also reduces skew from hot keys,
and repartitions it into at most FAN_OUT blocks. One stage supports a thousand partitions, and three support a billion.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.arrays import find_runs

FAN_OUT = 1024


class ShuffleStage(NamedTuple):
    """One stage of a shuffle into `slots` partitions.

    Routes each record to a partition in the group of `width` partitions that contains its final target.
    """

    slots: int
    width: int

    def stops(self, targets: np.ndarray, sender: int) -> np.ndarray:
        return targets - targets % self.width + sender % self.width


def plan_shuffle_stages(
    spark: SparkSession, amount: int | None, per_slot: int
) -> list[ShuffleStage]:
    """Plan the shuffle stages, with enough partitions to bound their size and give every core at least one."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil((amount or 0) / per_slot)
    )
    n_stages = next(n for n in count(1) if FAN_OUT**n >= n_partitions)
    return [
        ShuffleStage(
            n_partitions, math.ceil(n_partitions ** (1 / n_stages)) ** remaining
        )
        for remaining in reversed(range(n_stages))
    ]


def build_shuffle_blocks(
    texts: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Build the initial shuffle blocks from `place, text` rows.

    A block's contents depend on which texts are merged before it is built. The texts are sorted first for determinism,
    so that a task retried after executor loss sends the same records to each partition.
    """
    return texts.sortWithinPartitions("place").mapInArrow(partition_fn, schema)


def run_shuffle_stage(
    blocks: DataFrame,
    hop: ShuffleStage,
    repartition_fn: Callable[
        [Iterator[pa.RecordBatch], ShuffleStage, int], Iterator[pa.RecordBatch]
    ],
) -> DataFrame:
    """Group blocks by `slot` and call `repartition_fn(batches, hop, sender)` to build the next stage's blocks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        yield from repartition_fn(
            chain([first_batch], batches), hop, first_batch["slot"][0].as_py()
        )

    return blocks.groupBy("slot").applyInArrow(process_partition, blocks.schema)


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records with Zstandard, transposing them into byte planes first so that small numbers compress well."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def deserialize_records(payload: bytes, dtype: np.dtype | type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.copy().reshape(-1).view(dtype)


def group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct partition ID with the indices of its records in ascending order."""
    order = np.argsort(partition_ids, kind="stable")
    for start, size in zip(*find_runs(partition_ids[order])):
        yield int(partition_ids[order[start]]), order[start : start + size]
