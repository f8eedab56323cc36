"""Link each compact window in a corpus to the earliest window with the same MinHash value."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    chain,
    mix64,
    to_numpy,
    portions,
    concat_ranges,
    find_runs,
)
from skyledger.llm.compact_windows import PassageRule, build_compact_windows
from skyledger.llm.frames import materialize
from skyledger.llm.parcels import (
    ShuffleStage,
    group_by_partition,
    build_shuffle_blocks,
    serialize_records,
    plan_shuffle_stages,
    run_shuffle_stage,
    deserialize_records,
)
from skyledger.llm.texts import TextBatch, byte_sizes, iter_text_chunks

SHUFFLE_BATCH_BYTES = 8 * 2**20
WINDOWS_PER_BUCKET = 2**18
MERGE_BATCH_BYTES = 8 * 2**20
TYPICAL_WORD_BYTES = 6

# Window roles: FOLLOWS if an earlier window has the same hash value. The earliest window seen so far is ALONE if it
# has no followers and LEADS otherwise.
FOLLOWS, ALONE, LEADS = range(3)
WINDOW_DTYPE = np.dtype(
    [
        ("value", "i8"),
        ("place", "i8"),
        ("pivot", "i4"),
        ("before", "i2"),
        ("size", "i2"),
        ("role", "i1"),
    ]
)
WINDOW_SCHEMA = "value BIGINT, place BIGINT, pivot INT, before SMALLINT, size SMALLINT, role TINYINT"


def find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Materialize and return the windows whose hash value occurs more than once, with their roles."""
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TYPICAL_WORD_BYTES
    first_stage, *later_stages = plan_shuffle_stages(
        texts.sparkSession,
        2 * rule.hashes * estimated_words // rule.span,
        WINDOWS_PER_BUCKET,
    )
    blocks = build_shuffle_blocks(
        texts,
        partial(_partition_windows, rule=rule, hop=first_stage),
        "slot BIGINT, windows BINARY",
    )
    for stage in later_stages:
        blocks = run_shuffle_stage(blocks, stage, _repartition_blocks)
    return materialize(
        blocks.groupBy("slot").applyInArrow(_filter_shared_windows, WINDOW_SCHEMA)
    )


def link_windows(shared_windows: DataFrame, rule: PassageRule) -> DataFrame:
    """For each document (`place`), collect links for the windows whose hash occurs in an earlier document.

    A link holds that document (`source`), the position offset (`shift`), and the window's `first`, `size` and `value`.
    """
    leaders = shared_windows.filter(F.col("role") == LEADS)
    leaders = leaders.select(
        "value", F.col("place").alias("source"), F.col("pivot").alias("source_pivot")
    )
    linked = (
        shared_windows.filter(F.col("role") == FOLLOWS)
        .join(leaders, "value")
        .filter(F.col("place") > F.col("source"))
    )
    shift = F.col("source_pivot") - F.col("pivot")
    window_start = F.col("pivot") - F.col("before")
    links = F.collect_set(
        F.struct(
            "source", shift.alias("shift"), window_start.alias("first"), "size", "value"
        )
    )
    by_document = linked.groupBy("place").agg(links.alias("links"))
    return by_document.filter(F.size("links") >= rule.votes)


def _assign_roles(windows: np.ndarray) -> np.ndarray:
    """Sort windows by hash value. Where a value is duplicated, mark the earliest LEADS and the rest FOLLOWS."""
    windows = windows[np.argsort(windows["value"], kind="stable")]
    run_starts, run_lengths = find_runs(windows["value"])
    duplicate_idx = concat_ranges(
        run_starts[run_lengths > 1], run_lengths[run_lengths > 1]
    )
    duplicates = windows[duplicate_idx]
    duplicates["role"] = FOLLOWS
    windows[duplicate_idx] = duplicates[
        np.lexsort((duplicates["pivot"], duplicates["place"], duplicates["value"]))
    ]
    windows["role"][run_starts[run_lengths > 1]] = LEADS
    return windows


def _partition_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageRule, hop: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in portions(byte_sizes(batch["text"]), SHUFFLE_BATCH_BYTES):
            doc_positions = to_numpy(batch["place"][row_slice])
            chunks = [
                _extract_windows(texts, doc_positions[chunk_slice], rule)
                for chunk_slice, texts in iter_text_chunks(batch["text"][row_slice])
            ]
            yield from _pack_windows(
                _assign_roles(np.concatenate(chunks)),
                hop,
                sender=int(mix64(doc_positions)[0]),
            )


def _repartition_blocks(
    parcels: Iterator[pa.RecordBatch], hop: ShuffleStage, sender: int
) -> Iterator[pa.RecordBatch]:
    for windows in _merged(parcels):
        yield from _pack_windows(windows, hop, sender)


def _pack_windows(
    windows: np.ndarray, hop: ShuffleStage, sender: int
) -> Iterator[pa.RecordBatch]:
    """Serialize windows into shuffle blocks.

    Only the earliest window for a hash value goes to that value's bucket. Followers are salted to avoid skew.
    """
    target_buckets = (
        chain(windows["place"] * (windows["role"] == FOLLOWS), windows["value"])
        % hop.slots
    )
    if blocks := {
        bucket: serialize_records(windows[indices])
        for bucket, indices in group_by_partition(hop.stops(target_buckets, sender))
    }:
        yield pa.record_batch({"slot": list(blocks), "windows": list(blocks.values())})


def _extract_windows(
    texts: TextBatch, doc_positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    min_hashes, text_idx, pivots, starts, ends = build_compact_windows(
        *texts.shingles(rule.shingle_words), rule.span, rule.hashes
    )
    fields = [
        min_hashes.view(np.int64),
        doc_positions[text_idx],
        pivots,
        pivots - starts,
        ends - starts,
        np.full(len(min_hashes), ALONE),
    ]
    return np.rec.fromarrays(fields, WINDOW_DTYPE).view(np.ndarray)


def _merged(parcels: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Merge a bucket's shuffle blocks, yielding the followers first and the earliest window per hash value last.

    Only the earliest windows are kept in memory across batches.
    """
    earliest = np.zeros(0, WINDOW_DTYPE)
    for batch in parcels:
        for row_slice in portions(byte_sizes(batch["windows"]), MERGE_BATCH_BYTES):
            incoming = np.concatenate(
                [
                    deserialize_records(block, WINDOW_DTYPE)
                    for block in batch["windows"][row_slice].to_pylist()
                ]
            )
            windows = _assign_roles(
                np.concatenate([earliest, incoming[incoming["role"] != FOLLOWS]])
            )
            earliest = windows[windows["role"] != FOLLOWS]
            yield np.concatenate(
                [part[part["role"] == FOLLOWS] for part in (windows, incoming)]
            )
    yield earliest


def _filter_shared_windows(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for windows in _merged(parcels):
        shared_windows = windows[windows["role"] != ALONE]
        yield pa.record_batch(
            {
                name: np.ascontiguousarray(shared_windows[name])
                for name in WINDOW_DTYPE.names
            }
        )
