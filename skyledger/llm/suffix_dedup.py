"""Exact substring deduplication: remove long substrings that occur earlier in the corpus (Lee et al. 2022).

A suffix array over the whole corpus would not fit on one machine. Instead, the corpus is split into segments, Spark
partitions them by anchor, and each task builds run-length indexes over its partition. Identical substrings always end
up in the same index. Anchors only determine which index; matching compares the actual bytes, so the result is exact.

Every duplicate substring is matched in an index. However, a segment may occur in a third of all documents, so only its
first two copies are indexed and the rest are marked like the second. This happens both before and after the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    group_offsets,
    mix64,
    to_numpy,
    portions,
    concat_ranges,
    run_start_mask,
    find_runs,
    find_consecutive_runs,
)
from skyledger.llm.frames import (
    materialize_lookup,
    select_ordered_texts,
    materialize,
    with_doc_order,
)
from skyledger.llm.parcels import (
    ShuffleStage,
    group_by_partition,
    build_shuffle_blocks,
    serialize_records,
    plan_shuffle_stages,
    run_shuffle_stage,
    deserialize_records,
)
from skyledger.llm.run_length_index import RunLengthIndex
from skyledger.llm.spans import total_span_length, merge_spans, empty_if_null
from skyledger.llm.stretches import SEGMENT_DTYPE, Segments, split_into_segments
from skyledger.llm.texts import (
    TextBatch,
    byte_sizes,
    concat_bytes,
    split_bytes,
    iter_text_chunks,
)
from skyledger.operators.components import find_component_roots

TEXT_BYTES_PER_BUCKET = 4 * 2**20
SHUFFLE_BATCH_BYTES = 4 * 2**20
MERGE_BATCH_BYTES = 8 * 2**20
# Keep indexes small enough to sort in the CPU cache. An anchor with more bytes than this gets a larger index.
INDEX_BYTES = 2**16 - 1
MAX_INDEXED_COPIES = 2

SHUFFLE_BLOCK_SCHEMA = pa.schema(
    [("slot", pa.int64()), ("records", pa.binary()), ("bytes", pa.binary())]
)

HOT_ANCHOR_THRESHOLD = 2**14
MAX_HOT_ANCHORS = 2**20
SEGMENTS_PER_SAMPLE = 512


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_removed`, removed `spans` (merged byte ranges) and `kept` bytes.

    A byte of the UTF-8 text is removed if it is in a substring of `length` bytes that also starts earlier: in a
    document with a smaller ID, or at a lower offset in the same one. Occurrences may overlap, never cross documents,
    and are all matched against the original input. Removal may split a character, so `kept` is binary. Texts are
    searched in full regardless of length, and null texts are treated as empty.

    Rows with the same ID and text count as one document and get the same result. Rows whose ID is null or shared with
    a different text cannot be ordered, so they are left intact and excluded from matching. Other columns are ignored.
    """
    ordered_docs = with_doc_order(docs)
    duplicate_ranges = materialize(
        _find_duplicate_ranges(
            select_ordered_texts(ordered_docs), length, hot_anchor_threshold
        )
    )
    docs_with_spans = ordered_docs.join(
        materialize_lookup(merge_spans(duplicate_ranges, "place")), "place", "left"
    )
    spans = empty_if_null("spans")
    return docs_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans,
        _remove_spans(F.col("text"), spans).alias("kept"),
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return duplicate byte ranges as `place, start, end` rows. Ranges may overlap."""
    spark = texts.sparkSession
    first_stage, *later_stages = plan_shuffle_stages(
        spark,
        texts.agg(F.sum(F.octet_length("text"))).first()[0],
        TEXT_BYTES_PER_BUCKET,
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, length, hot_anchor_threshold)
    )
    partition_fn = partial(
        _partition_segments, length=length, hop=first_stage, crowded=hot_anchors
    )

    def find_bucket_ranges(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_bucket_duplicates(parcels, length):
            start = duplicates["start"].astype(np.int64)
            yield pa.record_batch(
                {
                    "place": duplicates["place"].copy(),
                    "start": start,
                    "end": start + duplicates["size"],
                }
            )

    blocks = build_shuffle_blocks(
        texts, partition_fn, "slot BIGINT, records BINARY, bytes BINARY"
    )
    for stage in later_stages:
        blocks = run_shuffle_stage(blocks, stage, _repartition_blocks)
    return blocks.groupBy("slot").applyInArrow(
        find_bucket_ranges, "place BIGINT, start BIGINT, end BIGINT"
    )


def _find_hot_anchors(
    texts: DataFrame, length: int, hot_anchor_threshold: int
) -> np.ndarray:
    """Find anchors with too many distinct segments for one task, caused by common lines in many different contexts.

    Like range partition bounds, they are estimated from a sample and only affect load balancing.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                segments = split_into_segments(
                    chunk,
                    to_numpy(batch["place"][rows]),
                    length,
                    np.zeros(0, np.uint64),
                )
                yield pa.record_batch(
                    {
                        "anchor": segments.anchor.view(np.int64),
                        "bytes": segments.take(slice(None)),
                    }
                )

    sample_modulus = max(1, hot_anchor_threshold // SEGMENTS_PER_SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("place"), F.lit(sample_modulus)) == 0)
    sampled_segments = sample.mapInArrow(
        extract_segments, "anchor BIGINT, bytes BINARY"
    )
    estimated_counts = sampled_segments.groupBy("anchor").agg(
        (F.count_distinct(F.xxhash64("bytes")) * sample_modulus).alias("n")
    )
    hot_anchors = (
        estimated_counts.where(F.col("n") >= hot_anchor_threshold)
        .orderBy(F.desc("n"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(to_numpy(hot_anchors.toArrow()["anchor"]).view(np.uint64))


def _deduplicate_segments(
    records: np.ndarray, strings: pa.Array | Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the earliest copies of each distinct segment, and the records of the later duplicates."""
    shares_anchor = pd.Index(records["anchor"]).duplicated(keep=False)
    candidates = np.flatnonzero(shares_anchor)
    content_ids = to_numpy(strings.take(candidates).dictionary_encode().indices)
    order = np.lexsort(
        (records["start"][candidates], records["place"][candidates], content_ids)
    )
    candidates = candidates[order]
    content_ids = content_ids[order]
    is_distinct = run_start_mask(
        content_ids, records["place"][candidates], records["start"][candidates]
    )
    candidates = candidates[is_distinct]
    is_retained = (
        concat_ranges(0, find_runs(content_ids[is_distinct])[1]) < MAX_INDEXED_COPIES
    )
    return (
        np.sort(
            np.concatenate([np.flatnonzero(~shares_anchor), candidates[is_retained]])
        ),
        records[candidates[~is_retained]],
    )


def _partition_segments(
    batches: Iterator[pa.RecordBatch],
    length: int,
    hop: ShuffleStage,
    crowded: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], SHUFFLE_BATCH_BYTES):
            doc_order = to_numpy(batch["place"][rows])
            segments = split_into_segments(
                texts, doc_order, length, crowded.value, hop.slots
            )
            sender = int(mix64(doc_order)[0])
            retained_indices, duplicates = _deduplicate_segments(
                segments.records, segments
            )
            yield _pack_duplicates(duplicates, sender % hop.slots)
            yield _pack_segments(
                segments.records, segments, retained_indices, hop, sender
            )


def _repartition_blocks(
    parcels: Iterator[pa.RecordBatch], hop: ShuffleStage, sender: int
) -> Iterator[pa.RecordBatch]:
    deduplicator = _SegmentDeduplicator()
    for duplicates in deduplicator.absorb(parcels):
        yield _pack_duplicates(duplicates, sender)
    yield _pack_segments(
        deduplicator.records,
        deduplicator.strings,
        np.arange(len(deduplicator.records)),
        hop,
        sender,
    )


def _pack_duplicates(records: np.ndarray, bucket: int) -> pa.RecordBatch:
    """Serialize known duplicate segments without their bytes. They can be sent to any bucket."""
    return pa.RecordBatch.from_pylist(
        [{"slot": bucket, "records": serialize_records(records)}], SHUFFLE_BLOCK_SCHEMA
    )


def _pack_segments(
    records: np.ndarray,
    strings: pa.Array | Segments,
    indices: np.ndarray,
    hop: ShuffleStage,
    sender: int,
) -> pa.RecordBatch:
    blocks = []
    for bucket, rows in group_by_partition(hop.stops(records["slot"][indices], sender)):
        payload = zstandard.compress(concat_bytes(strings.take(indices[rows])), 1)
        blocks.append(
            {
                "slot": bucket,
                "records": serialize_records(records[indices[rows]]),
                "bytes": payload,
            }
        )
    return pa.RecordBatch.from_pylist(blocks, SHUFFLE_BLOCK_SCHEMA)


class _SegmentDeduplicator:
    """Deduplicates a bucket's segments incrementally, keeping only the earliest copies of each in memory."""

    def __init__(self) -> None:
        self.records = np.zeros(0, SEGMENT_DTYPE)
        self.strings = pa.array([], pa.binary())

    def absorb(self, parcels: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Merge incoming shuffle blocks and yield the records of fully duplicated segments."""
        for batch in parcels:
            for rows in portions(
                byte_sizes(batch["bytes"]) + byte_sizes(batch["records"]),
                MERGE_BATCH_BYTES,
            ):
                known_duplicates = self._add(batch[rows])
                retained_indices, duplicates = _deduplicate_segments(
                    self.records, self.strings
                )
                self.records, self.strings = self.records[
                    retained_indices
                ], self.strings.take(retained_indices)
                yield np.concatenate([duplicates, *known_duplicates])

    def _add(self, parcels: pa.RecordBatch) -> list[np.ndarray]:
        records = [self.records]
        strings = [self.strings]
        known_duplicates = []
        for block in parcels.to_pylist():
            block_records = deserialize_records(block["records"], SEGMENT_DTYPE)
            if block["bytes"] is None:
                known_duplicates.append(block_records)
            else:
                records.append(block_records)
                strings.append(
                    split_bytes(
                        zstandard.decompress(block["bytes"]),
                        group_offsets(block_records["size"]),
                    )
                )
        self.records, self.strings = np.concatenate(records), pa.concat_arrays(strings)
        return known_duplicates


def _find_bucket_duplicates(
    parcels: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield SEGMENT_DTYPE records for all duplicate ranges in a bucket."""
    deduplicator = _SegmentDeduplicator()
    yield from deduplicator.absorb(parcels)
    records = deduplicator.records
    strings = deduplicator.strings
    by_anchor = np.argsort(records["anchor"])
    starts, sizes = find_runs(records["anchor"][by_anchor])
    # A segment never contains the same n-gram twice, so segments with a unique anchor cannot have a match.
    candidates = by_anchor[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
    bounds = group_offsets(sizes[sizes > 1])
    duplicates = [np.zeros(0, SEGMENT_DTYPE)]
    for anchor_slice in portions(
        np.add.reduceat(records["size"][candidates] + 1, bounds[:-1]), INDEX_BYTES
    ):
        indices = candidates[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        duplicates.append(
            _find_long_matches(
                records[indices], TextBatch.of(strings.take(indices)), length
            )
        )
    yield np.concatenate(duplicates)


def _find_long_matches(
    records: np.ndarray, strings: TextBatch, length: int
) -> np.ndarray:
    """Index segments and use matching statistics to find ranges of `length`-byte n-grams that also occur earlier."""
    match_pairs = [
        (position[match_length >= length], pointer[match_length >= length])
        for position, pointer, match_length in RunLengthIndex(
            strings
        ).matching_statistics()
    ]
    positions, endpoints = np.unique(
        np.concatenate([np.concatenate(side) for side in zip(*match_pairs)]),
        return_inverse=True,
    )
    component_ids = find_component_roots(len(positions), *np.split(endpoints, 2))
    segment_indices = np.searchsorted(strings.bounds, positions, "right") - 1
    starts = (
        records["start"][segment_indices] + positions - strings.bounds[segment_indices]
    )
    corpus_order = (
        np.unique(records["place"], return_inverse=True)[1][segment_indices] << 32
        | starts
    )
    earliest = corpus_order.copy()
    np.minimum.at(earliest, component_ids, corpus_order)

    is_duplicate = corpus_order > earliest[component_ids]
    run_starts, run_lengths = find_consecutive_runs(
        segment_indices[is_duplicate], starts[is_duplicate]
    )
    duplicates = records[segment_indices[is_duplicate][run_starts]]
    duplicates["start"], duplicates["size"] = (
        starts[is_duplicate][run_starts],
        run_lengths + length - 1,
    )
    return duplicates


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_gap_before(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.octet_length(text))
        return F.substring(text, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before), ""
    ).cast("binary")
