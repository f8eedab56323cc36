"""Match the remaining passages against all earlier windows, not just the earliest ones.

A passage is unmatched (`is_open`) if earlier documents share enough of its MinHash values, but it matches none of the
documents where those values first occur. It may still duplicate a later one, such as the latest revision of its text,
so it is compared with every distinct earlier window that has one of these values.

Candidates are grouped by `leader`, the first document containing the value. Overlapping windows usually have the same
leader, so their text is shuffled only once. Skewed leaders are salted into tiles, each holding a bounded number of
unmatched and source segments.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    group_offsets,
    chain,
    mix64,
    to_numpy,
    group_indices,
    portions,
    concat_ranges,
    find_runs,
    find_consecutive_runs,
)
from skyledger.llm.compact_windows import Intervals, PassageRule, passage_jaccard
from skyledger.llm.frames import materialize_lookup, bloom_prefilter, materialize
from skyledger.llm.passage_join import Segments, join_passages
from skyledger.llm.texts import CHUNK_BYTES, TextBatch, byte_sizes, iter_text_chunks

STRETCHES_PER_SHARE = 2**13
WINDOW_BATCH_SIZE = 2**14

UNMATCHED_SCHEMA = (
    "place BIGINT, value BIGINT, leader BIGINT, first BIGINT, size BIGINT"
)
SEGMENT_SCHEMA = (
    "leader BIGINT, is_open BOOLEAN, text BINARY, place BIGINT, first BIGINT"
)
MATCH_SCHEMA = (
    "place BIGINT, start BIGINT, source BIGINT, source_start BIGINT, similarity DOUBLE"
)


def match_remaining_passages(
    texts: DataFrame,
    windows: DataFrame,
    links: DataFrame,
    matches: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return a match for each passage not in `matches` that duplicates one in an earlier window, in the same schema."""
    matched_spans = matches.groupBy("place").agg(
        F.collect_list(F.struct("start", "end")).alias("settled")
    )
    unmatched = materialize(
        links.join(matched_spans, "place", "left").mapInArrow(
            partial(_find_unmatched_windows, rule=rule), UNMATCHED_SCHEMA
        )
    )
    segments = _assign_tiles(
        materialize(_build_segments(texts, windows, unmatched, rule))
    )

    def search_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_tiles(pa.Table.from_batches(batches), rule)

    new_matches = segments.groupBy("slot").applyInArrow(search_slot, MATCH_SCHEMA)
    earliest_matches = new_matches.groupBy("place", "start").agg(
        F.min(F.struct("source", "source_start", "similarity")).alias("best")
    )
    return earliest_matches.select(
        "place", "start", (F.col("start") + rule.words).alias("end"), "best.*"
    )


def _find_unmatched_windows(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of consecutive passages in each linked window that have enough votes but no match."""
    for batch in batches:
        for rows in portions(
            to_numpy(batch["links"].value_lengths()), WINDOW_BATCH_SIZE
        ):
            doc_idx, value, leader, first, size = _fields(
                batch["links"][rows], "value", "source", "first", "size"
            )
            match_doc_idx, match_start, match_end = _fields(
                batch["settled"][rows], "start", "end"
            )
            window_idx = group_indices(size)
            start = concat_ranges(first, size)
            votes = Intervals(doc_idx, first, first + size).depth(
                doc_idx[window_idx], start
            )
            match_counts = Intervals(
                match_doc_idx, match_start, match_end - rule.words + 1
            ).depth(doc_idx[window_idx], start)
            is_unmatched = (votes >= rule.votes) & (match_counts == 0)
            window_idx = window_idx[is_unmatched]
            start = start[is_unmatched]
            run_starts, run_lengths = find_consecutive_runs(window_idx, start)
            window_idx = window_idx[run_starts]
            passages = {"first": start[run_starts], "size": run_lengths}
            place = batch["place"][rows].take(doc_idx[window_idx])
            yield pa.record_batch(
                {
                    "place": place,
                    "value": value[window_idx],
                    "leader": leader[window_idx],
                }
                | passages
            )


def _build_segments(
    texts: DataFrame, windows: DataFrame, unmatched: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build text segments for the unmatched windows and for earlier windows with the same MinHash values.

    Source segments are deduplicated by leader and text, keeping the earliest occurrence.
    """
    value_lookup = materialize_lookup(
        unmatched.groupBy("value", "leader").agg(F.max("place").alias("last"))
    )
    source_windows = (
        bloom_prefilter(windows, unmatched, "value")
        .join(value_lookup, "value")
        .filter(F.col("place") < F.col("last"))
    )
    source_windows = source_windows.select(
        "place",
        "value",
        "leader",
        (F.col("pivot") - F.col("before")).alias("first"),
        "size",
    )
    candidate_windows = unmatched.withColumn("is_open", F.lit(True)).unionByName(
        source_windows.withColumn("is_open", F.lit(False))
    )
    parts = F.collect_list(F.struct("leader", "first", "size", "is_open")).alias(
        "parts"
    )
    documents = (
        candidate_windows.groupBy("place")
        .agg(parts)
        .filter(F.size("parts") >= rule.votes)
        .join(texts, "place")
    )
    segments = documents.mapInArrow(
        partial(_extract_window_texts, rule=rule), SEGMENT_SCHEMA
    )
    origin = F.struct("place", "first")
    duplicate_groups = segments.groupBy(
        "leader", "is_open", "text", F.when(F.col("is_open"), origin).alias("own")
    )
    return duplicate_groups.agg(F.min(origin).alias("origin")).select(
        "leader", "is_open", "text", "origin.*"
    )


def _extract_window_texts(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each run of passages whose windows share a leader, skipping passages with too few votes."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], CHUNK_BYTES // rule.hashes):
            doc_idx, leader, first, size, is_unmatched = _fields(
                batch["parts"][rows], "leader", "first", "size", "is_open"
            )
            doc_side_key = 2 * doc_idx + is_unmatched
            _, first_in_group, group_idx = np.unique(
                chain(mix64(doc_side_key), leader),
                return_index=True,
                return_inverse=True,
            )
            window_idx, start = Intervals(
                first_in_group[group_idx], first, first + size
            ).points()
            has_enough_votes = (
                Intervals(doc_side_key, first, first + size).depth(
                    doc_side_key[window_idx], start
                )
                >= rule.votes
            )
            run_starts, n_passages = find_consecutive_runs(
                window_idx[has_enough_votes], start[has_enough_votes]
            )
            window_idx = window_idx[has_enough_votes][run_starts]
            start = start[has_enough_votes][run_starts]
            words = texts.words()
            word_idx = group_offsets(words.counts)[doc_idx[window_idx]] + start
            yield pa.record_batch(
                {
                    "leader": leader[window_idx],
                    "is_open": is_unmatched[window_idx] == 1,
                    "text": texts.cut(
                        words.starts[word_idx],
                        words.ends[word_idx + n_passages + rule.words - 2],
                    ),
                    "place": batch["place"][rows].take(doc_idx[window_idx]),
                    "first": start,
                }
            )


def _assign_tiles(stretches: DataFrame) -> DataFrame:
    """Assign segments to tiles, salting skewed leaders, and repartition by `slot`.

    Segments are replicated so that each unmatched segment shares a tile with every source segment of its leader.
    """
    is_unmatched = F.col("is_open")
    side_filters = {"open": is_unmatched, "source": ~is_unmatched}
    salt_counts = [
        F.ceil(F.count_if(side_filter) / STRETCHES_PER_SHARE).alias(f"{name}_shares")
        for name, side_filter in side_filters.items()
    ]
    skewed_leaders = (
        stretches.groupBy("leader")
        .agg(*salt_counts)
        .filter(F.greatest("open_shares", "source_shares") > 1)
    )
    tiled = stretches.join(materialize_lookup(skewed_leaders), "leader", "left")
    for name, side_filter in side_filters.items():
        n_salts = F.greatest(f"{name}_shares", F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64("place", "first"), n_salts))
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        tiled = tiled.withColumn(
            f"{name}_share",
            F.explode(F.when(side_filter, row_salt).otherwise(all_salts)),
        )
    tile = F.xxhash64("leader", "open_share", "source_share")
    n_partitions = max(
        stretches.sparkSession.sparkContext.defaultParallelism,
        math.ceil(tiled.count() / STRETCHES_PER_SHARE),
    )
    slot = F.pmod(tile, F.lit(n_partitions)).cast("int")
    tiled = tiled.select(
        slot.alias("slot"), tile.alias("tile"), "place", "first", "is_open", "text"
    )
    # Each slot is sized for one task. Hash partitioning so few keys would give some tasks several and others none.
    return tiled.repartitionById(n_partitions, "slot")


def _search_tiles(slot: pa.Table, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    slot = slot.sort_by([(name, "ascending") for name in ("tile", "place", "first")])
    tile_starts, tile_sizes = find_runs(to_numpy(slot["tile"]))
    for tiles in portions(
        np.add.reduceat(byte_sizes(slot["text"]), tile_starts), CHUNK_BYTES
    ):
        rows = slot.slice(tile_starts[tiles.start], tile_sizes[tiles].sum())
        tile, place, first, is_unmatched = (
            to_numpy(rows[name]) for name in ("tile", "place", "first", "is_open")
        )
        shingles, counts = TextBatch.of(rows["text"].combine_chunks()).shingles(
            rule.shingle_words
        )
        query_pos, source_pos = join_passages(
            Segments(shingles, counts, tile, place, is_unmatched), rule
        )
        offsets = group_offsets(counts)
        query_row, source_row = (
            np.searchsorted(offsets, pos, "right") - 1
            for pos in (query_pos, source_pos)
        )
        yield pa.record_batch(
            {
                "place": place[query_row],
                "start": first[query_row] + query_pos - offsets[query_row],
                "source": place[source_row],
                "source_start": first[source_row] + source_pos - offsets[source_row],
                "similarity": passage_jaccard(
                    shingles, query_pos, shingles, source_pos, rule.span
                ),
            }
        )


def _fields(column: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into parent row indices, then the named fields as int64. Null lists count as empty."""
    items = column.flatten()
    row_idx = group_indices(to_numpy(column.value_lengths().fill_null(0)))
    return [row_idx, *(to_numpy(items.field(name)).astype(np.int64) for name in names)]
