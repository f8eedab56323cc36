"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Reduce each text to its compact windows under several hash functions.
2. Link each window to the earliest window in the corpus with the same min-hash. A passage that appears in a million
   documents therefore produces a million links rather than one per pair.
3. Run an interval join over each document's links to find passages where enough hash functions agree on one source.
4. Verify those candidates against the source text using exact Jaccard similarity.
5. Compare passages that have enough links but are still unmatched with all earlier windows sharing their min-hashes.

A near duplicate is found whenever `votes` of its min-hashes match its source's, regardless of the rest of the corpus.
With the defaults, about 1 in 800 pairs right at the threshold match on fewer. Exact duplicates are never missed: they
have a link under every hash function, and such passages are verified against all linked sources. If no source contains
the passage, its first occurrence is also left unmatched, and grouping unmatched passages by content pairs the two.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    group_offsets,
    chain,
    to_list_array,
    to_numpy,
    group_indices,
    portions,
    concat_ranges,
    run_start_mask,
    find_runs,
    sliding_reduce,
    find_consecutive_runs,
    to_struct_array,
)
from skyledger.llm.compact_windows import Intervals, PassageRule, passage_jaccard
from skyledger.llm.frames import (
    materialize_lookup,
    select_ordered_texts,
    bloom_prefilter,
    materialize,
    with_doc_order,
)
from skyledger.llm.open_passages import match_remaining_passages
from skyledger.llm.spans import total_span_length, merge_spans, empty_if_null
from skyledger.llm.texts import (
    CHUNK_BYTES,
    TextBatch,
    byte_sizes,
    concat_bytes,
    split_bytes,
    iter_text_chunks,
)
from skyledger.llm.window_links import link_windows, find_shared_windows

CANDIDATE_SCHEMA = "place BIGINT, source BIGINT, stretches ARRAY<STRUCT<first: BIGINT, shift: BIGINT, suspect: BINARY, text: BINARY>>"
VERIFICATION_SCHEMA = "place BIGINT, start BIGINT, end BIGINT, source BIGINT, source_start BIGINT, similarity DOUBLE, content BIGINT"


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_words`, `n_removed`, removed `spans` and their `source_ids`.

    A word is removed if it is in a passage that duplicates one from a document with a smaller id, so first occurrences
    and duplicates within a document are kept. Words are split on ASCII whitespace and compared with A-Z lowercased;
    spans are word offsets. Texts are searched in full regardless of length, and null text is treated as empty.

    Rows with the same id and text count as one document, and each receives its result. A row whose id is null or shared
    with a different text cannot be ordered: it is left intact and never used as a source. Other columns are ignored.
    """
    ordered_docs = with_doc_order(docs)
    matches = materialize(_find_matches(ordered_docs, rule))
    sources = matches.groupBy("place").agg(
        F.sort_array(F.collect_set("source")).alias("source_ids")
    )
    with_spans = ordered_docs.join(
        materialize_lookup(merge_spans(matches, "place").join(sources, "place")),
        "place",
        "left",
    )
    deduplicated = with_spans.withColumn(
        "rest", _remove_word_spans(F.col("text"), empty_if_null("spans"))
    )
    return deduplicated.select(
        "doc_id",
        F.col("rest.text").cast("string").alias("text"),
        "rest.n_words",
        total_span_length(empty_if_null("spans")).alias("n_removed"),
        empty_if_null("spans"),
        empty_if_null("source_ids"),
    )


def find_passage_matches(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the matches used by `remove_repeated_passages`: `doc_id, start, end, source_id, source_start, similarity`.

    Each passage between `start` and `end` is at least that similar to the one at the same offset from `source_start`.
    """
    return _find_matches(with_doc_order(docs), rule).withColumnsRenamed(
        {"place": "doc_id", "source": "source_id"}
    )


def _find_matches(ordered_docs: DataFrame, rule: PassageRule) -> DataFrame:
    texts = select_ordered_texts(ordered_docs)
    windows = find_shared_windows(texts, rule)
    links = materialize(link_windows(windows, rule))
    linked_docs = links.select(
        F.explode(
            F.array_distinct(F.array_append("links.source", F.col("place")))
        ).alias("place")
    )
    texts = materialize(
        bloom_prefilter(texts, linked_docs, "place").dropDuplicates(["place"])
    )

    candidates = links.join(texts, "place").mapInArrow(
        partial(_generate_candidates, rule=rule), CANDIDATE_SCHEMA
    )
    with_source_text = candidates.join(
        texts.withColumnRenamed("place", "source"), "source"
    )
    results = materialize(
        with_source_text.mapInArrow(
            partial(_verify_candidates, rule=rule), VERIFICATION_SCHEMA
        )
    )

    unmatched = results.where(F.col("content").isNotNull()).select(
        "content", "place", "start", "end"
    )
    earliest = F.min(
        F.struct(F.col("place").alias("source"), F.col("start").alias("source_start"))
    )
    first_occurrences = unmatched.groupBy("content").agg(
        earliest.alias("first"), F.max("place").alias("last")
    )
    first_occurrences = materialize(
        first_occurrences.where(F.col("last") > F.col("first.source")).select(
            "content", "first.*"
        )
    )
    duplicates = unmatched.join(first_occurrences, "content").where(
        F.col("place") > F.col("source")
    )
    verified = results.where(F.col("content").isNull())
    matches = materialize(
        verified.unionByName(duplicates.withColumn("similarity", F.lit(1.0))).drop(
            "content"
        )
    )
    return matches.unionByName(
        match_remaining_passages(texts, windows, links, matches, rule)
    )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            yield _join_intervals(batch[rows], texts, rule)


def _join_intervals(
    documents: pa.RecordBatch, texts: TextBatch, rule: PassageRule
) -> pa.RecordBatch:
    """Return the segments of candidate passages, with their text, for each document and source.

    `suspect` has one byte per passage in a segment, set to 1 if every hash function links the passage to some source.
    """
    links = documents["links"].flatten()
    doc_idx = group_indices(to_numpy(documents["links"].value_lengths()))
    source, shift, first, size, _ = (
        to_numpy(field).astype(np.int64) for field in links.flatten()
    )
    order = np.lexsort((shift, source, doc_idx))
    doc_idx, source, shift, first, end = (
        values[order] for values in (doc_idx, source, shift, first, first + size)
    )
    pair_idx = np.cumsum(run_start_mask(doc_idx, source)) - 1
    alignment_starts, link_counts = find_runs(pair_idx, shift)

    alignment_idx, start = Intervals(group_indices(link_counts), first, end).points()
    link_idx = alignment_starts[alignment_idx]
    fully_linked = (
        Intervals(doc_idx, first, end).depth(doc_idx[link_idx], start) >= rule.hashes
    )
    is_candidate = fully_linked | (
        Intervals(pair_idx, first, end).depth(pair_idx[link_idx], start) >= rule.votes
    )
    link_idx = link_idx[is_candidate]
    start = start[is_candidate]
    fully_linked = fully_linked[is_candidate]

    run_starts, n_passages = find_consecutive_runs(link_idx, start)
    link_idx = link_idx[run_starts]
    start = start[run_starts]
    words = texts.words()
    word_idx = group_offsets(words.counts)[doc_idx[link_idx]] + start
    segments = to_struct_array(
        first=start,
        shift=shift[link_idx],
        suspect=split_bytes(fully_linked.tobytes(), group_offsets(n_passages)),
        text=texts.cut(
            words.starts[word_idx], words.ends[word_idx + n_passages + rule.words - 2]
        ),
    )
    pair_starts, n_segments = find_runs(pair_idx[link_idx])
    place = documents["place"].take(doc_idx[link_idx[pair_starts]])
    return pa.record_batch(
        {
            "place": place,
            "source": source[link_idx[pair_starts]],
            "stretches": to_list_array(n_segments, segments),
        }
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_bytes = byte_sizes(batch["stretches"].flatten().field("text"))
        candidate_bytes = np.add.reduceat(
            segment_bytes,
            group_offsets(to_numpy(batch["stretches"].value_lengths()))[:-1],
        )
        source_bytes = byte_sizes(batch["text"]) * run_start_mask(
            to_numpy(batch["source"])
        )
        for rows in portions(candidate_bytes + source_bytes, CHUNK_BYTES):
            yield from _verify_pairs(batch[rows], rule)


def _verify_pairs(pairs: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Yield runs of matching candidates, then `content` hashes of `suspect` passages with no exact copy in the source."""
    place = to_numpy(pairs["place"])
    source = to_numpy(pairs["source"])
    is_new_source = run_start_mask(source)
    source_shingles, source_counts = TextBatch.of(
        pairs["text"].filter(is_new_source)
    ).shingles(rule.shingle_words)
    source_offsets = group_offsets(source_counts)
    n_source_passages = source_counts - rule.span + 1
    source_starts = concat_ranges(source_offsets[:-1], n_source_passages)
    source_hashes = pd.Index(
        chain(
            group_indices(n_source_passages),
            sliding_reduce(source_shingles, rule.span, chain)[source_starts],
        )
    )
    is_first_occurrence = ~source_hashes.duplicated()

    segments = pairs["stretches"].flatten()
    query_shingles, query_counts = TextBatch.of(segments.field("text")).shingles(
        rule.shingle_words
    )
    n_passages = query_counts - rule.span + 1
    segment_idx = group_indices(n_passages)
    query_start = concat_ranges(group_offsets(query_counts)[:-1], n_passages)
    row_idx = group_indices(to_numpy(pairs["stretches"].value_lengths()))[segment_idx]
    source_idx = (np.cumsum(is_new_source) - 1)[row_idx]
    start = concat_ranges(to_numpy(segments.field("first")), n_passages)
    content_hash = sliding_reduce(query_shingles, rule.span, chain)[query_start]

    exact_idx = source_hashes[is_first_occurrence].get_indexer(
        chain(source_idx, content_hash)
    )
    is_inexact = exact_idx < 0
    aligned_start = np.clip(
        start + to_numpy(segments.field("shift"))[segment_idx],
        0,
        n_source_passages[source_idx] - 1,
    )
    match_start = np.where(
        is_inexact,
        source_offsets[source_idx] + aligned_start,
        source_starts[is_first_occurrence][exact_idx],
    )
    similarity = np.ones(len(start))
    similarity[is_inexact] = passage_jaccard(
        query_shingles,
        query_start[is_inexact],
        source_shingles,
        match_start[is_inexact],
        rule.span,
    )

    def build_results(
        indices: np.ndarray,
        passage_counts: np.ndarray | int,
        scores: np.ndarray,
        hashes: pa.Array,
    ) -> pa.RecordBatch:
        span_cols = {
            "place": place[row_idx[indices]],
            "start": start[indices],
            "end": start[indices] + passage_counts + rule.words - 1,
        }
        source_cols = {
            "source": source[row_idx[indices]],
            "source_start": match_start[indices] - source_offsets[source_idx[indices]],
        }
        return pa.record_batch(
            span_cols | source_cols | {"similarity": scores, "content": hashes}
        )

    matched = np.flatnonzero(similarity >= rule.threshold)
    run_starts, run_lengths = find_runs(
        segment_idx[matched],
        matched - np.arange(len(matched)),
        (match_start - start)[matched],
    )
    min_similarity = np.minimum.reduceat(similarity[matched], run_starts)
    yield build_results(
        matched[run_starts],
        run_lengths,
        min_similarity,
        pa.nulls(len(run_starts), pa.int64()),
    )
    unmatched = np.flatnonzero(
        is_inexact & np.frombuffer(concat_bytes(segments.field("suspect")), bool)
    )
    yield build_results(
        unmatched,
        1,
        np.zeros(len(unmatched)),
        pa.array(content_hash[unmatched].view(np.int64)),
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Return the original word count and the text with the words in `spans` and their trailing whitespace removed."""

    @F.arrow_udf("n_words BIGINT, text BINARY")
    def remove_passages(text_array: pa.Array, spans_array: pa.Array) -> pa.Array:
        results = []
        for rows, texts in iter_text_chunks(text_array):
            words, flat_spans = texts.words(), spans_array[rows].flatten()
            doc_idx = group_indices(to_numpy(spans_array[rows].value_lengths()))
            word_bounds = group_offsets(words.counts)
            byte_offsets = np.insert(
                words.starts, word_bounds[1:], texts.bounds[1:] - 1
            )
            start, end = (
                byte_offsets[
                    word_bounds[doc_idx] + doc_idx + to_numpy(flat_spans.field(name))
                ]
                for name in ("start", "end")
            )
            keep_mask = np.ones(len(texts.raw), bool)
            keep_mask[concat_ranges(start, end - start)] = keep_mask[
                texts.bounds[1:] - 1
            ] = False
            remaining_text = split_bytes(
                texts.data[keep_mask].tobytes(), group_offsets(texts.count(keep_mask))
            )
            results.append(to_struct_array(n_words=words.counts, text=remaining_text))
        return pa.concat_arrays(results)

    return remove_passages(text, spans)
