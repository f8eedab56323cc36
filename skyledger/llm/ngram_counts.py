"""Distributed n-gram counting that routes the global counts back to the tokens that need them.

The corpus is stored in blocks of a few megabytes. For each order, a block hash-partitions its distinct n-grams and
their local counts into requests. Each partition (`slot`) sums the counts and responds to each block with the totals,
in request order. In a multi-stage shuffle, intermediate partitions merge and forward the requests, then route the
responses back. Nothing is pruned or broadcast, and a frequent n-gram costs one record per block, not one per
occurrence. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    group_offsets,
    chain,
    to_list_array,
    mix64,
    to_numpy,
    portions,
    find_runs,
    to_struct_array,
)
from skyledger.llm.frames import materialize, text_bytes
from skyledger.llm.parcels import (
    ShuffleStage,
    serialize_records,
    run_shuffle_stage,
    deserialize_records,
)
from skyledger.llm.texts import byte_sizes, iter_text_chunks

BLOCK_BYTES = 4 * 2**20
NGRAMS_PER_PARTITION = 2**20
# Sentinels: START pads the context before a text's first token, and END is the token after its last word.
START, END = np.uint64(1), np.uint64(2)

BLOCK_SCHEMA = "docs ARRAY<STRUCT<doc_id: BIGINT, trains: BOOLEAN, n_tokens: BIGINT>>, vocabulary BINARY, tokens BINARY"
RESPONSE_SCHEMA = "slot BIGINT, asker BIGINT, totals BINARY, n_seen BIGINT"


@dataclass(frozen=True)
class TokenBlock:
    """A block of tokenized documents: their IDs, training flags, token counts and token hashes."""

    doc_ids: pa.Array
    trains: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, blocks: pa.RecordBatch | pa.Table, row: int = 0) -> Self:
        doc_ids, is_training, sizes = blocks["docs"][row].values.flatten()
        vocabulary, tokens = (
            blocks[name][row].as_py() for name in ("vocabulary", "tokens")
        )
        return cls(
            doc_ids,
            to_numpy(is_training),
            to_numpy(sizes),
            deserialize_records(vocabulary, np.uint64)[
                deserialize_records(tokens, np.uint32)
            ],
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[group_offsets(self.sizes)[:-1]] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        hashes = self.tokens
        while True:
            yield hashes
            hashes = chain(self.previous(hashes, START), self.tokens)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, group_offsets(self.sizes)[:-1])


def materialize_blocks(
    docs: DataFrame, train_filter: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each text into lowercased words plus an end token, and materialize one row per `block`."""
    is_training = train_filter.eqNullSafe(True).alias("trains")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text"), is_training
    )
    blocks = texts.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def materialize_totals(
    blocks: DataFrame, order: int, stages: Sequence[ShuffleStage]
) -> DataFrame:
    """Materialize the global counts of each block's n-grams as responses with `block, order, slot, totals`.

    The `n_seen` column sums to the number of distinct n-grams seen in training.
    """
    build_requests = partial(_build_requests, order=order, hop=stages[0])
    requests = [
        blocks.mapInArrow(
            build_requests, "slot BIGINT, asker BIGINT, gaps BINARY, counts BINARY"
        )
    ]
    for stage in stages[1:]:
        requests.append(run_shuffle_stage(requests[-1], stage, _forward_requests))
    responses = (
        requests.pop().groupBy("slot").applyInArrow(_build_responses, RESPONSE_SCHEMA)
    )
    for stage_requests in reversed(requests):
        responses = (
            stage_requests.groupBy("slot")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(_forward_responses, RESPONSE_SCHEMA)
        )
    return materialize(
        responses.withColumnRenamed("asker", "block").withColumn("order", F.lit(order))
    )


def read_totals(answers: pa.Table) -> np.ndarray:
    """Decode one requester's responses for one order into the totals of its distinct n-grams, sorted by hash."""
    return np.concatenate(
        [
            deserialize_records(totals, np.int64)
            for totals in answers.sort_by("slot")["totals"].to_pylist()
        ]
    )


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in portions(byte_sizes(batch["text"]), block_bytes):
            yield _encode_block(batch[rows])


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens, sizes = [], []
    for _, texts in iter_text_chunks(docs["text"]):
        words = texts.words()
        tokens.append(
            np.insert(texts.lower().hashes(words), group_offsets(words.counts)[1:], END)
        )
        sizes.append(words.counts + 1)
    token_ids, vocabulary = pd.factorize(np.concatenate(tokens))
    doc_metadata = to_struct_array(
        doc_id=docs["doc_id"], trains=docs["trains"], n_tokens=np.concatenate(sizes)
    )
    return pa.record_batch(
        {
            "docs": to_list_array([len(docs)], doc_metadata),
            "vocabulary": [serialize_records(vocabulary)],
            "tokens": [serialize_records(token_ids.astype(np.uint32))],
        }
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch], order: int, hop: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = to_numpy(batch["block"])
        for row, (block_id, sender) in enumerate(
            zip(block_ids.tolist(), mix64(block_ids).tolist())
        ):
            block = TokenBlock.read(batch, row)
            ngrams = next(islice(block.ngrams(), order - 1, None))
            hashes, counts = np.unique(ngrams, return_counts=True)
            held_out, held_out_counts = np.unique(
                ngrams[np.repeat(~block.trains, block.sizes)], return_counts=True
            )
            counts[np.searchsorted(hashes, held_out)] -= held_out_counts
            yield _partition_requests(hashes, counts, block_id, hop, sender)


def _forward_requests(
    questions: Iterator[pa.RecordBatch], hop: ShuffleStage, sender: int
) -> Iterator[pa.RecordBatch]:
    merged = _MergedRequests(pa.Table.from_batches(questions))
    yield _partition_requests(merged.hashes, merged.counts, sender, hop, sender)


def _partition_requests(
    hashes: np.ndarray,
    counts: np.ndarray,
    requester_id: int,
    hop: ShuffleStage,
    sender: int,
) -> pa.RecordBatch:
    """Build one request per partition, with delta-encoded hashes.

    Each partition covers a hash range, so it receives a contiguous slice of the sorted n-grams.
    """
    partition_ids = hop.stops(
        ((hashes >> 32) * hop.slots >> 32).astype(np.int64), sender
    )
    run_starts, _ = find_runs(partition_ids)
    return pa.record_batch(
        {
            "slot": partition_ids[run_starts],
            "asker": np.full(len(run_starts), requester_id),
            "gaps": [
                serialize_records(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(hashes, run_starts[1:])
            ],
            "counts": [
                serialize_records(part) for part in np.split(counts, run_starts[1:])
            ],
        }
    )


def _build_responses(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    return merged.answers(merged.counts, np.count_nonzero(merged.counts))


def _forward_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(questions).answers(
        read_totals(answers), to_numpy(answers["n_seen"]).sum()
    )


class _MergedRequests:
    """A partition's requests, merged into distinct `hashes` in ascending order and their summed `counts`."""

    def __init__(self, questions: pa.Table):
        request_hashes = [
            np.cumsum(deserialize_records(deltas, np.uint64))
            for deltas in questions["gaps"].to_pylist()
        ]
        counts = np.concatenate(
            [
                deserialize_records(part, np.int64)
                for part in questions["counts"].to_pylist()
            ]
        )
        hashes = np.concatenate(request_hashes)
        self._askers = questions.select(["slot", "asker"])
        self._bounds = group_offsets([len(part) for part in request_hashes])
        self._order = np.argsort(hashes, kind="stable")
        run_starts, self._repeats = find_runs(hashes[self._order])
        self.hashes, self.counts = hashes[self._order[run_starts]], np.add.reduceat(
            counts[self._order], run_starts
        )

    def answers(self, totals: np.ndarray, n_seen: int) -> pa.Table:
        """Split the totals for `hashes` into one response per requester. Only the lowest requester ID gets `n_seen`."""
        request_totals = np.empty(len(self._order), np.int64)
        request_totals[self._order] = np.repeat(totals, self._repeats)
        payloads = pa.array(
            [
                serialize_records(part)
                for part in np.split(request_totals, self._bounds[1:-1])
            ]
        )
        requester_ids = to_numpy(self._askers["asker"])
        seen_counts = pa.array(
            np.where(requester_ids == requester_ids.min(), n_seen, 0)
        )
        return self._askers.append_column("totals", payloads).append_column(
            "n_seen", seen_counts
        )
