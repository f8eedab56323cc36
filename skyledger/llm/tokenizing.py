"""Tokenize documents and split them into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import group_offsets, group_indices, portions, concat_ranges
from skyledger.llm.encoder import ID_TYPE, Encoder, Vocabulary
from skyledger.llm.texts import CHUNK_BYTES, byte_sizes, split_bytes


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).

    Each document is encoded with a `tokenizers` JSON file, without added special tokens, and terminated with `end_id`.
    Only documents longer than `max_tokens` are split: the first piece holds the remainder and all later pieces are
    full. The tokenizer file is read on the driver and its vocabulary is broadcast to the executors.

    Null or empty text produces only `end_id`. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.of(Path(tokenizer_file).read_text("utf-8")))
    )
    tokenize = partial(
        _tokenize_batches, vocabulary=vocabulary, max_tokens=max_tokens, end_id=end_id
    )
    texts = docs.select(
        docs["doc_id"].cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(Vocabulary(**vocabulary.value))
        for row_slice in portions(byte_sizes(batch["text"]), CHUNK_BYTES):
            token_ids = encoder.encode(batch["text"][row_slice])
            doc_lengths = np.array([len(doc_tokens) + 1 for doc_tokens in token_ids])
            terminated_ids = np.insert(
                np.concatenate(token_ids), group_offsets(doc_lengths - 1)[1:], end_id
            )
            piece_counts = -(-doc_lengths // max_tokens)
            doc_idx = group_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
            )
            start = np.maximum(end - max_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": split_bytes(
                        terminated_ids.tobytes(),
                        group_offsets(end - start) * ID_TYPE.itemsize,
                    ),
                }
            )
