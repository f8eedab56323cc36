"""Encode text with a `tokenizers` JSON definition, using the faster `tiktoken` when the ids are guaranteed to match."""

import json
import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm.texts import NOT_SPACE

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in a byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The two libraries may use different Unicode versions, and so split newly assigned characters differently.
UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
# tiktoken is slow on very long words, and fails on very long runs of whitespace.
MAX_WORD_BYTES = 4096
LONG_WHITESPACE_PATTERN = r"[\pZ\x09-\x0D\x85]{256}"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's `definition` and `added` tokens, plus `ranks` if merging by rank provably gives the same ids.

    This holds for a plain byte-level BPE whose ids follow merge order and whose tokens each encode to themselves. Two
    adjacent tokens that concatenate to a vocabulary token are then always the pair in that token's merge rule.
    """

    definition: str
    added: list[str]
    ranks: dict[bytes, int] | None

    @classmethod
    def of(cls, definition: str) -> Self:
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        is_byte_level_bpe = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        ) == ("BPE", "ByteLevel", True)
        if (
            not is_byte_level_bpe
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
        ):
            return cls(definition, added_tokens, None)

        token_to_id = {
            token: token_id
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        }
        merged_ids = [
            token_to_id.get("".join(pair).replace(" ", ""), -1)
            for pair in model["merges"]
        ]
        tokenize = Tokenizer.from_str(definition).model.tokenize
        if merged_ids != sorted(set(merged_ids)) or any(
            len(tokenize(token)) != 1 for token in token_to_id
        ):
            return cls(definition, added_tokens, None)
        non_printable_bytes = [
            value for value in range(256) if value not in PRINTABLE_BYTES
        ]
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 256))
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): token_id
            for token, token_id in token_to_id.items()
        }
        return cls(definition, added_tokens, ranks)


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._tokenizer = None
        self._unusual = "|".join(
            [
                UNASSIGNED_CHAR_PATTERN,
                LONG_WHITESPACE_PATTERN,
                *map(re.escape, vocabulary.added),
            ]
        )
        self._by_rank = vocabulary.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        needs_fallback = pc.match_substring_regex(texts, self._unusual).to_pylist()
        return [
            np.array(self._ids(*pair), ID_TYPE)
            for pair in zip(texts.to_pylist(), needs_fallback)
        ]

    def _ids(self, text: str, needs_fallback: bool) -> list[int]:
        if (
            needs_fallback
            or not self._by_rank
            or b"\x01" * MAX_WORD_BYTES in text.encode().translate(NOT_SPACE)
        ):
            return self._as_defined(text)
        return self._by_rank.encode_ordinary(text)

    def _as_defined(self, text: str) -> list[int]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids
