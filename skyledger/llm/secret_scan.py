"""Secret detection using a conditional random field (CRF) token tagger and three fixed regex patterns.

The tagger catches secrets the patterns miss, such as short passwords or keys for unknown services. The patterns ensure
that the most common leaks are reported regardless of the tagger's training data.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import group_offsets, group_indices, find_consecutive_runs
from skyledger.llm.crf import ChainCrf
from skyledger.llm.frames import bounded_sample
from skyledger.llm.secret_examples import Example, generate_synthetic_examples
from skyledger.llm.secret_features import tokenize
from skyledger.llm.spans import Finding, scan_text_column, redact
from skyledger.llm.texts import (
    CHARACTER_START,
    TextBatch,
    mask_non_ascii,
    decode_utf8_lossy,
    iter_text_chunks,
)

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "tagged")
EXCERPT_CHARACTERS = 160

# Patterns for secret assignments (matched against lowercased text), cloud access key IDs and long hex strings.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")


def find_secrets(docs: DataFrame, tagger: ChainCrf | None = None) -> DataFrame:
    """Add a `findings` column with each secret's `kind, start, end` (code points), sorted by start, then KINDS order.

    If no tagger is given, one is fitted to this corpus. Its spans have kind `tagged` and may overlap pattern matches.
    Each text is scanned in full, independently of other rows and columns, so duplicate rows get identical findings.
    Null or empty texts have no findings.
    """
    return docs.withColumn(
        "findings",
        scan_text_column(
            F.col("text"), partial(scan_column, tagger or fit_corpus_tagger(docs))
        ),
    )


def redact_secrets(
    docs: DataFrame, tagger: ChainCrf | None = None, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in the `text` column with `placeholder`. Null texts stay null."""
    return docs.withColumn(
        "text",
        redact(
            F.col("text"),
            partial(scan_column, tagger or fit_corpus_tagger(docs)),
            placeholder,
        ),
    )


def scan_column(tagger: ChainCrf, column: pa.Array) -> Iterator[list[Finding]]:
    for _, texts in iter_text_chunks(column):
        yield from scan_secrets(texts, tagger)


def fit_corpus_tagger(
    docs: DataFrame,
    sample_size: int = 800,
    seed: int = 0,
    excerpt_characters: int = EXCERPT_CHARACTERS,
) -> ChainCrf:
    """Fit a tagger to the corpus's ordinary vocabulary, using excerpts from at most `sample_size` documents.

    Each excerpt is `excerpt_characters` long (or the whole text if shorter) and may start at any offset. Excerpts only
    provide context for synthetic examples; longer ones cover more vocabulary but increase training time.
    """
    excerpts = sample_excerpts(docs, sample_size, excerpt_characters, seed)
    return fit_tagger(generate_synthetic_examples(excerpts, 2 * sample_size, seed))


def sample_excerpts(
    docs: DataFrame, sample_size: int, n_chars: int, seed: int = 0
) -> list[str]:
    """Sample one excerpt, at a hash-derived offset, from each of at most `sample_size` distinct texts.

    Excerpts overlapping a pattern match are dropped. The full text is scanned, since a truncated secret may not match.
    """
    if n_chars < 1:
        raise ValueError(f"An excerpt needs at least one character, not {n_chars}.")

    def match_patterns(column: pa.Array) -> list[list[Finding]]:
        return [
            find_pattern_secrets(decode_utf8_lossy(raw)) for raw in column.to_pylist()
        ]

    texts = docs.select(
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("text", F.lit(seed)).alias("digest"),
    )
    sample = texts.join(
        F.broadcast(bounded_sample(texts.select("digest"), sample_size)),
        "digest",
        "left_semi",
    )
    offset = F.pmod(
        "digest", F.greatest(F.length("text") - n_chars + 1, F.lit(1))
    ).cast("int")
    sample = sample.withColumns(
        {"start": offset, "findings": scan_text_column(F.col("text"), match_patterns)}
    )
    start = F.col("start")
    overlaps_secret = F.exists(
        "findings",
        lambda finding: (finding["start"] < start + n_chars) & (finding["end"] > start),
    )
    excerpts = sample.select(
        "digest", F.when(~overlaps_secret, F.substring("text", start + 1, n_chars))
    ).distinct()
    return [
        excerpt
        for _, excerpt in sorted(excerpts.collect(), key=lambda row: row.digest)
        if excerpt
    ]


def fit_tagger(examples: Iterable[Example]) -> ChainCrf:
    """Fit a tagger to labelled texts, which must fit in memory."""
    examples = list(examples)
    texts = TextBatch.of(pa.array([example.text for example in examples], pa.string()))
    tokens = tokenize(texts)
    tags = np.full(len(tokens.pieces.starts), OUTSIDE)
    for text_offset, (text, spans) in zip(texts.bounds, examples):
        for start, end in spans:
            first_token = np.searchsorted(
                tokens.pieces.ends, text_offset + len(text[:start].encode()), "right"
            )
            tags[
                first_token : np.searchsorted(
                    tokens.pieces.starts, text_offset + len(text[:end].encode())
                )
            ] = INSIDE
            tags[first_token] = BEGIN
    return ChainCrf.fit(
        tokens.features, tokens.line_sizes, tags, (tokens.n_features, len(TAGS))
    )


def scan_secrets(texts: TextBatch, tagger: ChainCrf) -> Iterator[list[Finding]]:
    """Yield the sorted pattern and tagger findings for each text in a batch."""
    for start, size, tagged in zip(
        texts.bounds, texts.sizes, find_tagged_secrets(texts, tagger)
    ):
        findings = (
            find_pattern_secrets(decode_utf8_lossy(texts.raw[start : start + size]))
            + tagged
        )
        yield sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )


def find_pattern_secrets(text: str) -> list[Finding]:
    ascii_text = mask_non_ascii(text)
    assignments = (
        ASSIGNMENT_PATTERN.finditer(ascii_text.lower())
        if "=" in ascii_text or ":" in ascii_text
        else ()
    )
    return [
        *(
            Finding("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
        ),
        *(
            Finding("access", *match.span())
            for match in ACCESS_KEY_PATTERN.finditer(ascii_text)
        ),
        *(Finding("hex", *match.span()) for match in HEX_PATTERN.finditer(ascii_text)),
    ]


def find_tagged_secrets(texts: TextBatch, tagger: ChainCrf) -> list[list[Finding]]:
    """Return the token spans that the tagger labels as secrets in each text. Spans never cross lines."""
    tokens = tokenize(texts)
    tags = tagger.decode(tokens.features, tokens.line_sizes)
    secret_indices = np.flatnonzero(tags != OUTSIDE)
    line_numbers = np.searchsorted(
        group_offsets(tokens.line_sizes), secret_indices, "right"
    )
    run_starts, run_lengths = find_consecutive_runs(
        line_numbers + np.cumsum(tags[secret_indices] == BEGIN), secret_indices
    )
    text_indices = group_indices(tokens.pieces.counts)[secret_indices[run_starts]]
    continuation_offsets = np.flatnonzero(~texts.flags(CHARACTER_START))
    byte_offsets = (
        texts.bounds[text_indices],
        tokens.pieces.starts[secret_indices[run_starts]],
        tokens.pieces.ends[secret_indices[run_starts] + run_lengths - 1],
    )
    text_offsets, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in byte_offsets
    )
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for text_index, *span in zip(
        text_indices.tolist(),
        (starts - text_offsets).tolist(),
        (ends - text_offsets).tolist(),
    ):
        findings[text_index].append(Finding("tagged", *span))
    return findings
