"""Jobs over the corpus tables. Each returns a row-level report, with digests instead of text for comparing runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.compact_windows import PassageRule
from skyledger.llm.decontamination import measure_contamination
from skyledger.llm.frames import materialize
from skyledger.llm.jaccard_join import cluster_near_duplicates
from skyledger.llm.language_model import score_documents
from skyledger.llm.minhash import SimilarityConfig
from skyledger.llm.packing import pack_pieces
from skyledger.llm.passage_dedup import remove_repeated_passages
from skyledger.llm.personal_data import CORE_KINDS, find_personal_data
from skyledger.llm.postings import PositionalIndex
from skyledger.llm.quality_rules import (
    MINIMAL_POLICY,
    POLICIES,
    apply_policy,
    passes_policy,
    write_ledger,
)
from skyledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from skyledger.llm.spans import format_findings, filter_by_kind
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.tables import (
    read_flagged_words,
    read_corpus_table,
    resolve_tokenizer_path,
)
from skyledger.llm.tokenizing import tokenize_documents
from skyledger.llm.warc import read_archives, resolve_revisits, write_archives
from skyledger.sources.scratch import resolve_output_dir


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize all documents, bin-pack the pieces into training sequences, and return each piece's placement."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(tokenizer_file),
        max_tokens,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII: email and network addresses, and card, phone and account numbers."""
    return _findings_report(
        find_personal_data(read_corpus_table(spark, data_dir)), CORE_KINDS
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for passwords, keys and tokens."""
    return _findings_report(
        find_secrets(read_corpus_table(spark, data_dir)), PATTERN_KINDS
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    window: int = 13,
    slop: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the documents and count the words in each that overlap a benchmark passage."""
    index = PositionalIndex.build(
        read_corpus_table(spark, data_dir),
        resolve_output_dir(spark, output_dir, "postings"),
    )
    contamination = measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window, slop=slop
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy_version: int = max(POLICIES),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the quality ledger and report which documents pass the given policy version, with rejection reasons."""
    path = resolve_output_dir(spark, output_dir, "quality_ledger")
    ledger = write_ledger(
        read_corpus_table(spark, data_dir),
        path,
        flagged_words=read_flagged_words(spark, data_dir),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (~passes_policy(MINIMAL_POLICY)).alias("base_failed")
    results = apply_policy(ledger, POLICIES[policy_version])
    return results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        "failed_rules",
        "policy_version",
        "reasons",
    )


def near_duplicate_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(threshold)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, words: int = 50, threshold: float = 0.8
) -> DataFrame:
    """Report the passages in each document that exactly or nearly duplicate earlier documents, and their sources."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), PassageRule(words, threshold=threshold)
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.array_join(spans, ",").alias("spans"),
        "source_ids",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an n-gram model trained on about 6/7 of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    return score_documents(read_corpus_table(spark, data_dir), ~held_out, order)


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Remove long byte substrings that occur earlier in the corpus and report the result for each document."""
    deduplicated = remove_repeated_bytes(read_corpus_table(spark, data_dir), length)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and list the records."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    resolved = resolve_revisits(materialize(records.drop("payload")), "payload_bytes")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _findings_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-document counts and a digest for the rule-based `kinds`, plus a list of all findings."""
    counts = [
        F.size(filter_by_kind("findings", [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(format_findings(filter_by_kind("findings", kinds)), 256)
    return scanned.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )
