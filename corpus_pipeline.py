"""Pipeline that turns raw documents into packed training sequences.

The cheapest filter runs first to reduce the input to the stages that shuffle. Secrets are redacted only after
deduplication and decontamination, because identical placeholders would make different texts look similar. Each stage's
output is materialized to shared storage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard_join import keep_one_per_cluster
from skyledger.llm.packing import pack_pieces
from skyledger.llm.quality_rules import filter_by_policy
from skyledger.llm.secret_scan import redact_secrets
from skyledger.llm.tables import (
    read_flagged_words,
    read_corpus_table,
    resolve_tokenizer_path,
)
from skyledger.llm.tokenizing import tokenize_documents
from skyledger.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the current quality policy. Null and empty texts are dropped; IDs are ignored."""
    return filter_by_policy(docs, flagged_words=read_flagged_words(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact or near duplicates. Texts with no words are all kept."""
    return keep_one_per_cluster(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows are checked independently; null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. All rows are kept, and null texts stay null."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and sequence position. A null text yields one EOS token."""
    pieces = tokenize_documents(
        docs, resolve_tokenizer_path(), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Texts are never truncated; an empty corpus yields no pieces."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
