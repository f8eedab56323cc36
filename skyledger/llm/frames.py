"""DataFrame helpers shared by the corpus operators: materialization, bounded broadcasts and document identity."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.files import SharedPath, overwrite_files
from skyledger.sources.scratch import create_scratch_dir

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 500_000
BLOOM_FILTER_WORDS = 2**19
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in this context finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to `path`, or to shared scratch space, and read it back so that the result survives executor loss."""
    path = path or f"{create_scratch_dir(df.sparkSession)}/rows"
    with freeing_shuffles(df.sparkSession):
        overwrite_files(
            df, path, compression="zstd", **{"parquet.compression.codec.zstd.level": 1}
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join. It is broadcast if small enough, otherwise shuffled in a form Spark can split."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    lookup = materialize(df, path)
    _, size_bytes = SharedPath(spark, path).files_and_bytes()
    return (
        F.broadcast(lookup)
        if size_bytes <= MAX_BROADCAST_BYTES and lookup.count() <= MAX_BROADCAST_ROWS
        else lookup
    )


def bloom_prefilter(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Prefilter `df` before an exact join with `lookup`. All matching rows pass, along with a few false positives.

    The Bloom filter has at most BLOOM_FILTER_WORDS 64-bit words, so its broadcast size is bounded for any number of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.lit(0).cast("long")
    for shift in (40, 46, 52):
        bit = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        )
    bloom_filter = lookup.groupBy(word_idx.alias("sieve_cell")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = (word_idx == F.col("sieve_cell")) & (
        bitmask.bitwiseAND(F.bitwise_not("sieve_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows."""
    row_hash = F.xxhash64(*df.columns)
    modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(F.pmod(row_hash, F.lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def with_doc_order(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` as bytes, and `place`: the id cast to a long, used as the corpus sort key.

    `place` is null for rows with a null id, and for rows that share an id but differ in text.
    """
    docs = docs.select("doc_id", text_bytes().alias("text"))
    versions = docs.select("doc_id", F.xxhash64("text").alias("version")).groupBy(
        "doc_id"
    )
    conflicting_ids = versions.agg(
        (F.min("version") != F.max("version")).alias("disputed")
    ).filter("disputed")
    sort_key = F.when(F.col("disputed").isNull(), F.col("doc_id").cast("long"))
    return docs.join(materialize_lookup(conflicting_ids), "doc_id", "left").select(
        "doc_id", "text", sort_key.alias("place")
    )


def select_ordered_texts(docs_with_order: DataFrame) -> DataFrame:
    """Select `place, text` from the output of `with_doc_order`, dropping rows with a null `place`."""
    return docs_with_order.filter(F.col("place").isNotNull()).select("place", "text")
