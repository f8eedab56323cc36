"""Read corpus tables from a data directory, derive flagged words from its labels and resolve the tokenizer path."""

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.flagged_words import learn_flagged_words
from skyledger.sources.files import SharedPath
from skyledger.sources.tables import table_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `pages` or `benchmark`, repartitioning tables too small to give every core a file split."""
    path = table_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    n_files, total_bytes = SharedPath(spark, path).files_and_bytes()
    return (
        df.repartition(n_cores)
        if n_files < n_cores and total_bytes < n_cores * SMALL_BYTES_PER_CORE
        else df
    )


def read_flagged_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the words associated with toxic documents, or an empty list if there is no `labels` table."""
    path = table_path(data_dir, "labels")
    if not SharedPath(spark, path).exists():
        return []
    return learn_flagged_words(
        read_corpus_table(spark, data_dir), spark.read.parquet(path)
    )


def resolve_tokenizer_path(tokenizer_file: str | None = None) -> str:
    """Return `tokenizer_file` if given, otherwise the path of the default byte-level BPE under $TOKENIZER_DIR."""
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
        )
    return tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
