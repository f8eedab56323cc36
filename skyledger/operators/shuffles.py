"""Skew handling and partition sizing for cases that adaptive query execution (AQE) does not handle well."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark config key and default for the target number of rows that a task holds in memory.
ROWS_PER_TASK_SETTING = "spark.skyledger.rowsPerTask"
ROWS_PER_TASK = 200_000
MAX_TASK_OVERLOAD_FACTOR = 5

# Keys are counted in this many hash buckets, which bounds the collected result regardless of table size.
_KEY_BUCKETS = 4096


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate over the same keys.

    AQE splits a skewed join only if its shuffle is not shared with an upstream or downstream aggregation. Adding a
    hash of the keys to the join keys forces a dedicated shuffle.
    """
    hashed = [side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, lookup)]
    return hashed[0].join(hashed[1], ["_key_hash", *keys], how).drop("_key_hash")


def hash_semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows that match one of the distinct keys in `lookup`.

    A hash join holds only the keys in memory, whereas a sort-merge join would sort the full rows.
    """
    can_broadcast = lookup.count() <= _get_rows_per_task(df.sparkSession)
    return join_skewed(
        df,
        lookup.hint("broadcast" if can_broadcast else "shuffle_hash"),
        keys,
        "left_semi",
    )


def aggregate_mostly_unique(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by keys that are mostly unique but may be skewed.

    Such an aggregation keeps nearly all its input in memory, so the task count is based on the row count rather than
    the session's shuffle partitions. Rows are counted eagerly: filter them first, and materialize them if they are
    expensive to compute. The count also detects hot keys, each of which is partially aggregated across several tasks.
    """

    def aggregate(partitioned: DataFrame) -> DataFrame:
        grouped = partitioned.groupBy(*keys)
        return grouped.agg(*aggregates) if aggregates else grouped.agg({})

    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    rows_per_task = _get_rows_per_task(df.sparkSession)
    if total_rows <= rows_per_task:
        return aggregate(_rebalance(df, keys))
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > max(rows_per_task, 2 * total_rows / _KEY_BUCKETS)
    }
    num_partitions = _estimate_task_count(
        df.sparkSession, total_rows - sum(skewed_buckets.values())
    )
    if not skewed_buckets:
        return aggregate(df.repartition(num_partitions, *keys))
    is_skewed = bucket.isin(list(skewed_buckets))
    non_skewed = aggregate(df.filter(~is_skewed).repartition(num_partitions, *keys))
    return non_skewed.unionByName(aggregate(_rebalance(df.filter(is_skewed), keys)))


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions before an explode.

    AQE would coalesce partitions by their pre-explode shuffle size, leaving far too few for the work that follows.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _rebalance(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows with low-cardinality keys into partitions of the advisory size, for partial aggregation.

    The hint uses a struct of the keys. With the key columns themselves, Spark would skip the aggregation's own shuffle
    and so could not split a hot key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    rebalanced = df.select(F.struct(*keys).alias("_keys"), *value_cols).hint(
        "rebalance", "_keys"
    )
    return rebalanced.select("_keys.*", *value_cols)


def _estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to hold `row_count` rows in memory, with at least one per core.

    Above the bypass merge threshold, shuffle writers buffer all their output, so the rows per task may grow by up to
    `MAX_TASK_OVERLOAD_FACTOR` before the task count exceeds that threshold.
    """
    sc = spark.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    target_tasks = ceil(row_count / _get_rows_per_task(spark))
    return max(
        sc.defaultParallelism,
        min(target_tasks, bypass_threshold),
        ceil(target_tasks / MAX_TASK_OVERLOAD_FACTOR),
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
