"""Distributed running totals and ranks for windows too large for a single task.

Rows are range-partitioned into roughly equal partitions. A window runs within each partition and is combined with the
aggregates of the preceding partitions, one per task. `order` must be unique within each `by` group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName
from skyledger.sources.scratch import cached, materialize


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over all preceding rows in the same `by` group, or 0 for the first row."""
    partials = _with_partial_aggregates(df, value, order, by, F.sum).fillna(
        0, ["_in_range", "_before_range"]
    )
    return partials.select(
        *df.columns, (F.col("_in_range") + F.col("_before_range")).alias(output_col)
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum `value` over all preceding rows in the same `by` group, or null for the first row."""
    partials = _with_partial_aggregates(df, value, order, by, F.max)
    return partials.select(
        *df.columns, F.greatest("_in_range", "_before_range").alias(output_col)
    )


def _with_partial_aggregates(
    df: DataFrame,
    value: Column,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    # Range boundaries come from a random sample, so materialize the partitions before anything depends on them.
    with cached(df.withColumn("_value", value)) as cached_df:
        partitioned = materialize(
            cached_df.repartitionByRange(*by, *order).withColumn(
                "_range", F.spark_partition_id()
            )
        )

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_key = [*by, "_range"]
    partition_aggs = partitioned.groupBy(partition_key).agg(
        agg_func("_value").alias("_value")
    )
    preceding_aggs = partition_aggs.select(
        *partition_key, aggregate_preceding(by, ["_range"]).alias("_before_range")
    )
    return partitioned.withColumn(
        "_in_range", aggregate_preceding(partition_key, order)
    ).join(preceding_aggs, partition_key)
