"""Landing table compaction, which removes duplicates caused by message replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import month_of
from skyledger.operators.staging import count_copies
from skyledger.sources.scratch import cached, materialize
from skyledger.sources.tables import overwrite_table


def compact_landing(readings: DataFrame, path: str) -> DataFrame:
    """Write deduplicated rows to `path`, partitioned by `local_month`, and return counts per month and location.

    Rows with a null date get their own partition. The input is not modified. `rows_after` is counted from the written
    output, so the report also verifies the rewrite.
    """
    group_keys = ["local_month", "location_id"]
    with cached(
        count_copies(readings).withColumn("local_month", month_of("date_local"))
    ) as counted:
        compacted = overwrite_table(
            counted.drop("copies").hint("rebalance", "local_month"),
            path,
            partition_by="local_month",
        )
        counts_before = materialize(
            counted.groupBy(group_keys).agg(
                F.sum("copies").alias("rows_before"),
                F.max("copies").alias("most_copies"),
            )
        )
    counts_after = compacted.groupBy(group_keys).agg(F.count("*").alias("rows_after"))
    grouped_counts = counts_before.unionByName(
        counts_after, allowMissingColumns=True
    ).groupBy(group_keys)
    return grouped_counts.agg(
        *[
            F.max(name).alias(name)
            for name in ("rows_before", "rows_after", "most_copies")
        ]
    )
