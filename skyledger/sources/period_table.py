"""A Parquet table partitioned by day or month, where updates rewrite only the affected partitions."""

import json
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import day_of, month_of
from skyledger.operators.shuffles import repartition_for_explode
from skyledger.sources.files import SharedPath, overwrite_files
from skyledger.sources.scratch import cached
from skyledger.sources.tables import create_empty_df

_PERIOD_COLUMN = "period"

# Compact a partition once its file count exceeds the count expected for its size by more than this.
MAX_SPARE_FILES = 200
MIN_FILE_BYTES = 8 * 2**20

# Spark config key for the bucket count of new tables. If unset, the count scales with the cluster size.
BUCKETS_CONFIG_KEY = "spark.skyledger.locationBuckets"
CORES_PER_BUCKET = 4


class PeriodPartitionedTable:
    """A single-writer table that upserts by dynamic partition overwrite.

    Spark swaps partitions one at a time, so a crash could lose the only copy of some rows. New data is therefore first
    staged next to the table and recorded in a pending marker file; the next write completes any interrupted swap.
    The time column must not be null. Partition lists are bounded by the date range, not by the row count.

    With `bucket_by`, each period is split by a hash of that column, and each bucket is a separate partition.
    "Period" in the code below then refers to one such bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        period: Literal["day", "month"],
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._period = {"day": day_of, "month": month_of}[period](time_column).cast(
            "string"
        )
        self._is_bucketed = bucket_by is not None
        if bucket_by:
            self._period = F.concat_ws(
                "_", self._period, F.pmod(F.xxhash64(bucket_by), F.lit(self._buckets()))
            )
        self._staged_path = f"{path}.staged"
        self._pending = SharedPath(spark, f"{path}.pending")

    def read(self) -> DataFrame:
        """Read the whole table without modifying it. Partitions with a pending swap are read from staging."""
        pending_periods = self._swapping_periods()
        committed = self._read(
            self._path, self._stored_periods(self._path) - pending_periods
        )
        return (
            committed.unionByName(self._read(self._staged_path, pending_periods))
            if pending_periods
            else committed
        )

    def read_for_update(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the `near` rows belong to. For use by the writer only.

        Later appends are not visible in the result. Partitions selected by `near` are compacted first if repeated
        appends have left too many small files.
        """
        self._finish_swap()
        periods = self._stored_periods(self._path)
        if periods and near is not None:
            periods &= self._periods_of(near)
            if fragmented := set(filter(self._is_scattered, periods)):
                self._swap_in(
                    fragmented, self._gathered(self._read(self._path, fragmented))
                )
        return self._read(self._path, periods)

    def read_onward(self, rows: DataFrame) -> DataFrame:
        """Read the partition of the earliest row and all later partitions. For use by the writer only."""
        self._finish_swap()
        first_period = min(self._periods_of(rows), default=None)
        periods = {
            period
            for period in self._stored_periods(self._path)
            if first_period and period >= first_period
        }
        return self._read(self._path, periods)

    def append_new(self, rows: DataFrame, existing: DataFrame) -> None:
        """Append rows not already in `existing` (the stored rows of their partitions), making replays idempotent."""
        if not self._stored_periods(self._path):
            self.append(rows)
            return
        row = F.struct(*self._schema.names)
        with cached(
            rows.join(
                existing.select(row.alias("held")), row == F.col("held"), "left_anti"
            )
        ) as new_rows:
            self.append(new_rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows. The input is evaluated twice, so it should be cached."""
        self._finish_swap()
        if self._is_bucketed:
            repartitioned = self._gathered(rows)
        else:
            # Range partitioning balances the tasks whether the rows fall in one period or span many.
            repartitioned = self._labelled(rows).repartitionByRange(
                _PERIOD_COLUMN, F.xxhash64(*self._schema.names)
            )
        repartitioned.write.partitionBy(_PERIOD_COLUMN).mode("append").parquet(
            self._path
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` must not read from this table."""
        self._finish_swap()
        overwrite_files(self._gathered(rows), self._path, partition_by=_PERIOD_COLUMN)

    def rewrite(
        self, touched: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that the `touched` rows belong to by applying `transform` to their stored rows."""
        self._finish_swap()
        if not self._stored_periods(self._path):
            self.append(transform(self._no_rows()))
            return
        periods = self._periods_of(touched)
        if not periods:
            return
        updated = transform(self._read(self._path, periods))
        # Each task writes one file per period it holds. With many periods, repartitioning first is worth the shuffle.
        self._swap_in(
            periods,
            self._gathered(updated) if len(periods) > 4 else self._labelled(updated),
        )

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge rows into the table. `combine` takes the union of existing and new rows and returns those to keep."""
        self.rewrite(rows, lambda existing: combine(existing.unionByName(rows)))

    def upsert(self, rows: DataFrame, keys: Sequence[str], touched: DataFrame) -> None:
        """Replace existing rows whose keys are in `touched` with `rows`. Touched keys not in `rows` are deleted."""
        self.rewrite(
            touched,
            lambda existing: existing.join(
                touched, list(keys), "left_anti"
            ).unionByName(rows),
        )

    def _buckets(self) -> int:
        """Return the bucket count, which is persisted when the table is created and never changes."""
        buckets_file = SharedPath(self._spark, f"{self._path}.buckets")
        if not buckets_file.read_text():
            default_buckets = max(
                2, self._spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
            )
            buckets_file.write_text(
                self._spark.conf.get(BUCKETS_CONFIG_KEY, str(default_buckets))
            )
        return int(buckets_file.read_text())

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._schema.names, self._period.alias(_PERIOD_COLUMN))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Add the period column and shuffle each period into as few tasks as its size allows. A bucket fits in one."""
        with_period = self._labelled(rows)
        return (
            repartition_for_explode(with_period, _PERIOD_COLUMN)
            if self._is_bucketed
            else with_period.hint("rebalance", _PERIOD_COLUMN)
        )

    def _stored_periods(self, path: str) -> set[str]:
        prefix = f"{_PERIOD_COLUMN}="
        names = SharedPath(self._spark, path).child_names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _periods_of(self, rows: DataFrame) -> set[str]:
        return {row[0] for row in rows.select(self._period).distinct().collect()}

    def _read(self, path: str, periods: set[str]) -> DataFrame:
        dirs = [
            f"{path}/{_PERIOD_COLUMN}={period}"
            for period in sorted(periods & self._stored_periods(path))
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*dirs)
            if dirs
            else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self._spark, self._schema)

    def _is_scattered(self, period: str) -> bool:
        num_files, num_bytes = SharedPath(
            self._spark, f"{self._path}/{_PERIOD_COLUMN}={period}"
        ).files_and_bytes()
        return num_files > num_bytes / MIN_FILE_BYTES + MAX_SPARE_FILES

    def _swap_in(self, periods: set[str], with_period: DataFrame) -> None:
        overwrite_files(with_period, self._staged_path, partition_by=_PERIOD_COLUMN)
        self._pending.write_text(json.dumps(sorted(periods)))
        self._finish_swap()

    def _swapping_periods(self) -> set[str]:
        """Return the periods with a pending swap. Ignore a truncated marker: swaps only start once it is complete."""
        marker = self._pending.read_text()
        return set(json.loads(marker)) if marker.endswith("]") else set()

    def _finish_swap(self) -> None:
        pending_periods = self._swapping_periods()
        if not pending_periods:
            return
        writer = self._labelled(
            self._read(self._staged_path, pending_periods)
        ).write.partitionBy(_PERIOD_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        for period in (
            pending_periods - self._stored_periods(self._staged_path)
        ) & self._stored_periods(self._path):
            overwrite_files(self._no_rows(), f"{self._path}/{_PERIOD_COLUMN}={period}")
        self._pending.write_text("")
