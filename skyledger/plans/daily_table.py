"""The daily model as a materialized table that is updated incrementally."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of
from skyledger.operators.constants import collect_as_literals
from skyledger.operators.marts import (
    DAILY_KEY,
    DAILY_MEASURES,
    DAILY_SCHEMA,
    preaggregate_dry_readings,
    build_daily_model,
    has_precipitation,
)
from skyledger.operators.messages import decode_messages
from skyledger.operators.series import (
    filter_by_local_days,
    filter_with_location_and_time,
)
from skyledger.operators.shuffles import hash_semi_join
from skyledger.operators.staging import deduplicate_readings
from skyledger.schema import LANDING_COLUMNS, LANDING_SCHEMA
from skyledger.sources.files import SharedPath
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import cached, materialize
from skyledger.sources.tables import overwrite_table


class DailyTable:
    """The daily model over the distinct rows of `history` and all readings merged since.

    Merged readings are stored by day, so duplicates are detected however late they arrive. A merge recomputes only
    the location-days that received readings. It is idempotent and safe to retry after an interruption.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame | None = None
    ):
        self._history = (
            None
            if history is None
            else filter_with_location_and_time(history).select(*LANDING_COLUMNS)
        )
        self._merged = PeriodPartitionedTable(
            spark, f"{folder}/merged_readings", LANDING_SCHEMA, "date_local", "day"
        )
        self._days = PeriodPartitionedTable(
            spark,
            f"{folder}/daily",
            DAILY_SCHEMA,
            "Date",
            "day",
            bucket_by="location_id",
        )
        self._built = SharedPath(spark, f"{folder}/daily.built")
        self._last_offset = SharedPath(spark, f"{folder}/daily.offset")
        self._changes_path = f"{folder}/last_changes"

    def read(self) -> DataFrame:
        return self._days.read()

    def build_once(self) -> None:
        """Build the full table, unless a previous run has already completed the build."""
        if not self._built.exists():
            if self._history is not None:
                # The build and later merges in this run all reuse the much smaller pre-aggregated history.
                self._history = materialize(preaggregate_dry_readings(self._history))
            merged = self._merged.read()
            readings = (
                merged if self._history is None else merged.unionByName(self._history)
            )
            self._days.overwrite(build_daily_model(deduplicate_readings(readings)))
            self._built.write_text("")

    def merge(self, readings: DataFrame) -> None:
        """Recompute and upsert the location-days affected by new readings."""
        with self._recompute(readings) as (affected_keys, daily):
            self._days.upsert(daily, DAILY_KEY, affected_keys)

    def merge_and_compare(self, readings: DataFrame) -> DataFrame:
        """Merge, and return the table with each row's `change_kind`: 'inserted', 'updated' or 'unchanged'."""
        measures = F.struct(*DAILY_MEASURES)
        with self._recompute(readings) as (affected_keys, daily):
            previous = self._days.read_for_update(near=affected_keys).select(
                *DAILY_KEY, measures.alias("before")
            )
            compared = daily.join(previous, list(DAILY_KEY), "left")
            change_kind = F.when(F.col("before").isNull(), "inserted").otherwise(
                "updated"
            )
            changes = compared.filter(~measures.eqNullSafe(F.col("before"))).withColumn(
                "change_kind", change_kind
            )
            changes = overwrite_table(changes.drop("before"), self._changes_path)
        self._days.upsert(
            changes.drop("change_kind"), DAILY_KEY, changes.select(*DAILY_KEY)
        )
        change_kinds = changes.select(*DAILY_KEY, "change_kind")
        return (
            self.read()
            .join(change_kinds, list(DAILY_KEY), "left")
            .fillna({"change_kind": "unchanged"})
        )

    def merge_new_messages(self, messages: DataFrame) -> DataFrame:
        """Run `merge_and_compare` on the messages after the offset committed by the last completed run."""
        if committed_offset := self._last_offset.read_text():
            messages = messages.filter(F.col("msg_offset") > int(committed_offset))
        with cached(
            decode_messages(messages, ["msg_offset", *LANDING_COLUMNS])
        ) as readings:
            max_offset = readings.agg(F.max("msg_offset")).first()[0]
            compared = self.merge_and_compare(readings)
        if max_offset is not None:
            self._last_offset.write_text(str(max_offset))
        return compared

    @contextmanager
    def _recompute(self, readings: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Store the new readings, and yield the affected location-days and aggregates over all their readings."""
        incoming = filter_with_location_and_time(readings).select(*LANDING_COLUMNS)
        with nullcontext() if readings.is_cached else cached(incoming), cached(
            deduplicate_readings(incoming)
        ) as batch:
            affected_keys = _distinct_location_days(incoming)
            existing = self._earlier_readings(batch, affected_keys)
            self._merged.append_new(batch, existing)
            with cached(existing.unionByName(batch)) as combined:
                wet_readings = combined.filter(has_precipitation())
                dry_readings = combined.filter(~has_precipitation())
                yield affected_keys, build_daily_model(
                    deduplicate_readings(wet_readings).unionByName(dry_readings)
                )

    def _earlier_readings(
        self, batch: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        existing = self._merged.read_for_update(near=batch)
        if self._history is not None:
            # Literal date bounds can be pushed down, so the scan skips the rest of the history.
            first_day, last_day = collect_as_literals(
                affected_keys, F.min("Date"), F.max("Date")
            )
            existing = existing.unionByName(
                filter_by_local_days(self._history, first_day, last_day)
            )
        return hash_semi_join(
            existing.withColumn("Date", day_of("date_local")), affected_keys, DAILY_KEY
        ).drop("Date")


def _distinct_location_days(readings: DataFrame) -> DataFrame:
    return readings.select(day_of("date_local").alias("Date"), "location_id").distinct()
