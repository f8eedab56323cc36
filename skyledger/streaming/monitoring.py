"""Streaming jobs that monitor feed volume and detect outages."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, hour_number, hour_start, interval
from skyledger.operators.constants import collect_as_literals
from skyledger.operators.messages import decode_messages
from skyledger.operators.series import with_run_id
from skyledger.operators.shuffles import join_skewed
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import cached
from skyledger.streaming.base import StreamJob


class IngestMetrics(StreamJob):
    """Track volume, active locations, unusable messages and backfills per arrival hour.

    Each batch appends partial aggregates per hour and location, from which the affected hours are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = """
            arrival_hour TIMESTAMP_NTZ, location_id BIGINT, load_id STRING,
            messages BIGINT, value_bytes BIGINT, unusable BIGINT, backfilled BIGINT
        """
        metric_schema = """
            arrival_hour TIMESTAMP_NTZ,
            messages BIGINT, value_bytes BIGINT, locations BIGINT, unusable BIGINT, backfilled BIGINT
        """
        self.tallies = PeriodPartitionedTable(
            spark, f"{folder}/tallies", counts_schema, "arrival_hour", "day"
        )
        self.metrics = PeriodPartitionedTable(
            spark, f"{folder}/metrics", metric_schema, "arrival_hour", "month"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        sized_messages = messages.withColumn(
            "value_bytes", F.coalesce(F.length("msg_value"), F.lit(0))
        )
        return decode_messages(
            sized_messages,
            ["appended_at", "value_bytes", "location_id", "date_utc", "date_local"],
        )

    def write_batch(self, batch_df: DataFrame, load_id: str) -> None:
        counts = batch_df.groupBy(
            hour_start(hour_number("appended_at")).alias("arrival_hour"), "location_id"
        ).agg(
            F.count("*").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.count_if(F.isnull("location_id") | F.isnull("date_local")).alias(
                "unusable"
            ),
            F.count_if(
                F.col("appended_at") - F.col("date_utc") > interval(24, "hour")
            ).alias("backfilled"),
        )
        with cached(counts.withColumn("load_id", F.lit(load_id))) as new_counts:
            affected_hours = new_counts.select("arrival_hour").distinct()
            existing_counts = join_skewed(
                self.tallies.read_for_update(near=new_counts),
                affected_hours,
                ["arrival_hour"],
                "left_semi",
            )
            self.tallies.append(new_counts)
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("messages", "value_bytes", "unusable", "backfilled")
            ]
            # A replayed batch writes identical rows with the same load ID, so deduplicating prevents double counting.
            by_hour = (
                existing_counts.unionByName(new_counts)
                .distinct()
                .groupBy("arrival_hour")
            )
            metrics = by_hour.agg(
                F.count_distinct("location_id").alias("locations"), *sum_exprs
            )
            self.metrics.upsert(metrics, ["arrival_hour"], affected_hours)

    def result(self) -> DataFrame:
        return self.metrics.read()


class FeedOutages(StreamJob):
    """Detect feed outages per location, using the topic's append timestamps as the clock.

    The table has one row per session of continuous messages, including the gap that follows it. A batch can only change
    sessions whose gap had not ended before the batch began: normally one per location. Messages without a location are
    also sessionized, because they advance the clock. Sessions are partitioned by the date their gap ended, with open
    sessions under `date.max`, so a batch never reads finalized partitions.
    """

    SCHEMA = """
        location_id BIGINT, alive_from TIMESTAMP_NTZ, silent_from TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ,
        is_outage BOOLEAN, settled_on DATE
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_hours: int = 3):
        super().__init__(spark, folder)
        self.max_silence = interval(max_gap_hours, "hour")
        self.spells = PeriodPartitionedTable(
            spark, f"{folder}/spells", self.SCHEMA, "settled_on", "day"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages, ["location_id", "appended_at"])

    def write_batch(self, batch_df: DataFrame, load_id: str) -> None:
        # An outage always exceeds an hour, so even the busiest location can be pre-aggregated to one row per hour.
        hourly_activity = (
            batch_df.groupBy("location_id", hour_number("appended_at").alias("hour_no"))
            .agg(
                F.min("appended_at").alias("alive_from"),
                F.max("appended_at").alias("silent_from"),
            )
            .drop("hour_no")
        )
        with cached(hourly_activity):
            (batch_start,) = collect_as_literals(hourly_activity, F.min("alive_from"))
            needs_update = F.isnull("resumed_at") | (
                batch_start.isNotNull() & (F.col("resumed_at") >= batch_start)
            )
            reopened_sessions = self.spells.read_onward(
                hourly_activity.select(F.col("alive_from").alias("settled_on"))
            ).filter(needs_update)
            activity = reopened_sessions.select(hourly_activity.columns).unionByName(
                hourly_activity
            )
            (stream_time,) = collect_as_literals(activity, F.max("silent_from"))
            with cached(self._spells(activity, stream_time)) as sessions:
                affected_sessions = reopened_sessions.unionByName(sessions)
                self.spells.rewrite(
                    affected_sessions,
                    lambda df: df.filter(~needs_update).unionByName(sessions),
                )

    def result(self) -> DataFrame:
        return (
            self.spells.read()
            .filter("is_outage")
            .select("location_id", "silent_from", "resumed_at")
        )

    def _spells(self, activity: DataFrame, stream_time: Column) -> DataFrame:
        runs = with_run_id(
            activity, ["location_id"], "alive_from", self.max_silence, end="silent_from"
        )
        return (
            runs.groupBy("location_id", "run")
            .agg(
                F.min("alive_from").alias("alive_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .withColumn(
                "resumed_at",
                F.lead("alive_from").over(
                    Window.partitionBy("location_id").orderBy("run")
                ),
            )
            .withColumn(
                "is_outage",
                F.isnotnull("location_id")
                & (stream_time - F.col("silent_from") > self.max_silence),
            )
            .withColumn("settled_on", F.coalesce(day_of("resumed_at"), F.lit(date.max)))
            .drop("run")
        )
