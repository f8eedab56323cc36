"""Verify that records posted to the publisher reached the topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import explode_days, epoch, interval, seconds_between
from skyledger.operators.messages import unpack_messages
from skyledger.operators.shuffles import join_skewed
from skyledger.operators.validation import get_accepted_records, validate_posts
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import cached
from skyledger.streaming.base import StreamJob

# Slots are split into buckets because a retry storm could turn one slot into a hot key.
BUCKETS_PER_SECOND = 100

_SLOT_KEY = ("location_id", "date_text", "slot")


class DeliveryCheck(StreamJob):
    """Match each accepted post to the messages that delivered its reading within a deadline.

    A stream-stream join would produce the cross product of duplicate posts and messages, and withhold undelivered
    posts until the watermark passes. Instead, both streams are stored as events in deadline-sized time slots. A post's
    matches lie in the rest of its slot and the start of the next, so two running aggregates count them without pairing.
    """

    EVENT_SCHEMA = "location_id BIGINT, date_text STRING, at TIMESTAMP_NTZ, post_id BIGINT, msg_offset BIGINT"
    SCHEMA = "post_id BIGINT, received_at TIMESTAMP_NTZ, matches BIGINT, msg_offset BIGINT, delay_seconds DOUBLE"

    def __init__(self, spark: SparkSession, folder: str, deadline_minutes: int = 10):
        super().__init__(spark, folder)
        self.deadline_seconds = deadline_minutes * 60
        self.events = PeriodPartitionedTable(
            spark, f"{folder}/events", self.EVENT_SCHEMA, "at", "day"
        )
        self.deliveries = PeriodPartitionedTable(
            spark, f"{folder}/deliveries", self.SCHEMA, "received_at", "day"
        )

    def transform(self, posts: DataFrame, messages: DataFrame) -> DataFrame:
        accepted = get_accepted_records(validate_posts(posts), "post_id", "received_at")
        post_events = accepted.selectExpr(
            "location_id", "date AS date_text", "received_at AS at", "post_id"
        )
        message_events = unpack_messages(
            messages, ["location_id", "date_local", "appended_at", "msg_offset"]
        ).dropna()
        message_events = message_events.withColumnsRenamed(
            {"date_local": "date_text", "appended_at": "at"}
        )
        return post_events.unionByName(message_events, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        event_time = F.col("at")
        margin = interval(2 * self.deadline_seconds, "second")
        with cached(batch) as incoming:
            days_to_read = incoming.select(
                explode_days(event_time - margin, event_time + margin).alias("at")
            )
            existing_events = self._slotted(
                self.events.read_for_update(near=days_to_read)
            )
            self.events.append(incoming)
            new_events = self._slotted(incoming)
            affected_keys = new_events.select(*_SLOT_KEY).distinct()
            events = join_skewed(
                existing_events, affected_keys, _SLOT_KEY, "left_semi"
            ).unionByName(new_events)
            with cached(_match_posts_to_messages(events)) as deliveries:
                self.deliveries.upsert(
                    deliveries,
                    ["post_id"],
                    touched=deliveries.select("post_id", "received_at"),
                )

    def result(self) -> DataFrame:
        return self.deliveries.read().drop("received_at")

    def undelivered(self) -> DataFrame:
        """Return posts with no matching message yet. Recent posts may still be within their deadline."""
        return (
            self.deliveries.read()
            .filter(F.col("matches") == 0)
            .select("post_id", "received_at")
        )

    def _slotted(self, events: DataFrame) -> DataFrame:
        """Add each event's `slot` and `phase` (seconds into the slot), and replicate messages to the previous slot."""
        epoch_seconds = seconds_between(epoch(), "at")
        lags = F.when(F.isnull("post_id"), F.lit([0, 1])).otherwise(F.lit([0]))
        with_phase = events.withColumns(
            {
                "phase": F.pmod(epoch_seconds, F.lit(self.deadline_seconds)),
                "lag": F.explode(lags),
            }
        )
        return with_phase.withColumn(
            "slot",
            (epoch_seconds - F.col("phase")).cast("long")
            - F.col("lag") * self.deadline_seconds,
        )


def _match_posts_to_messages(events: DataFrame) -> DataFrame:
    """Match each post to messages at or after its phase in its `own` slot, and at or before it in the `next` slot."""
    message = F.when(F.isnull("post_id"), F.struct("msg_offset", "at"))
    message_cols = {
        "own": F.when(F.col("lag") == 0, message),
        "next": F.when(F.col("lag") == 1, message),
    }
    count_cols = {
        f"{name}_count": F.isnotnull(name).cast("int") for name in message_cols
    }
    tagged_events = events.distinct().withColumns(message_cols).withColumns(count_cols)
    return (
        _aggregate_by_bucket(tagged_events)
        .filter(F.isnotnull("post_id"))
        .select(
            "post_id",
            F.col("at").alias("received_at"),
            "matches",
            "first.msg_offset",
            seconds_between("at", "first.at").cast("double").alias("delay_seconds"),
        )
    )


def _gathered(
    own_slot_window: WindowSpec, next_slot_window: WindowSpec
) -> dict[str, Column]:
    own_count = F.sum("own_count").over(own_slot_window)
    next_count = F.sum("next_count").over(next_slot_window)
    return {
        "matches": F.zeroifnull(own_count) + F.zeroifnull(next_count),
        "first": F.least(
            F.min("own").over(own_slot_window), F.min("next").over(next_slot_window)
        ),
    }


def _aggregate_by_bucket(tagged_events: DataFrame) -> DataFrame:
    """Compute running aggregates within each bucket, then add the contributions of the slot's other buckets."""
    bucket_key = [*_SLOT_KEY, "part"]
    bucketed = tagged_events.withColumn(
        "part", F.floor(F.col("phase") * BUCKETS_PER_SECOND)
    )
    bucket_window = Window.partitionBy(bucket_key)
    slot_window = Window.partitionBy(*_SLOT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = bucketed.groupBy(bucket_key).agg(
        *[F.sum(name).alias(name) for name in ("own_count", "next_count")],
        *[F.min(name).alias(name) for name in ("own", "next")],
    )
    cross_bucket_cols = _gathered(
        slot_window.orderBy(F.desc("part")), slot_window.orderBy("part")
    )
    cross_bucket = totals.select(
        *bucket_key,
        *[value.alias(f"outside_{name}") for name, value in cross_bucket_cols.items()],
    )
    within_bucket = bucketed.withColumns(
        _gathered(
            bucket_window.orderBy(F.desc("phase")), bucket_window.orderBy("phase")
        )
    )
    return within_bucket.join(cross_bucket, bucket_key).withColumns(
        {
            "matches": F.col("matches") + F.col("outside_matches"),
            "first": F.least("first", "outside_first"),
        }
    )
