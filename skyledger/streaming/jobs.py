"""Entry points for the streaming jobs.

Each job processes the messages that have arrived since its checkpoint under `output_dir` and returns the stored
result. Without `output_dir` it starts from the earliest message in a scratch folder. To keep a job running, call
`start(..., every="1 minute")` on its class instead.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.staging import count_copies
from skyledger.plans.site import Site
from skyledger.sources.scratch import resolve_output_dir, create_scratch_dir
from skyledger.sources.tables import read_readings, read_table, stream_table
from skyledger.streaming.alerts import BaselineDepartureAlerts, RainAlerts, WindEpisodes
from skyledger.streaming.delivery import DeliveryCheck
from skyledger.streaming.landing import (
    ConsoleWatch,
    DeadLetterRouter,
    Ingest,
    ReadingUpsert,
)
from skyledger.streaming.live_tables import CurrentConditions, DailyRollup
from skyledger.streaming.monitoring import FeedOutages, IngestMetrics


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the topic's messages and append them to the landing table, tolerating malformed messages and restarts."""
    site = Site.in_folder(spark, output_dir)
    return Ingest(spark, site.path("consumer"), site.landing).catch_up(
        _read_message_stream(spark, data_dir)
    )


def stream_replay_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Recover from a lost checkpoint: replay the whole topic, then store the deduplicated landing table."""
    site = Site.in_folder(spark, output_dir, namespace)
    Ingest(spark, site.path("consumer"), site.landing).catch_up(
        _read_message_stream(spark, data_dir)
    )
    landed = Ingest(spark, create_scratch_dir(spark), site.landing).catch_up(
        _read_message_stream(spark, data_dir)
    )
    return site.warehouse.replace_table("weather_data_distinct", count_copies(landed))


def console_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 20
) -> DataFrame:
    """Print each decoded micro-batch to the console, leaving both timestamps as raw strings."""
    return ConsoleWatch(
        spark, resolve_output_dir(spark, output_dir, "console"), rows
    ).catch_up(_read_message_stream(spark, data_dir))


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route invalid messages to a dead-letter table with a reason, and valid ones to the landing table."""
    job = DeadLetterRouter(spark, resolve_output_dir(spark, output_dir, "routed"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream into a table with one row per location and time, so that revisions replace readings."""
    job = ReadingUpsert(spark, resolve_output_dir(spark, output_dir, "latest_readings"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily table from the stream, handling replays and late backfills."""
    job = DailyRollup(spark, resolve_output_dir(spark, output_dir, "daily_rollup"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_current_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading per location for a live dashboard."""
    folder = resolve_output_dir(spark, output_dir, "current_conditions")
    job = CurrentConditions(spark, folder, read_table(spark, data_dir, "weather_codes"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_rain_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise precipitation alerts over six-hour sliding windows, and correct them when readings are revised."""
    job = RainAlerts(spark, resolve_output_dir(spark, output_dir, "rain_alerts"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_wind_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track episodes of strong wind per location, handling out-of-order readings."""
    job = WindEpisodes(spark, resolve_output_dir(spark, output_dir, "wind_episodes"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_baseline_departures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag incoming temperature outliers against the location's historical baseline for that hour of the day."""
    job = BaselineDepartureAlerts(
        spark,
        resolve_output_dir(spark, output_dir, "departures"),
        read_readings(spark, data_dir),
    )
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_delivery_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stream of accepted posts with the topic to measure publish latency and find lost records."""
    job = DeliveryCheck(spark, resolve_output_dir(spark, output_dir, "delivery_check"))
    return job.catch_up(
        stream_table(spark, data_dir, "posted_records"),
        _read_message_stream(spark, data_dir),
    )


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect per-location feed outages longer than three hours, including ongoing ones."""
    job = FeedOutages(spark, resolve_output_dir(spark, output_dir, "feed_outages"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly topic metrics: volume, active locations, invalid messages and backfills."""
    job = IngestMetrics(spark, resolve_output_dir(spark, output_dir, "ingest_metrics"))
    return job.catch_up(_read_message_stream(spark, data_dir))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")
