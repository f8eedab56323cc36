"""Entry points for the data quality jobs. Jobs that write output use `output_dir`, or a scratch directory if unset."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.requests import DAILY_REQUEST_QUOTA
from skyledger.quality import assertions, continuity, landed, responses, topic
from skyledger.sources.scratch import resolve_output_dir
from skyledger.sources.tables import read_readings, read_repartitioned, read_table


def response_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive response's arrays match its time axis before they are exploded."""
    return responses.audit_shapes(
        read_repartitioned(spark, data_dir, "archive_responses")
    )


def archive_call_report(
    spark: SparkSession, data_dir: str, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Report archive API call counts, outcomes and quota usage per day."""
    return responses.report_calls(
        read_table(spark, data_dir, "archive_responses"), daily_quota
    )


def archive_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location-days whose landing rows are missing or stale compared with the archive's latest values."""
    responses_df = read_repartitioned(spark, data_dir, "archive_responses")
    return responses.find_unlanded_days(responses_df, read_readings(spark, data_dir))


def topic_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message on the topic reached the landing table, and how many times."""
    return topic.reconcile(
        read_repartitioned(spark, data_dir, "topic_messages"),
        read_readings(spark, data_dir),
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far readings lag the maximum event time seen so far, to show what a watermark would drop."""
    return topic.measure_lateness(read_repartitioned(spark, data_dir, "topic_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types observed on the topic with the declared record schema."""
    return topic.find_schema_drift(
        read_repartitioned(spark, data_dir, "topic_messages")
    )


def key_and_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing rows whose message key or local timestamp is inconsistent with the rest of the row."""
    return landed.audit_keys_and_timestamps(read_readings(spark, data_dir))


def revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that have multiple versions after deduplication, and how those versions differ."""
    return landed.find_revision_conflicts(read_readings(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure by month: missing values, distinct values, range, mean and standard deviation."""
    return landed.profile_measures(read_readings(spark, data_dir))


def range_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine readings that pass type validation but are physically impossible."""
    path = resolve_output_dir(spark, output_dir, "checked_readings")
    return landed.quarantine(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_codes"),
        path,
    )


def model_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run uniqueness, completeness and referential integrity tests on the staging table and the three models."""
    tests = assertions.build_warehouse_tests(read_readings(spark, data_dir))
    return assertions.run_tests(
        tests, resolve_output_dir(spark, output_dir, "test_failures")
    )


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of missing hours in each location's time series."""
    return continuity.find_gaps(read_readings(spark, data_dir))


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Build a regular hourly temperature series per location, interpolating short gaps."""
    return continuity.fill_gaps(read_readings(spark, data_dir), max_gap_hours)


def flatline_runs(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Find runs in which temperature or wind speed is constant for at least `min_hours`."""
    return continuity.find_flatlines(
        read_readings(spark, data_dir), min_hours=min_hours
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, max_deviation: float = 8.0
) -> DataFrame:
    """Find temperatures that deviate from the rolling median by more than `max_deviation`."""
    return continuity.find_spikes(read_readings(spark, data_dir), max_deviation)
