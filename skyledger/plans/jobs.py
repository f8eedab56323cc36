"""Entry points of the pipeline.

Each job reads its tables from `data_dir`, writes its output under `output_dir`, and returns the result read back from
storage. Without `output_dir`, it starts with no prior state in a scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import archive, marts
from skyledger.operators.geocoding import with_nearest_place
from skyledger.operators.locations import build_location_history
from skyledger.operators.messages import decode_messages, unpack_messages
from skyledger.operators.requests import (
    DAILY_REQUEST_QUOTA,
    plan_backfill,
    get_requested_readings,
)
from skyledger.operators.revisions import build_resolved_daily_fact
from skyledger.operators.series import (
    filter_by_local_days,
    filter_with_location_and_time,
)
from skyledger.operators.staging import count_copies, deduplicate_readings
from skyledger.plans import extract, pipeline, publish, warehouse
from skyledger.plans.compaction import compact_landing
from skyledger.plans.current_hours import CurrentHoursTable
from skyledger.plans.daily_table import DailyTable
from skyledger.plans.redrive import redrive
from skyledger.plans.site import Site
from skyledger.schema import LANDING_COLUMNS
from skyledger.sources.archive_batches import RecordedBatchService
from skyledger.sources.archive_service import RecordedArchiveService
from skyledger.sources.database import landing_database
from skyledger.sources.scratch import materialize, resolve_output_dir
from skyledger.sources.tables import (
    read_readings,
    read_repartitioned,
    read_table,
    stream_table,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import DeadLetterRouter

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 3, 31)
DASHBOARD_MONTH = date(2024, 2, 1)


def archive_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch one archive response per request, with bounded retries and a cache that never expires."""
    requests, service, _ = _load_archive_inputs(spark, data_dir)
    return extract.ResponseCache(
        spark, resolve_output_dir(spark, output_dir, "responses")
    ).fetch(requests, service)


def archive_batch_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    locations_per_call: int = 10,
) -> DataFrame:
    """Batch several locations per archive call to save quota, and match each response to its request."""
    requests = read_table(spark, data_dir, "archive_requests")
    service = RecordedBatchService(
        requests, read_repartitioned(spark, data_dir, "archive_responses")
    )
    cache = extract.ResponseCache(
        spark, resolve_output_dir(spark, output_dir, "responses")
    )
    return cache.fetch_together(requests, service, locations_per_call)


def reverse_geocode(
    spark: SparkSession, data_dir: str, max_km: float = 25.0
) -> DataFrame:
    """Find the nearest address and its city for every position in a successful archive response."""
    successful_responses = archive.filter_successful(
        read_table(spark, data_dir, "archive_responses")
    )
    positions = successful_responses.select(
        "location_id", "latitude", "longitude"
    ).distinct()
    return with_nearest_place(
        positions, read_table(spark, data_dir, "gazetteer"), "city", max_km
    )


def archive_to_hourly_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten archive responses into hourly records with city and local time, and overwrite the CSV export."""
    site = Site.in_folder(spark, output_dir)
    responses = read_repartitioned(spark, data_dir, "archive_responses")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    records = extract.to_records(responses, gazetteer, site.path("malformed_responses"))
    extract.write_hourly_csv(records, site.path("hourly_csv"))
    return extract.read_hourly_csv(spark, site.path("hourly_csv"))


def preview_head(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first hourly rows of an extract."""
    return archive.get_first_hours(
        read_table(spark, data_dir, "archive_responses"), rows
    )


def sample_fixed_n(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Export a reproducible random sample of an extract's hourly records as a CSV test file."""
    responses = read_repartitioned(spark, data_dir, "archive_responses")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    sample = archive.sample_records(responses, gazetteer, size, seed)
    extract.write_hourly_csv(
        sample, resolve_output_dir(spark, output_dir, "sample_csv")
    )
    return sample


def extract_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Fetch archive responses, build and validate their hourly records, and publish them as keyed messages."""
    site = Site.in_folder(spark, output_dir)
    pipeline.run_extract(
        *_load_archive_inputs(spark, data_dir), first_day, last_day, site
    )
    return unpack_messages(site.topic.read(spark))


def csv_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and publish each line of the exported CSV files. Rejected lines are stored with their errors."""
    site = Site.in_folder(spark, output_dir)
    publish.publish_csv_lines(
        read_repartitioned(spark, data_dir, "csv_lines"),
        site.topic,
        site.path("rejected_lines"),
    )
    return unpack_messages(site.topic.read(spark))


def validate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every posted record and list the fields that fail the type check."""
    posts = read_repartitioned(spark, data_dir, "posted_records")
    results = publish.write_validation_results(
        posts, resolve_output_dir(spark, output_dir, "validated_posts")
    )
    return results.select("post_id", "accepted", "errors")


def publish_posted_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate posted JSON records, coerce their types, and append them to the topic as keyed messages."""
    site = Site.in_folder(spark, output_dir)
    publish.publish_posts(
        read_repartitioned(spark, data_dir, "posted_records"),
        site.topic,
        site.path("rejected_posts"),
    )
    return unpack_messages(site.topic.read(spark))


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the dead letters that can be repaired without imputing a measure, so their readings are ingested."""
    site = Site.in_folder(spark, output_dir)
    router = DeadLetterRouter(spark, site.path("routed"))
    router.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return redrive(router.dead_letters.read(spark), site.topic, site.path("redriven"))


def landing_database_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append the readings to a database table in two batches, read it back, and count the occurrences of each row."""
    table = landing_database(spark, url)
    table.append_in_loads(read_repartitioned(spark, data_dir, "weather_data"), loads=2)
    return count_copies(materialize(table.read(spark)))


def warehouse_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Export the landing table's distinct rows as CSV and overwrite the staging table with the typed rows."""
    site = Site.in_folder(spark, output_dir, namespace)
    return warehouse.load_staging(
        read_readings(spark, data_dir), site.warehouse, site.path("staging_csv")
    )


def stg_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the location model from the distinct sets of location attributes, and return it sorted by location id."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    locations = marts.build_location_model(read_readings(spark, data_dir))
    return marts.sort_by_location_id(
        target_warehouse.replace_table(warehouse.LOCATION_TABLE, locations)
    )


def stg_temperatures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the daily model: min and max temperature and total precipitation per local day and location."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    daily = marts.build_daily_model(
        deduplicate_readings(read_readings(spark, data_dir))
    )
    return warehouse.replace_daily_table(daily, target_warehouse)


def fact_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild both models from a namespace's staging table, or else from the readings, and return the fact view."""
    return warehouse.run_models(
        spark, pipeline.ensure_staged_warehouse(spark, data_dir, output_dir, namespace)
    )


def topic_to_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the consumer, warehouse load and models in order, from raw messages to the fact view."""
    site = Site.in_folder(spark, output_dir, namespace)
    return pipeline.run_refresh(stream_table(spark, data_dir, "topic_messages"), site)


def archive_to_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Run the full pipeline, from archive requests through topic, landing table and staging to the fact view."""
    site = Site.in_folder(spark, output_dir, namespace)
    return pipeline.run_all(
        *_load_archive_inputs(spark, data_dir), first_day, last_day, site
    )


def dashboard_temperature_trend(
    spark: SparkSession,
    data_dir: str,
    month: date = DASHBOARD_MONTH,
    city: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Return a month of daily max and min temperatures per city for the line chart, from `namespace` if given."""
    if namespace:
        models = warehouse.read_models(spark, Warehouse(namespace), [month])
    else:
        # Duplicates do not affect min or max, so deduplication is unnecessary.
        readings = read_readings(spark, data_dir)
        models = marts.build_daily_model(readings), marts.build_location_model(readings)
    return marts.build_monthly_dashboard(*models, month, city).select(
        "Date", "city", "MaxTemperature", "MinTemperature"
    )


def dashboard_daily_precipitation(
    spark: SparkSession,
    data_dir: str,
    month: date = DASHBOARD_MONTH,
    city: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Return a month of daily precipitation totals per city for the bar chart, from `namespace` if given."""
    if namespace:
        models = warehouse.read_models(spark, Warehouse(namespace), [month])
    else:
        readings = read_readings(spark, data_dir)
        month_readings = filter_by_local_days(readings, *marts.month_bounds(month))
        models = marts.build_daily_model(
            deduplicate_readings(month_readings)
        ), marts.build_location_model(readings)
    return marts.build_monthly_dashboard(*models, month, city).select(
        "Date", "city", "AccumPrecipitation"
    )


def fact_weather_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily fact with one row per location and day, without double-counted revisions or duplicate city rows."""
    return build_resolved_daily_fact(read_readings(spark, data_dir))


def location_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Store a location dimension with validity periods, built from the attributes repeated on every reading."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    return target_warehouse.replace_table(
        "location_history", build_location_history(read_readings(spark, data_dir))
    )


def daily_model_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Store every version of the daily aggregates, to show how late or revised messages changed them."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    readings = decode_messages(
        read_repartitioned(spark, data_dir, "topic_messages"),
        ["appended_at", *LANDING_COLUMNS],
    )
    return target_warehouse.replace_table(
        "daily_model_history",
        marts.build_daily_history(materialize(filter_with_location_and_time(readings))),
    )


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic's new messages into the stored daily table, and report which days changed."""
    table = DailyTable(
        spark,
        resolve_output_dir(spark, output_dir, "daily_refresh"),
        read_readings(spark, data_dir),
    )
    table.build_once()
    return table.merge_new_messages(
        read_repartitioned(spark, data_dir, "topic_messages")
    )


def archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert overlapping archive responses into one hourly table, keeping the latest non-null value of each measure."""
    table = CurrentHoursTable(
        spark, resolve_output_dir(spark, output_dir, "current_hours")
    )
    table.merge_in_loads(
        read_repartitioned(spark, data_dir, "archive_responses"), loads
    )
    return table.read()


def archive_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ingested readings to the requested locations, local date ranges and variables."""
    return get_requested_readings(
        read_readings(spark, data_dir), read_table(spark, data_dir, "archive_requests")
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Plan the archive requests needed to backfill requested days that are missing or incomplete."""
    return plan_backfill(
        read_table(spark, data_dir, "archive_requests"),
        read_readings(spark, data_dir),
        daily_quota,
    )


def landing_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the landing table deduplicated and partitioned by month, and report duplication per location."""
    return compact_landing(
        read_readings(spark, data_dir),
        resolve_output_dir(spark, output_dir, "compacted_landing"),
    )


def _load_archive_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedArchiveService, DataFrame]:
    service = RecordedArchiveService(
        read_repartitioned(spark, data_dir, "archive_responses")
    )
    return (
        read_table(spark, data_dir, "archive_requests"),
        service,
        read_table(spark, data_dir, "gazetteer"),
    )
