"""Entry points that run a single pipeline step, for reruns or to inspect its output on a full table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import clock, text
from skyledger.operators import archive, marts, messages, staging, validation
from skyledger.plans import pipeline, publish, warehouse
from skyledger.plans.site import Site
from skyledger.schema import LANDING_SCHEMA, RECORD_COLUMNS
from skyledger.sources.csv_files import read_csv, write_csv
from skyledger.sources.database import landing_database
from skyledger.sources.scratch import cached, materialize, resolve_output_dir
from skyledger.sources.tables import (
    read_readings,
    read_repartitioned,
    read_table,
    stream_table,
)
from skyledger.streaming.landing import Ingest, TopicArchive


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and exclusive end of each successful response's time axis as UTC timestamps."""
    bounds = [
        clock.from_epoch_seconds(f"hourly.time_{bound}").alias(f"axis_{bound}")
        for bound in ("start", "end")
    ]
    return archive.filter_successful(
        read_table(spark, data_dir, "archive_responses")
    ).select("response_id", *bounds)


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every timestamp on the time axis of each well-formed response."""
    return unnest_hourly(spark, data_dir).select("response_id", "date_utc")


def unnest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the twelve arrays of each well-formed response into named columns, with one row per timestamp."""
    return archive.explode_hourly(
        read_repartitioned(spark, data_dir, "archive_responses")
    )


def cast_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather code and daylight flag of each archive hour, truncated from float to integer."""
    return unnest_hourly(spark, data_dir).select(
        "response_id", "date_utc", "weather_code", "is_day"
    )


def attach_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive hour with its response's ID, coordinates, elevation, city, time zone and UTC offset."""
    return _load_archive_records(spark, data_dir).select(
        "response_id", "date_utc", *archive.RESPONSE_ATTRIBUTES
    )


def normalize_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized 21-column records of an extract without writing them."""
    return _load_archive_records(spark, data_dir).drop("response_id")


def union_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all locations from the archive responses and the valid lines of earlier CSV extracts."""
    return archive.union_extracts(
        [normalize_hourly(spark, data_dir), csv_scan(spark, data_dir)]
    )


def city_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each gazetteer place, or an empty string if its address has none."""
    places = read_table(spark, data_dir, "gazetteer")
    return places.select(
        "place_id", text.get_address_field("address", "city").alias("city")
    )


def local_time(
    spark: SparkSession, data_dir: str, offset_seconds: int = clock.LOCAL_OFFSET_SECONDS
) -> DataFrame:
    """Derive the expected local timestamp of each landing row from its UTC timestamp."""
    expected = clock.to_local_time("date_utc", offset_seconds).alias("date_local")
    return read_readings(spark, data_dir).select("location_id", "date_utc", expected)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the UTC and local timestamps of each landing row as they appear in messages and CSV files."""
    return messages.format_times(
        read_readings(spark, data_dir).select("location_id", "date_utc", "date_local")
    )


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected message key of each landing row."""
    key = text.message_key(clock.format_local("date_local"), "location_id").alias(
        "msg_key"
    )
    return read_readings(spark, data_dir).select("location_id", "date_local", key)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each landing row to a message key and a JSON string."""
    encoded = messages.encode_messages(messages.to_wire(read_readings(spark, data_dir)))
    return encoded.select(
        [text.utf8_text(name).alias(name) for name in encoded.columns]
    )


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value to strings. Invalid UTF-8 becomes null."""
    decoded_cols = [
        text.utf8_text(name).alias(name) for name in ("msg_key", "msg_value")
    ]
    return read_table(spark, data_dir, "topic_messages").select(
        "msg_offset", *decoded_cols
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message value is a JSON object, and parse its 21 fields where possible."""
    topic = read_repartitioned(spark, data_dir, "topic_messages")
    decoded = messages.unpack_messages(
        topic, ["msg_offset", "payload", *RECORD_COLUMNS]
    )
    return decoded.select(
        "msg_offset", F.isnotnull("payload").alias("readable"), *RECORD_COLUMNS
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message to its key and 21 columns, dropping broker metadata and leaving timestamps as strings."""
    return messages.unpack_messages(
        read_repartitioned(spark, data_dir, "topic_messages")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's UTC and local timestamps. Strings that are not ISO datetimes become null."""
    topic = read_repartitioned(spark, data_dir, "topic_messages")
    return messages.decode_messages(topic, ["msg_offset", "date_utc", "date_local"])


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates (replays) from the landing rows, keeping revisions."""
    return staging.deduplicate_readings(read_readings(spark, data_dir))


def conform_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every landing row to the warehouse column types."""
    return staging.with_staging_types(read_readings(spark, data_dir))


def cities_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sets of location attributes, sorted by location ID, without writing them."""
    return marts.sort_by_location_id(
        marts.build_location_model(read_readings(spark, data_dir))
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the landing table as CSV with a header, overwriting the previous export, and read it back."""
    path = resolve_output_dir(spark, output_dir, "landing_csv")
    write_csv(read_readings(spark, data_dir), path)
    return read_csv(spark, path, LANDING_SCHEMA)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the CSV hand-off files into typed records."""
    validated = validation.validate_csv_lines(
        read_repartitioned(spark, data_dir, "csv_lines")
    )
    return messages.from_wire(validation.get_accepted_records(validated))


def topic_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a topic from the landing table, e.g. for a new consumer, with one message per distinct valid row."""
    site = Site.in_folder(spark, output_dir)
    with cached(
        messages.to_wire(staging.deduplicate_readings(read_readings(spark, data_dir)))
    ) as wire_records:
        publish.publish_records(wire_records, site.topic, site.path("rejected_records"))
    return messages.decode_messages(site.topic.read(spark))


def topic_stream_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Subscribe to the topic from the earliest offset and archive every message unchanged."""
    job = TopicArchive(spark, resolve_output_dir(spark, output_dir, "topic_archive"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def jdbc_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Run the consumer with a JDBC landing table, and read that table back."""
    job = Ingest(
        spark,
        resolve_output_dir(spark, output_dir, "database_consumer"),
        landing_database(spark, url, output_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "topic_messages"))


def jdbc_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Return the landing table at `url` as staging rows (read-only), or else populate and read an embedded database."""
    landing_df = (
        landing_database(spark, url).read(spark)
        if url
        else jdbc_append(spark, data_dir, output_dir)
    )
    return staging.to_staging(materialize(landing_df))


def warehouse_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Read a namespace's staging table. The readings are staged first only if no such table is specified."""
    return warehouse.read_staging(
        spark, pipeline.ensure_staged_warehouse(spark, data_dir, output_dir, namespace)
    )


def materialize_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild both model tables directly from the landing rows, and return their row and location counts."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    models = warehouse.rebuild_from_landed(
        read_readings(spark, data_dir), target_warehouse
    )
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count_distinct("location_id").alias("locations"),
    ]
    reports = [
        table.agg(F.lit(name).alias("table_name"), *count_exprs)
        for name, table in models.items()
    ]
    return reduce(DataFrame.union, reports)


def materialize_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the models from the landing rows and the messages still on the topic, then expose the fact view."""
    target_warehouse = Site.in_folder(spark, output_dir, namespace).warehouse
    topic_records = materialize(
        messages.decode_messages(read_repartitioned(spark, data_dir, "topic_messages"))
    )
    warehouse.rebuild_from_landed(
        read_readings(spark, data_dir).unionByName(topic_records), target_warehouse
    )
    return warehouse.expose_fact(spark, target_warehouse)


def _load_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_repartitioned(spark, data_dir, "archive_responses")
    return archive.build_hourly_records(
        responses, read_table(spark, data_dir, "gazetteer")
    )
