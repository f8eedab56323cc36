"""Run the pipeline stages sequentially.

Every function here is safe to rerun after an interruption. Fetched responses, the log of published responses and the
stream checkpoint are persisted, messages published twice are deduplicated, and all downstream tables are fully
overwritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import archive
from skyledger.operators.messages import to_wire
from skyledger.plans.extract import ResponseCache
from skyledger.plans.publish import publish_records
from skyledger.plans.site import Site
from skyledger.plans.warehouse import STAGING_TABLE, load_staging, run_models
from skyledger.sources.archive_service import ArchiveService
from skyledger.sources.csv_files import write_csv
from skyledger.sources.parallel import run_concurrently
from skyledger.sources.scratch import cached
from skyledger.sources.tables import append_missing, read_if_present, read_readings
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import Ingest

_PUBLISHED_SCHEMA = "response_id BIGINT, first_day DATE, last_day DATE"


def run_extract(
    requests: DataFrame,
    service: ArchiveService,
    gazetteer: DataFrame,
    first_day: date,
    last_day: date,
    site: Site,
) -> None:
    """Fetch the requested responses, and publish the hourly records of new ones within a local date range."""
    cache = ResponseCache(requests.sparkSession, site.path("responses"))
    cache.fetch(requests, service)
    publish_responses(
        cache.responses_to(requests), gazetteer, first_day, last_day, site
    )


def publish_responses(
    responses: DataFrame,
    gazetteer: DataFrame,
    first_day: date,
    last_day: date,
    site: Site,
    replay: bool = False,
) -> None:
    """Publish the responses not yet published for this date range, or all of them if `replay` is set.

    A response is marked as published only after its records are sent, so an interruption after fetching loses no data.
    """
    spark = responses.sparkSession
    date_range = (first_day, last_day)
    if not replay:
        publish_log = read_if_present(
            spark, site.path("published_responses"), _PUBLISHED_SCHEMA
        )
        already_published = publish_log.filter(
            (F.col("first_day") <= first_day) & (F.col("last_day") >= last_day)
        )
        responses = responses.join(already_published, "response_id", "left_anti")
    # One step populates each cache before the others read it. Steps started concurrently would each compute it.
    with cached(archive.filter_responses_for_days(responses, date_range)) as pending:
        records = archive.build_hourly_records(pending, gazetteer, days=date_range)
        with cached(to_wire(records)) as wire_records:
            run_concurrently(
                spark,
                lambda: write_csv(wire_records, site.path("hourly_csv")),
                lambda: append_missing(
                    archive.find_malformed(pending),
                    site.path("malformed_responses"),
                    "response_id",
                ),
            )
            publish_records(wire_records, site.topic, site.path("rejected_records"))
    log_entries = responses.select(
        "response_id",
        F.lit(first_day).alias("first_day"),
        F.lit(last_day).alias("last_day"),
    )
    log_entries.write.mode("append").parquet(site.path("published_responses"))


def ensure_staged_warehouse(
    spark: SparkSession, data_dir: str, root: str | None, namespace: str | None
) -> Warehouse:
    """Return a warehouse, loading its staging table unless `namespace` is given and already has one."""
    warehouse = Site.in_folder(spark, root, namespace).warehouse
    if not (namespace and warehouse.has_table(spark, STAGING_TABLE)):
        load_staging(read_readings(spark, data_dir), warehouse)
    return warehouse


def run_refresh(messages: DataFrame, site: Site) -> DataFrame:
    """Ingest new messages from the stream, reload the warehouse, and return the fact view."""
    spark = messages.sparkSession
    readings = Ingest(spark, site.path("consumer"), site.landing).catch_up(messages)
    load_staging(readings, site.warehouse)
    return run_models(spark, site.warehouse)


def run_all(
    requests: DataFrame,
    service: ArchiveService,
    gazetteer: DataFrame,
    first_day: date,
    last_day: date,
    site: Site,
) -> DataFrame:
    """Run the full pipeline, from archive requests through topic, landing table and staging to the fact view."""
    run_extract(requests, service, gazetteer, first_day, last_day, site)
    return run_refresh(site.topic.stream(requests.sparkSession), site)
