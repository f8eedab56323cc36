"""Run the pipeline against live systems: `python -m skyledger.deploy STAGE SETTINGS.toml`.

`consume` runs until stopped. The other stages are meant to be run by a scheduler, usually daily.
"""

import argparse
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger.operators.requests import build_requests
from skyledger.plans.extract import ResponseCache
from skyledger.plans.pipeline import publish_responses
from skyledger.plans.publish import publish_csv_lines
from skyledger.plans.site import Site
from skyledger.plans.warehouse import (
    control_totals,
    load_and_account,
    run_models,
    serve_dashboard,
)
from skyledger.schema import GAZETTEER_SCHEMA
from skyledger.session import build_session
from skyledger.sources.archive_batches import CallableBatchService
from skyledger.sources.archive_http import ArchiveHttpClient
from skyledger.sources.archive_service import CallableArchiveService
from skyledger.sources.csv_files import read_lines
from skyledger.sources.database import landing_database
from skyledger.sources.tables import overwrite_table
from skyledger.sources.topic import KafkaTopic
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.landing import Ingest

Settings = Mapping[str, Any]


def build_site(spark: SparkSession, settings: Settings) -> Site:
    """Build a file-backed `Site` under `root`, applying any Kafka, database or warehouse overrides in the settings."""
    site = Site.in_folder(spark, settings["root"])
    if "kafka" in settings:
        site = replace(site, topic=KafkaTopic(**settings["kafka"]))
    if "database" in settings:
        database = landing_database(spark, settings["database"]["url"])
        site = replace(site, landing=replace(database, **settings["database"]))
    if "warehouse" in settings:
        site = replace(site, warehouse=Warehouse(**settings["warehouse"]))
    return site


def extract(spark: SparkSession, settings: Settings) -> None:
    """Fetch the configured locations and date range from the archive, and publish their hourly records."""
    archive = settings["archive"]
    first_day = archive["first_day"]
    last_day = archive["last_day"]
    schema = "location_id BIGINT, latitude DOUBLE, longitude DOUBLE"
    locations = spark.read.csv(
        archive["locations"], schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    requests = build_requests(
        locations.withColumns(
            {"start_date": F.lit(first_day), "end_date": F.lit(last_day)}
        )
    )
    gazetteer = spark.read.schema(GAZETTEER_SCHEMA).parquet(archive["gazetteer"])
    site = build_site(spark, settings)
    client = ArchiveHttpClient(archive["url"])
    connections = archive.get("connections", 8)
    cache = ResponseCache(spark, site.path("responses"))
    if (batch_size := archive.get("locations_per_call", 1)) > 1:
        cache.fetch_together(
            requests,
            CallableBatchService(client.together, connections=connections),
            batch_size,
        )
    else:
        cache.fetch(requests, CallableArchiveService(client, connections=connections))
    publish_responses(
        cache.responses_to(requests),
        gazetteer,
        first_day,
        last_day,
        site,
        archive.get("replay", False),
    )


def publish_csv(spark: SparkSession, settings: Settings) -> None:
    """Validate and publish the hourly CSV files in `csv_inbox`."""
    site = build_site(spark, settings)
    publish_csv_lines(
        read_lines(spark, settings["csv_inbox"]),
        site.topic,
        site.path("rejected_lines"),
    )


def consume(spark: SparkSession, settings: Settings) -> None:
    """Append the topic's messages to the landing table. If `consume_every` is unset, drain the backlog and stop."""
    site = build_site(spark, settings)
    consumer = Ingest(spark, site.path("consumer"), site.landing)
    consumer.start(
        site.topic.stream(spark), every=settings.get("consume_every")
    ).awaitTermination()


def load(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the staging table from the landing table, and write both tables' row counts to `load_report`."""
    site = build_site(spark, settings)
    overwrite_table(
        load_and_account(spark, site.landing, site.warehouse), site.path("load_report")
    )


def models(spark: SparkSession, settings: Settings) -> None:
    """Rebuild the models from a staging table without modifying it, and write control totals to `model_report`."""
    site = build_site(spark, settings)
    source = (
        Warehouse(**settings["staging_source"])
        if "staging_source" in settings
        else None
    )
    run_models(spark, site.warehouse, source)
    overwrite_table(
        control_totals(spark, site.warehouse, source), site.path("model_report")
    )


def refresh(spark: SparkSession, settings: Settings) -> None:
    """Load the staging table, then rebuild the models."""
    load(spark, settings)
    models(spark, settings)


def dashboard(spark: SparkSession, settings: Settings) -> None:
    """Write the series for both charts to `dashboard`, reading only the materialized models."""
    site = build_site(spark, settings)
    overwrite_table(
        serve_dashboard(spark, site.warehouse, **settings.get("dashboard", {})),
        site.path("dashboard"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyledger-deploy", description=__doc__)
    subparsers = parser.add_subparsers(title="stages", metavar="STAGE", required=True)
    for stage in (extract, publish_csv, consume, load, models, refresh, dashboard):
        subparser = subparsers.add_parser(
            stage.__name__, help=stage.__doc__, description=stage.__doc__
        )
        subparser.add_argument(
            "settings", type=Path, help="a TOML file like examples/site.toml"
        )
        subparser.set_defaults(stage=stage)
    options = parser.parse_args(argv)
    settings = tomllib.loads(options.settings.read_text(encoding="utf-8"))
    options.stage(
        SparkSession.getActiveSession()
        or build_session(f"skyledger {options.stage.__name__}"),
        settings,
    )


if __name__ == "__main__":
    main()
