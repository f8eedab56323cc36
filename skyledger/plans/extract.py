"""Fetch archive responses and export them as hourly CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.geo import is_valid_position
from skyledger.operators import archive
from skyledger.operators.messages import from_wire, to_wire
from skyledger.operators.running import with_preceding_sum
from skyledger.operators.shuffles import join_skewed
from skyledger.schema import (
    REQUEST_PARAMETERS,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    WIRE_SCHEMA,
)
from skyledger.sources.archive_batches import BatchService
from skyledger.sources.archive_service import HTTP_OK, ArchiveService
from skyledger.sources.csv_files import read_csv, write_csv
from skyledger.sources.parallel import run_concurrently
from skyledger.sources.scratch import cached, materialize
from skyledger.sources.tables import (
    read_if_present,
    repartition_if_needed,
    overwrite_table,
)


class ResponseCache:
    """A cache of fetched responses, keyed by request `parameters`. Entries never expire."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        request_schema = StructType.fromDDL(REQUEST_SCHEMA)
        key_schema = StructType([request_schema[name] for name in REQUEST_PARAMETERS])
        self._schema = StructType.fromDDL(RESPONSE_SCHEMA).add("parameters", key_schema)

    def read(self) -> DataFrame:
        return read_if_present(self._spark, self._path, self._schema)

    def responses_to(self, requests: DataFrame) -> DataFrame:
        """Return the cached response for each distinct request, regardless of which run fetched it."""
        return repartition_if_needed(self.read()).join(
            _with_cache_key(requests).select("parameters").distinct(),
            "parameters",
            "left_semi",
        )

    def fetch(self, requests: DataFrame, service: ArchiveService) -> DataFrame:
        """Call the service for cache misses, cache the responses, and return the outcome of every request.

        Among duplicate requests, the first to succeed is 'fetched', earlier ones are 'failed' and later ones 'cached'.
        Failures are not cached, so the next run retries them.
        """
        cached_ids = (
            self.read()
            .groupBy("parameters")
            .agg(F.min("response_id").alias("stored_id"))
        )
        lookups = join_skewed(
            _with_cache_key(requests), cached_ids, ["parameters"], "left"
        )
        answered_id = F.when(
            F.col("http_status") == HTTP_OK, F.col("response_id")
        ).alias("answered_id")
        sort_key = F.struct("requested_at", "request_id")
        with cached(
            service.answer(
                lookups.filter(F.col("stored_id").isNull()).drop("stored_id")
            )
        ) as responses:
            results = materialize(
                lookups.join(
                    responses.select("request_id", "calls", answered_id),
                    "request_id",
                    "left",
                )
            )
            first_successes = materialize(
                results.filter(F.col("answered_id").isNotNull())
                .groupBy("parameters")
                .agg(
                    F.min(sort_key).alias("first_turn"),
                    F.min_by("answered_id", sort_key).alias("response_id"),
                )
            )
            fetched = responses.join(first_successes, "response_id")
            fetched.select(*self._schema.names).write.mode("append").parquet(self._path)

        is_cache_hit = F.col("stored_id").isNotNull() | (sort_key > F.col("first_turn"))
        outcome = (
            F.when(is_cache_hit, "cached")
            .when(sort_key == F.col("first_turn"), "fetched")
            .otherwise("failed")
        )
        return results.join(first_successes, "parameters", "left").select(
            "request_id",
            outcome.alias("outcome"),
            F.when(is_cache_hit, 0)
            .otherwise(F.coalesce("calls", F.lit(0)))
            .alias("calls"),
            F.when(outcome != "failed", F.coalesce("stored_id", "response_id")).alias(
                "response_id"
            ),
        )

    def fetch_together(
        self, requests: DataFrame, service: BatchService, locations_per_call: int = 10
    ) -> DataFrame:
        """Like `fetch`, but batch several locations per call. Outcomes are 'answered', 'unanswered' or 'invalid'.

        Duplicate requests share a slot. Slots with the same date range, variables and timezone are batched in order of
        their lowest request id, and the lowest id in a batch is its `call_id`. Slots that are already cached are skipped.
        """
        is_complete = (
            F.isnotnull("location_id") & is_valid_position() & (F.size("variables") > 0)
        )
        is_valid = F.coalesce(
            is_complete & (F.col("start_date") <= F.col("end_date")), F.lit(False)
        )
        valid_requests = _with_cache_key(requests.filter(is_valid))
        slots = valid_requests.groupBy("parameters").agg(
            F.min("request_id").alias("request_id")
        )
        batch_key = F.struct(
            *[
                f"parameters.{name}"
                for name in ("start_date", "end_date", "variables", "timezone")
            ]
        )
        slots = slots.join(self.read(), "parameters", "left_anti").withColumn(
            "shared", batch_key
        )
        ranked_slots = with_preceding_sum(
            slots, "turn", F.lit(1), order=["request_id"], by=["shared"]
        )
        calls = materialize(
            ranked_slots.groupBy("shared", F.floor(F.col("turn") / locations_per_call))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("request_id", "parameters"))
                ).alias("slots")
            )
            .select(F.col("slots")[0]["request_id"].alias("call_id"), "slots")
        )
        assignments = calls.select(
            "call_id", F.posexplode("slots.parameters").alias("slot_no", "parameters")
        )
        responses = service.answer(calls).select(
            "call_id", F.posexplode("answers").alias("slot_no", "answer")
        )
        fetched = responses.filter(F.isnotnull("answer")).join(
            assignments, ["call_id", "slot_no"]
        )
        fetched.select("answer.*", "parameters").write.mode("append").parquet(
            self._path
        )

        cached_ids = (
            self.read()
            .groupBy("parameters")
            .agg(F.min("response_id").alias("response_id"))
        )
        outcome = (
            F.when(F.isnull("response_id"), "unanswered")
            .otherwise("answered")
            .alias("outcome")
        )
        results = valid_requests.join(
            materialize(assignments.join(cached_ids, "parameters", "full")),
            "parameters",
            "left",
        )
        invalid_outcomes = requests.filter(~is_valid).select(
            "request_id", F.lit("invalid").alias("outcome")
        )
        valid_outcomes = results.select(
            "request_id", "call_id", "slot_no", "response_id", outcome
        )
        return valid_outcomes.unionByName(invalid_outcomes, allowMissingColumns=True)


def _with_cache_key(requests: DataFrame) -> DataFrame:
    """Pack the request parameters into one struct, whose fields are compared with null-safe equality."""
    return requests.select(
        "request_id", "requested_at", F.struct(*REQUEST_PARAMETERS).alias("parameters")
    )


def to_records(
    responses: DataFrame, gazetteer: DataFrame, malformed_path: str
) -> DataFrame:
    """Return the hourly records, and overwrite `malformed_path` with the malformed responses and their reasons."""
    records, _ = run_concurrently(
        responses.sparkSession,
        lambda: archive.build_hourly_records(responses, gazetteer),
        lambda: overwrite_table(archive.find_malformed(responses), malformed_path),
    )
    return records


def write_hourly_csv(records: DataFrame, path: str) -> None:
    """Overwrite the CSV export, with a header of the 21 wire names and no index column."""
    write_csv(to_wire(records), path)


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    return from_wire(read_csv(spark, path, WIRE_SCHEMA))
