"""Weather archive services that fetch multiple locations in one batch call."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from skyledger.schema import REQUEST_PARAMETERS, RESPONSE_SCHEMA
from skyledger.sources.archive_service import HTTP_OK, RetryPolicy, build_response_row
from skyledger.sources.scratch import materialize


class BatchService(Protocol):
    def answer(self, calls: DataFrame) -> DataFrame:
        """Make one batch call per row of `call_id` and `slots`, an array of `request_id, parameters` structs.

        Returns `call_id` and `answers`, an array with one response or null per slot, in the same order. Failed calls
        may be omitted.
        """


@dataclass(frozen=True)
class RecordedBatchService:
    """Replays, for each slot, the earliest successful response recorded for a request with the same parameters."""

    requests: DataFrame
    responses: DataFrame

    def answer(self, calls: DataFrame) -> DataFrame:
        request_params = self.requests.select(
            "request_id", F.struct(*REQUEST_PARAMETERS).alias("parameters")
        )
        successes = self.responses.where(F.col("http_status") == HTTP_OK)
        earliest = F.min_by("response_id", F.struct("fetched_at", "response_id")).alias(
            "response_id"
        )
        first_successes = (
            successes.join(request_params, "request_id")
            .groupBy("parameters")
            .agg(earliest)
        )
        slots = calls.select(
            "call_id", F.posexplode("slots.parameters").alias("place", "parameters")
        )
        payloads = successes.select("response_id", F.struct("*").alias("answer"))
        slot_responses = slots.join(first_successes, "parameters", "left").join(
            payloads, "response_id", "left"
        )
        sorted_responses = F.sort_array(F.collect_list(F.struct("place", "answer")))
        return slot_responses.groupBy("call_id").agg(
            sorted_responses["answer"].alias("answers")
        )


@dataclass(frozen=True)
class CallableBatchService:
    """Fetches responses by running `call` for each batch, across `connections` parallel tasks.

    `call` takes the parameters of several locations, and returns `http_status` and, on success, a list of `answers`.
    """

    call: Callable[[Sequence[Mapping[str, Any]]], Mapping[str, Any]]
    policy: RetryPolicy = RetryPolicy()
    connections: int = 8

    def answer(self, calls: DataFrame) -> DataFrame:
        response_type = StructType.fromDDL(RESPONSE_SCHEMA)
        schema = (
            StructType().add("call_id", "long").add("answers", ArrayType(response_type))
        )
        response_schema = to_arrow_schema(response_type)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for call in (call for batch in batches for call in batch.to_pylist()):
                batch_response = self.policy.run(
                    partial(self.call, [slot["parameters"] for slot in call["slots"]])
                )
                response_rows = [
                    response
                    and build_response_row(
                        {**response, "http_status": HTTP_OK},
                        slot["request_id"],
                        response_schema,
                    )
                    for slot, response in zip(
                        call["slots"], batch_response.get("answers") or []
                    )
                ]
                yield pa.RecordBatch.from_pylist(
                    [{"call_id": call["call_id"], "answers": response_rows}],
                    arrow_schema,
                )

        return materialize(
            calls.repartition(self.connections, "call_id").mapInArrow(
                fetch_partition, schema
            )
        )
