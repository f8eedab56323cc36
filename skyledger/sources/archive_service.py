"""Pluggable weather archive services that replay recorded responses or make calls from the executors."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import count
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schema import RESPONSE_SCHEMA
from skyledger.sources.scratch import materialize

HTTP_OK = 200


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum retries, retryable HTTP statuses and the initial delay for exponential backoff."""

    retries: int = 5
    statuses: tuple[int, ...] = (500, 502, 504)
    backoff_seconds: float = 0.2

    def run(self, call: Callable[[], Mapping[str, Any]]) -> dict[str, Any]:
        """Run `call` with retries and return the last response, with the number of attempts in `calls`.

        Exceptions are caught so that one failing call cannot abort the others, and leave `http_status` null.
        An OSError, such as a dropped connection, is retried like a server error.
        """
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            response = {"http_status": None}
            try:
                response |= call()
            except OSError:
                continue
            except Exception:
                logging.getLogger(__name__).exception("A call to the archive failed.")
            if response["http_status"] not in self.statuses:
                break
        return response | {"calls": attempt + 1}


class ArchiveService(Protocol):
    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch responses for rows of `request_id, requested_at, parameters`.

        Returns the last response for each request, with the number of attempts in `calls`. Among requests with the same
        parameters, those after the first success (by `requested_at`, then `request_id`) may be omitted.
        """


@dataclass(frozen=True)
class RecordedArchiveService:
    """Replays recorded responses: successive attempts at a request get its responses in the order they were fetched."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def answer(self, requests: DataFrame) -> DataFrame:
        attempt_window = Window.partitionBy("request_id").orderBy(
            "fetched_at", "response_id"
        )
        calls = (
            self.responses.select(
                "request_id", "response_id", "fetched_at", "http_status"
            )
            .withColumn("call_no", F.row_number().over(attempt_window))
            .where(F.col("call_no") <= self.policy.retries + 1)
            .join(requests, "request_id", "left_semi")
        )
        request_window = Window.partitionBy("request_id")
        first_non_retryable = F.min(
            F.when(~F.col("http_status").isin(*self.policy.statuses), F.col("call_no"))
        )
        last_calls = (
            calls.withColumn(
                "calls",
                F.coalesce(
                    first_non_retryable.over(request_window),
                    F.max("call_no").over(request_window),
                ),
            )
            .where(F.col("call_no") == F.col("calls"))
            .select("response_id", "calls")
        )
        # Join the payloads last to keep them out of the window sort.
        return self.responses.join(last_calls, "response_id")


@dataclass(frozen=True)
class CallableArchiveService:
    """Fetches responses by running `call` for each request, across `connections` parallel tasks.

    `call` takes a request's parameters and returns `http_status` and, on success, the other response columns.
    """

    call: Callable[[Mapping[str, Any]], Mapping[str, Any]]
    policy: RetryPolicy = RetryPolicy()
    connections: int = 8

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch responses, trying duplicate requests in rounds until one succeeds (almost always the first).

        The round size doubles from the third round on, so even many failing duplicates are spread across all tasks.
        """
        duplicate_window = Window.partitionBy("parameters").orderBy(
            "requested_at", "request_id"
        )
        pending, responses = requests, []
        for round_idx in count():
            ranked = pending.withColumn("turn", F.row_number().over(duplicate_window))
            responses.append(
                self._call_each(
                    ranked.where(F.col("turn") <= 2 ** max(0, round_idx - 1))
                )
            )
            successes = pending.join(
                responses[-1].where(F.col("http_status") == HTTP_OK),
                "request_id",
                "left_semi",
            )
            unresolved = pending.join(
                successes.select("parameters"), "parameters", "left_anti"
            )
            pending = materialize(
                unresolved.join(responses[-1], "request_id", "left_anti")
            )
            if pending.isEmpty():
                return reduce(DataFrame.unionByName, responses)

    def _call_each(self, requests: DataFrame) -> DataFrame:
        """Send each request and materialize the responses so that downstream actions do not repeat the calls."""
        schema = StructType.fromDDL(f"{RESPONSE_SCHEMA}, calls INT")
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                response = self.policy.run(partial(self.call, request["parameters"]))
                response_row = build_response_row(
                    response, request["request_id"], arrow_schema
                )
                yield pa.RecordBatch.from_pylist([response_row], arrow_schema)

        return materialize(
            requests.repartition(self.connections, "request_id").mapInArrow(
                fetch_partition, schema
            )
        )


def build_response_row(
    response: Mapping[str, Any], request_id: int, schema: pa.Schema
) -> dict[str, Any]:
    """Build a response row with a new ID and the current time. Values invalid for their column type become null."""

    def null_if_invalid(value: Any, data_type: pa.DataType) -> Any:
        try:
            pa.array([value], data_type)
        except (pa.ArrowException, OverflowError, TypeError):
            return None
        return value

    metadata = {
        "response_id": uuid.uuid4().int >> 65,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
    }
    row = {**metadata, **response, "request_id": request_id}
    return {
        column.name: null_if_invalid(row.get(column.name), column.type)
        for column in schema
    }
