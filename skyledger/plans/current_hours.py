"""A table of the latest hourly values, upserted from overlapping archive responses."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import hour_number
from skyledger.operators.revisions import (
    SOURCES_TYPE,
    newest_values,
    find_unmergeable_responses,
    build_versioned_hours,
)
from skyledger.schema import MEASURE_FIELDS
from skyledger.sources.parallel import run_concurrently
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import cached
from skyledger.sources.tables import append_missing

_MEASURE_SCHEMA = ", ".join(
    f"{field.name} {field.data_type.simpleString()}" for field in MEASURE_FIELDS
)
_SCHEMA = f"""
    location_id BIGINT, date_utc TIMESTAMP_NTZ, {_MEASURE_SCHEMA}, response_id BIGINT, fetched_at TIMESTAMP_NTZ,
    sources {SOURCES_TYPE}
"""


class CurrentHoursTable:
    """The latest non-null value of each measure per location and timestamp. Nulls never overwrite existing values.

    Each row references its latest response. The few rows that retain a value from an older response also list the
    `sources` of their measures. A merge takes the maximum version, so loads are idempotent and order-independent.
    Responses with hours that cannot be merged are quarantined in `<path>.set_aside`, with the reason.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PeriodPartitionedTable(
            spark, path, _SCHEMA, "date_utc", "month", bucket_by="location_id"
        )
        self._aside_path = f"{path}.set_aside"

    def read(self) -> DataFrame:
        return self._table.read().drop("fetched_at", "sources")

    def merge(self, responses: DataFrame) -> None:
        """Upsert the hourly rows from one batch of responses."""
        with cached(build_versioned_hours(responses)) as updates:
            run_concurrently(
                responses.sparkSession,
                lambda: self._table.merge(updates, newest_values),
                lambda: append_missing(
                    find_unmergeable_responses(responses),
                    self._aside_path,
                    "response_id",
                ),
            )

    def merge_in_loads(self, responses: DataFrame, num_loads: int) -> None:
        """Merge a backlog of responses in batches of roughly equal size, oldest first."""
        fetched_hour = hour_number("fetched_at")
        percentiles = [i / num_loads for i in range(1, num_loads + 1)]
        upper_bounds = sorted(
            set(
                responses.agg(F.percentile_approx(fetched_hour, percentiles)).first()[0]
                or []
            )
        )
        for lower, upper in pairwise([-(2**62), *upper_bounds[:-1], 2**62]):
            self.merge(
                responses.filter((fetched_hour > lower) & (fetched_hour <= upper))
            )
