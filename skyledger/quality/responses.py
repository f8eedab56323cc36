"""Data quality checks for the archive: response shape, API reliability and reconciliation with the landing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, to_local_time
from skyledger.operators import archive
from skyledger.operators.revisions import newest_values, build_versioned_hours
from skyledger.operators.shuffles import join_skewed
from skyledger.schema import MEASURES
from skyledger.sources.archive_service import HTTP_OK
from skyledger.sources.scratch import materialize

HTTP_TOO_MANY_REQUESTS = 429


def audit_shapes(responses: DataFrame) -> DataFrame:
    """Check that each successful response's arrays match its time axis, and count its null or non-finite values."""

    def add_missing_count(acc: Column, values: Column) -> Column:
        missing = F.filter(
            values,
            lambda value: value.isNull()
            | F.isnan(value)
            | (F.abs(value) == float("inf")),
        )
        return F.coalesce(acc + F.array_size(missing), acc)

    zero = F.lit(0).cast("long")
    return archive.filter_successful(responses).select(
        "response_id",
        archive.shape_status().alias("verdict"),
        archive.axis_length().alias("axis_length"),
        F.coalesce(
            F.aggregate("hourly.variables", zero, add_missing_count), zero
        ).alias("missing_values"),
    )


def report_calls(responses: DataFrame, daily_quota: int) -> DataFrame:
    """Report API call counts, outcomes and quota usage per UTC day."""
    status = F.col("http_status")
    outcomes = {
        "answered": status == HTTP_OK,
        "rate_limited": status == HTTP_TOO_MANY_REQUESTS,
        "server_errors": status >= 500,
        "refused": (status < 500) & ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
    }
    return responses.groupBy(day_of("fetched_at").alias("call_day")).agg(
        F.count("*").alias("calls"),
        F.count_distinct("request_id").alias("requests"),
        *[F.count_if(condition).alias(name) for name, condition in outcomes.items()],
        (F.count("*") / daily_quota).alias("quota_share"),
    )


def find_unlanded_days(responses: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Return the location-days to republish because the landing table lacks some of the archive's latest values.

    An hour is missing if it has no landing row, and stale if no landed version matches all non-null archive values.
    """
    key_cols = ["location_id", "date_utc"]
    latest = materialize(
        newest_values(build_versioned_hours(responses)).select(*key_cols, *MEASURES)
    )
    matches_archive = F.expr(
        " AND ".join(
            f"({name} IS NULL OR {name} <=> version.{name})" for name in MEASURES
        )
    )
    versions = join_skewed(
        landing_df.select(*key_cols, F.struct(*MEASURES).alias("version")),
        latest,
        key_cols,
    )
    match_flags = versions.groupBy(key_cols).agg(
        F.bool_or(matches_archive).alias("agrees")
    )
    hourly_status = latest.join(match_flags, key_cols, "left")
    daily_counts = hourly_status.groupBy(
        "location_id", day_of(to_local_time("date_utc")).alias("local_day")
    ).agg(
        F.count("*").alias("archive_hours"),
        F.count_if(F.isnull("agrees")).alias("missing_hours"),
        F.count_if(~F.col("agrees")).alias("stale_hours"),
    )
    return daily_counts.filter("missing_hours > 0 OR stale_hours > 0")
