"""Flatten archive responses, each a time axis with twelve parallel arrays, into hourly records."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    LOCAL_OFFSET_SECONDS,
    from_epoch_seconds,
    to_local_time,
)
from skyledger.functions.numbers import truncate_to_int, widen_float
from skyledger.functions.text import utf8_text
from skyledger.operators.geocoding import with_nearest_place
from skyledger.schema import MEASURE_FIELDS, MEASURES, RECORD_COLUMNS
from skyledger.sources.archive_service import HTTP_OK
from skyledger.sources.scratch import materialize

RESPONSE_ATTRIBUTES = (
    "location_id",
    "latitude",
    "longitude",
    "elevation",
    "city",
    "timezone",
    "utc_offset_seconds",
)

_DAY_SECONDS = 86_400
_HAS_VALID_AXIS = "hourly.step_seconds > 0 AND hourly.time_end >= hourly.time_start"

# Compute the length without generating the axis: an end time in milliseconds would produce millions of timestamps.
_AXIS_SPAN_SECONDS = "try_subtract(hourly.time_end, hourly.time_start)"
_AXIS_LENGTH = f"IF({_HAS_VALID_AXIS}, {_AXIS_SPAN_SECONDS} DIV hourly.step_seconds + int({_AXIS_SPAN_SECONDS} % hourly.step_seconds > 0), NULL)"


def filter_successful(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("http_status") == HTTP_OK)


def axis_length() -> Column:
    """Return the number of timestamps on a response's time axis (end exclusive), or null if the axis is invalid."""
    return F.expr(_AXIS_LENGTH)


def shape_status() -> Column:
    """Return 'ok' if a response's arrays match its time axis, otherwise the first validation failure."""
    return F.expr(f"""
        CASE
            WHEN hourly IS NULL THEN 'no_hourly'
            WHEN ({_HAS_VALID_AXIS}) IS NOT TRUE THEN 'bad_axis'
            WHEN array_size(hourly.variables) IS DISTINCT FROM {len(MEASURES)} THEN 'wrong_count'
            WHEN forall(hourly.variables, series -> array_size(series) = {_AXIS_LENGTH}) THEN 'ok'
            ELSE 'wrong_length'
        END
    """)


def filter_well_formed(responses: DataFrame) -> DataFrame:
    return filter_successful(responses).filter(shape_status() == "ok")


def find_malformed(responses: DataFrame) -> DataFrame:
    """Return successful responses that cannot be exploded, with a `reason`. They are left intact and never padded."""
    return (
        filter_successful(responses)
        .withColumn("reason", shape_status())
        .filter(F.col("reason") != "ok")
    )


def filter_responses_for_days(
    responses: DataFrame, days: tuple[date, date]
) -> DataFrame:
    """Return the successful responses an extract must read: those that overlap the local days or are malformed."""
    return filter_successful(responses).filter(
        _overlaps_range(_epoch_seconds_range(days)) | (shape_status() != "ok")
    )


def explode_hourly(
    responses: DataFrame, keep_cols: Sequence[str] = ("response_id", "location_id")
) -> DataFrame:
    """Explode well-formed responses to one row per timestamp with `keep_cols`, `date_utc` and the twelve measures."""
    return _convert_measures(_zip_arrays(responses, keep_cols))


def build_hourly_records(
    responses: DataFrame,
    gazetteer: DataFrame,
    offset_seconds: int = LOCAL_OFFSET_SECONDS,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Build hourly records from well-formed responses: `response_id` followed by the 21 record columns.

    If `days` gives an inclusive local date range, only responses that overlap it are geocoded, and only the hours
    within it are exploded.
    """
    responses = filter_successful(responses)
    epoch_range = None
    if days:
        epoch_range = _epoch_seconds_range(days, offset_seconds)
        responses = responses.filter(_overlaps_range(epoch_range))
    # Look up the city before the explode multiplies the row count.
    geocoded = with_nearest_place(_with_timezone(responses), gazetteer, "city")
    hourly_df = _zip_arrays(
        geocoded, ("response_id", *RESPONSE_ATTRIBUTES), epoch_range
    )
    return _to_records(_convert_measures(hourly_df), offset_seconds)


def sample_records(
    responses: DataFrame, gazetteer: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return a sample of the `build_hourly_records` output. Only the sampled rows are converted and geocoded."""
    keep_cols = [
        "response_id",
        *[name for name in RESPONSE_ATTRIBUTES if name != "city"],
    ]
    sampled = sample_fixed_size(
        _zip_arrays(_with_timezone(responses), keep_cols),
        size,
        seed,
        key=["response_id", "date_utc"],
    )
    return _to_records(
        _convert_measures(with_nearest_place(materialize(sampled), gazetteer, "city"))
    )


def _epoch_seconds_range(
    days: tuple[date, date], offset_seconds: int = LOCAL_OFFSET_SECONDS
) -> range:
    first_day_start, last_day_start = (
        (day - date(1970, 1, 1)).days * _DAY_SECONDS - offset_seconds for day in days
    )
    return range(first_day_start, last_day_start + _DAY_SECONDS)


def _overlaps_range(epoch_range: range) -> Column:
    return F.expr(
        f"hourly.time_start < {epoch_range.stop} AND hourly.time_end > {epoch_range.start}"
    )


def _zip_arrays(
    responses: DataFrame, keep_cols: Sequence[str], epoch_range: range | None = None
) -> DataFrame:
    array_exprs = [
        f"hourly.variables[{position}] AS {name}"
        for position, name in enumerate(MEASURES)
    ]
    zip_expr = f"arrays_zip({', '.join(MEASURES)})"
    start_expr = "0"
    if epoch_range is not None:
        start_expr, end_expr = (
            f"int(ceil(least(greatest(({bound}D - time_start) / step_seconds, 0), size({MEASURES[0]}))))"
            for bound in (epoch_range.start, epoch_range.stop)
        )
        zip_expr = f"slice({zip_expr}, skipped + 1, greatest({end_expr} - skipped, 0))"
    base_cols = [*keep_cols, "time_start", "step_seconds"]
    return (
        filter_well_formed(responses)
        .selectExpr(
            *keep_cols, "hourly.time_start", "hourly.step_seconds", *array_exprs
        )
        .selectExpr("*", f"{start_expr} AS skipped")
        .selectExpr(
            *base_cols, "skipped", f"posexplode({zip_expr}) AS (position, values)"
        )
        .selectExpr(
            *keep_cols,
            "time_start + step_seconds * (skipped + position) AS date_utc",
            "values.*",
        )
        .withColumn("date_utc", from_epoch_seconds("date_utc"))
    )


def _convert_measures(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumns(
        {
            field.name: (truncate_to_int if field.is_integer else widen_float)(
                field.name
            )
            for field in MEASURE_FIELDS
        }
    )


def _with_timezone(responses: DataFrame) -> DataFrame:
    return responses.withColumn("timezone", utf8_text("timezone_abbreviation"))


def _to_records(
    hourly_df: DataFrame, offset_seconds: int = LOCAL_OFFSET_SECONDS
) -> DataFrame:
    return hourly_df.withColumn(
        "date_local", to_local_time("date_utc", offset_seconds)
    ).select("response_id", *RECORD_COLUMNS)


def union_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Union extracts by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, extracts)


def get_first_hours(responses: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` hourly rows, ordered by location, time and response.

    Rows within a response are in time order, so only the first `limit` responses need to be exploded.
    """
    by_location = F.col("location_id").asc_nulls_last()
    sorted_responses = (
        filter_well_formed(responses)
        .filter(axis_length() > 0)
        .orderBy(by_location, "hourly.time_start", "response_id")
    )
    return (
        explode_hourly(sorted_responses.limit(limit))
        .orderBy(by_location, "date_utc", "response_id")
        .limit(limit)
    )


def sample_fixed_size(
    df: DataFrame, size: int, seed: int, key: Sequence[str]
) -> DataFrame:
    """Sample uniformly without replacement. The result depends on the seed and keys, not row order or partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), *key), *key).limit(size)
