"""Builders for small test inputs. All values are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schema import MEASURES, RECORD_FIELDS
from skyledger.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 1, 1)
NAN = float("nan")
INF = float("inf")
KM_PER_DEGREE = 111.19492664455873


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def day(offset: int) -> date:
    return hour(24 * offset).date()


def make_reading(
    location_id: int | None = 1, at: datetime | None = START, **overrides
) -> dict:
    """Build a valid landing row for local time `at`, with optional column overrides."""
    defaults = {
        "msg_key": (
            f"{at:%Y%m%d%H%M%S}{location_id:03d}"
            if at and location_id is not None
            else None
        ),
        "date_utc": at and at - timedelta(hours=9),
        "temperature_2m": 5.25,
        "relative_humidity_2m": 60.0,
        "dew_point_2m": -1.9,
        "apparent_temperature": 2.5,
        "precipitation": 0.0,
        "weather_code": 3,
        "wind_speed_10m": 9.0,
        "wind_speed_100m": 18.0,
        "wind_direction_10m": 320.0,
        "wind_direction_100m": 335.0,
        "is_day": 0,
        "sunshine_duration": 0.0,
        "location_id": location_id,
        "latitude": 34.0,
        "longitude": 131.2,
        "elevation": 12.0,
        "city": "Aoba",
        "timezone": "JST",
        "utc_offset_seconds": 32400,
        "date_local": at,
    }
    return {**defaults, **overrides}


def make_wire_record(row: dict | None = None, **overrides) -> dict:
    """Convert a landing row to a wire-format record, with optional overrides keyed by wire field name."""
    row = row or make_reading()
    fields = {field.wire_name: row[field.name] for field in RECORD_FIELDS}
    return {
        **fields,
        "date_UTC": f"{row['date_utc']}+00:00",
        "date": str(row["date_local"]),
        **overrides,
    }


def body(row: dict | None = None, tail: str = "", **overrides) -> str:
    """Serialize a landing row as wire-format JSON. `tail` is raw JSON text inserted before the closing brace."""
    return (
        json.dumps(make_wire_record(row, **overrides))[:-1]
        + (f", {tail}" if tail else "")
        + "}"
    )


def make_message(
    offset: int,
    payload: dict | str | bytes | None,
    arrival_time: datetime | None = None,
    **overrides,
) -> dict:
    """Build a topic message from a landing row or a raw value."""
    key = (payload if isinstance(payload, dict) else make_reading())["msg_key"]
    value = body(payload) if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "appended_at": arrival_time or START + timedelta(minutes=offset % 10**6),
        "msg_key": key and key.encode(),
        "msg_value": value.encode() if isinstance(value, str) else value,
        **overrides,
    }


def make_request(request_id: int, **overrides) -> dict:
    return {
        "request_id": request_id,
        "location_id": 1,
        "latitude": 34.0,
        "longitude": 131.2,
        "start_date": day(0),
        "end_date": day(0),
        "variables": list(MEASURES),
        "timezone": "Asia/Tokyo",
        "requested_at": hour(request_id % 1000),
        **overrides,
    }


def make_hourly(
    values: Sequence[float | None] = (1.0, 2.0, 3.0), first_hour: int = 0, **overrides
) -> dict:
    """Build an hourly payload starting at local hour `first_hour`, with the same values for all twelve variables."""
    start = 1_704_034_800 + 3600 * first_hour
    time_axis = {
        "time_start": start,
        "time_end": start + 3600 * len(values),
        "step_seconds": 3600,
    }
    return {**time_axis, "variables": [list(values)] * 12, **overrides}


def make_response(
    response_id: int, request_id: int | None = None, http_status: int = 200, **overrides
) -> dict:
    metadata = {
        "response_id": response_id,
        "request_id": response_id if request_id is None else request_id,
        "fetched_at": hour(response_id % 1000),
        "http_status": http_status,
    }
    payload = {
        "location_id": 1,
        "latitude": 34.0,
        "longitude": 131.2,
        "elevation": 12.0,
        "timezone_abbreviation": b"JST",
        "utc_offset_seconds": 32400,
        "hourly": make_hourly(),
    }
    return {**metadata, **(payload if http_status == 200 else {}), **overrides}


def make_place(
    place_id: int,
    latitude: float | None = 34.0,
    longitude: float | None = 131.2,
    **address,
) -> dict:
    return {
        "place_id": place_id,
        "latitude": latitude,
        "longitude": longitude,
        "address": list(address.items()),
    }


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is a StructType, a DDL string or an input table name."""
    schema = TABLE_SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_landing_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, "weather_data", rows)


def collect_sorted_column(df: DataFrame, col_name: str) -> list:
    """Collect a column's values in ascending order, with nulls first."""
    return [row[0] for row in df.select(col_name).orderBy(col_name).collect()]
