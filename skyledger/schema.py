"""The canonical definition of the hourly weather record, and the table schemas derived from it."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A record field: its column definition, and its name and type in the wire format (JSON and CSV)."""

    name: str
    data_type: DataType
    wire_spelling: str | None = None

    @property
    def wire_name(self) -> str:
        return self.wire_spelling or self.name

    @property
    def wire_type(self) -> DataType:
        return self.data_type if self.is_number else StringType()

    @property
    def is_number(self) -> bool:
        return isinstance(self.data_type, NumericType)

    @property
    def is_integer(self) -> bool:
        return isinstance(self.data_type, IntegralType)


# The measures, in the order in which the archive returns their arrays.
MEASURE_FIELDS = (
    Field("temperature_2m", DoubleType()),
    Field("relative_humidity_2m", DoubleType()),
    Field("dew_point_2m", DoubleType()),
    Field("apparent_temperature", DoubleType()),
    Field("precipitation", DoubleType()),
    Field("weather_code", IntegerType()),
    Field("wind_speed_10m", DoubleType()),
    Field("wind_speed_100m", DoubleType()),
    Field("wind_direction_10m", DoubleType()),
    Field("wind_direction_100m", DoubleType()),
    Field("is_day", IntegerType()),
    Field("sunshine_duration", DoubleType()),
)

# The 21 fields of a record, in wire order.
RECORD_FIELDS = (
    Field("date_utc", TimestampNTZType(), "date_UTC"),
    *MEASURE_FIELDS,
    Field("location_id", LongType()),
    Field("latitude", DoubleType()),
    Field("longitude", DoubleType()),
    Field("elevation", DoubleType()),
    Field("city", StringType()),
    Field("timezone", StringType()),
    Field("utc_offset_seconds", IntegerType(), "UtcOffsetSeconds"),
    Field("date_local", TimestampNTZType(), "date"),
)

MEASURES = tuple(field.name for field in MEASURE_FIELDS)
RECORD_COLUMNS = tuple(field.name for field in RECORD_FIELDS)
WIRE_NAMES = tuple(field.wire_name for field in RECORD_FIELDS)
LANDING_COLUMNS = ("msg_key", *RECORD_COLUMNS)
LOCATION_ATTRIBUTES = ("latitude", "longitude", "elevation", "city", "timezone")

# Column name mapping for landing and staging tables created by external tools.
EXTERNAL_COLUMN_NAMES = {
    "msg_key": "key",
    **{field.name: field.wire_name for field in RECORD_FIELDS if field.wire_spelling},
}

WIRE_SCHEMA = StructType(
    [StructField(field.wire_name, field.wire_type) for field in RECORD_FIELDS]
)

LANDING_SCHEMA = StructType(
    [StructField("msg_key", StringType())]
    + [StructField(field.name, field.data_type) for field in RECORD_FIELDS]
)

STAGING_SCHEMA = StructType(
    [StructField("msg_key", LongType())]
    + [
        StructField(field.name, LongType() if field.is_integer else field.data_type)
        for field in RECORD_FIELDS
    ]
)

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, appended_at TIMESTAMP_NTZ, msg_key BINARY, msg_value BINARY"
)

POST_SCHEMA = "post_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"

CSV_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line_text STRING"

REQUEST_SCHEMA = """
    request_id BIGINT, location_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE, end_date DATE,
    variables ARRAY<STRING>, timezone STRING, requested_at TIMESTAMP_NTZ
"""

# Requests that match on these columns are duplicates.
REQUEST_PARAMETERS = (
    "location_id",
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "variables",
    "timezone",
)

RESPONSE_SCHEMA = """
    response_id BIGINT, request_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, location_id BIGINT,
    latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, timezone_abbreviation BINARY, utc_offset_seconds INT,
    hourly STRUCT<time_start: BIGINT, time_end: BIGINT, step_seconds: BIGINT, variables: ARRAY<ARRAY<FLOAT>>>
"""

GAZETTEER_SCHEMA = (
    "place_id BIGINT, latitude DOUBLE, longitude DOUBLE, address MAP<STRING, STRING>"
)

WEATHER_CODE_SCHEMA = "weather_code BIGINT, family STRING"
