"""Serialization of records to and from keyed JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from skyledger.functions import clock, prevent_inlining
from skyledger.functions.strict_json import (
    document_record,
    has_mistyped_field,
    parse_document,
)
from skyledger.functions.text import message_key, utf8_text
from skyledger.schema import LANDING_COLUMNS, RECORD_FIELDS, WIRE_NAMES, Field

_TIME_FORMATTERS = {"date_utc": clock.format_utc, "date_local": clock.format_local}
_TIME_PARSERS = {"date_utc": clock.parse_utc, "date_local": clock.parse_local}


def format_times(records: DataFrame) -> DataFrame:
    """Format the timestamp columns as wire-format strings."""
    return records.withColumns(
        {
            name: _TIME_FORMATTERS[name](name)
            for name in records.columns
            if name in _TIME_FORMATTERS
        }
    )


def parse_times(records: DataFrame) -> DataFrame:
    """Parse the timestamp columns from wire-format strings. Unparseable values become null."""
    return records.withColumns(
        {
            name: _TIME_PARSERS[name](name)
            for name in records.columns
            if name in _TIME_PARSERS
        }
    )


def to_wire(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, then the 21 record columns under their wire names, with timestamps as strings."""
    return format_times(records).selectExpr(
        *passthrough_cols,
        *[f"{field.name} AS {field.wire_name}" for field in RECORD_FIELDS],
    )


def from_wire(wire_records: DataFrame) -> DataFrame:
    """Restore the record column names and parse timestamps. This is the inverse of `to_wire`."""
    return parse_times(
        wire_records.selectExpr(
            *[f"{field.wire_name} AS {field.name}" for field in RECORD_FIELDS]
        )
    )


def encode_messages(wire_records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode each wire record as a message with a UTF-8 key and a UTF-8 JSON object of exactly the 21 fields."""
    return wire_records.select(
        *passthrough_cols,
        message_key("date", "location_id").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*WIRE_NAMES), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def with_payload(
    messages: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Add `payload`, a struct of wire fields that is null unless `msg_value` is a complete JSON object.

    A field is null if it is missing (names are case-sensitive), null, or a numeric field with a type mismatch.
    Duplicate JSON keys resolve to the last value.
    """
    json_text = utf8_text("msg_value")
    typed_schema = StructType(
        [StructField(field.wire_name, field.wire_type) for field in fields]
    )
    variant_schema = StructType(
        [StructField(field.wire_name, VariantType()) for field in fields]
    )
    # The typed parser skips values of the wrong type, so a duplicate key would keep its earlier value.
    # Re-parse the few messages with a type mismatch as VARIANT to get the last value.
    parsed = messages.withColumn(
        "_document", parse_document(json_text, typed_schema)
    ).withColumns(
        {
            "_typed": document_record("_document"),
            "_untyped": F.when(
                has_mistyped_field("_document"), F.from_json(json_text, variant_schema)
            ),
        }
    )
    validated_payload = F.expr(
        f"struct({', '.join(_last_value_sql(field) for field in fields)})"
    )
    payload = F.when(
        F.col("_typed").isNull() | F.col("_untyped").isNull(), F.col("_typed")
    ).otherwise(validated_payload)
    return parsed.select(*messages.columns, prevent_inlining(payload).alias("payload"))


def _last_value_sql(field: Field) -> str:
    name = f"`{field.wire_name}`"
    if field.is_integer:
        value = f"try_cast(_untyped.{name} AS {field.data_type.simpleString()})"
        return f"IF(schema_of_variant(_untyped.{name}) = 'BIGINT', {value}, NULL) AS {name}"
    if field.is_number:
        is_number = (
            f"schema_of_variant(_untyped.{name}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        )
        return f"IF({is_number}, _typed.{name}, NULL) AS {name}"
    return f"_typed.{name} AS {name}"


def unpack_messages(
    messages: DataFrame, columns: Sequence[str] = LANDING_COLUMNS
) -> DataFrame:
    """Flatten each message into one row, even if malformed, leaving both timestamps as raw strings.

    `columns` may name record columns, `payload`, and columns of the message itself. Only the named fields are parsed.
    """
    fields = [field for field in RECORD_FIELDS if field.name in columns]
    field_exprs = {
        field.name: f"payload.{field.wire_name} AS {field.name}" for field in fields
    }
    parsed = with_payload(messages, fields).withColumn("msg_key", utf8_text("msg_key"))
    return parsed.selectExpr(*[field_exprs.get(name, name) for name in columns])


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = LANDING_COLUMNS
) -> DataFrame:
    """Apply `unpack_messages` and parse the timestamps. Returns landing table rows by default."""
    return parse_times(unpack_messages(messages, columns))
