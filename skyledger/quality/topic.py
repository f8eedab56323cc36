"""Data quality checks for the topic: reconciliation with the landing table, late arrivals and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import prevent_inlining
from skyledger.functions.clock import seconds_between
from skyledger.functions.strict_json import (
    document_map,
    field_name,
    json_type,
    parse_marked_fields,
)
from skyledger.functions.text import utf8_text
from skyledger.operators.messages import decode_messages
from skyledger.operators.running import with_preceding_max
from skyledger.operators.shuffles import join_skewed
from skyledger.operators.staging import count_copies
from skyledger.schema import LANDING_COLUMNS, RECORD_FIELDS, WIRE_NAMES
from skyledger.sources.scratch import materialize

LATENESS_LIMITS_SECONDS = {
    "late_over_hour": 3_600,
    "late_over_day": 86_400,
    "late_over_week": 604_800,
}


def reconcile(messages: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Label each message 'landed' if a landing row equals it, 'differs' if only its key matches, else 'missing'."""
    decoded = decode_messages(messages, ["msg_offset", *LANDING_COLUMNS])
    # Prefilter on key hashes, which are compact and null-safe. Exact comparisons follow.
    key_hashes = materialize(
        messages.select(F.xxhash64(utf8_text("msg_key")).alias("sent_key")).distinct()
    )
    candidates = materialize(
        landing_df.join(
            key_hashes, F.xxhash64("msg_key") == F.col("sent_key"), "left_semi"
        )
    )
    # Compare whole rows as structs for null-safe equality.
    row_struct = F.struct(*LANDING_COLUMNS).alias("row")
    row_counts = count_copies(candidates).select(row_struct, "copies")
    landed_keys = candidates.select(
        "msg_key", F.lit(True).alias("key_landed")
    ).distinct()
    joined = join_skewed(
        decoded.select("msg_offset", "msg_key", row_struct), row_counts, ["row"], "left"
    )
    status = (
        F.when(F.col("copies") > 0, "landed")
        .when(F.col("key_landed"), "differs")
        .otherwise("missing")
    )
    return join_skewed(joined, landed_keys, ["msg_key"], "left").select(
        "msg_offset",
        "msg_key",
        status.alias("status"),
        F.coalesce("copies", F.lit(0)).alias("landed_copies"),
    )


def measure_lateness(messages: DataFrame) -> DataFrame:
    """Measure lateness per location against the topic's running max event time, to show what a watermark would drop."""
    events = decode_messages(
        messages, ["msg_offset", "location_id", "date_utc"]
    ).filter(F.isnotnull("date_utc"))
    with_max_event_time = with_preceding_max(
        events, "newest", F.col("date_utc"), order=["msg_offset"]
    )
    lateness = with_max_event_time.select(
        "location_id",
        F.floor(seconds_between("date_utc", F.greatest("newest", "date_utc")))
        .cast("long")
        .alias("late"),
    )
    return lateness.groupBy("location_id").agg(
        F.count("*").alias("messages"),
        *[
            F.count_if(F.col("late") > limit).alias(name)
            for name, limit in LATENESS_LIMITS_SECONDS.items()
        ],
        F.max("late").alias("max_late_seconds"),
    )


def find_schema_drift(messages: DataFrame) -> DataFrame:
    """Return each observed field name and JSON type with its message count, offset range and schema conformance."""
    parsed = messages.select(
        "msg_offset",
        prevent_inlining(parse_marked_fields(utf8_text("msg_value"))).alias("document"),
    )
    fields = document_map("document")
    # Nearly all messages share a few schemas, so aggregate by schema first and explode only the distinct ones.
    schemas = parsed.groupBy(
        F.map_keys(fields).alias("names"),
        F.transform(F.map_values(fields), json_type).alias("types"),
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    schemas = schemas.withColumns(
        {
            "names": F.reverse(F.transform("names", field_name)),
            "types": F.reverse("types"),
        }
    )

    def build_entry(name, type_name):
        return F.struct(name.alias("field_name"), type_name.alias("json_type"))

    # If a field name is duplicated, use its last occurrence, which comes first in the reversed arrays.
    present_fields = F.transform(
        F.array_distinct("names"),
        lambda name: build_entry(
            name, F.element_at("types", F.array_position("names", name).cast("int"))
        ),
    )
    absent_fields = F.transform(
        F.array_except(F.lit(list(WIRE_NAMES)), "names"),
        lambda name: build_entry(name, F.lit("absent")),
    )
    entries = F.coalesce(
        F.concat(present_fields, absent_fields),
        F.array(build_entry(F.lit(""), F.lit("unreadable"))),
    )

    name = F.col("field_name")
    type_name = F.col("json_type")
    conforms = (
        F.when(
            type_name == "string",
            name.isin(
                [field.wire_name for field in RECORD_FIELDS if not field.is_number]
            ),
        )
        .when(
            type_name == "integer",
            name.isin([field.wire_name for field in RECORD_FIELDS if field.is_number]),
        )
        .when(
            type_name == "decimal",
            name.isin(
                [f.wire_name for f in RECORD_FIELDS if f.is_number and not f.is_integer]
            ),
        )
        .otherwise(False)
    )
    return (
        schemas.select("messages", "first_offset", "last_offset", F.inline(entries))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .withColumn("conforms", conforms)
    )
