"""Repair and republish dead-letter messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import prevent_inlining
from skyledger.functions.clock import LOCAL_OFFSET_SECONDS, format_local, to_local_time
from skyledger.functions.text import numeric_key, utf8_text
from skyledger.operators.messages import decode_messages, encode_messages, to_wire
from skyledger.operators.validation import validate_posts, null_column_names
from skyledger.schema import (
    LANDING_COLUMNS,
    MESSAGE_SCHEMA,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_if_present
from skyledger.sources.topic import Topic

_OUTCOME_SCHEMA = f"{MESSAGE_SCHEMA}, new_key BINARY, new_value BINARY"
_KEY_TIME_DIGITS = 14


def redrive(dead_letters: DataFrame, topic: Topic, outcome_path: str) -> DataFrame:
    """Republish repairable dead letters, and return each outcome with the new message read back from the topic.

    Every dead letter is logged at `outcome_path` with its original bytes and skipped on later runs. An interruption
    between publishing and logging causes some to be published twice; these are deduplicated downstream.
    """
    spark = dead_letters.sparkSession
    messages = dead_letters.select("msg_offset", "appended_at", "msg_key", "msg_value")
    pending = messages.join(
        read_if_present(spark, outcome_path, _OUTCOME_SCHEMA), "msg_offset", "left_anti"
    )
    wire_records = to_wire(repair_records(pending), "msg_offset")
    repaired = materialize(encode_messages(wire_records, "msg_offset"))
    topic.publish(repaired)
    outcomes = pending.join(
        repaired.toDF("msg_offset", "new_key", "new_value"), "msg_offset", "left"
    )
    outcomes.write.mode("append").parquet(outcome_path)

    outcome_log = read_if_present(spark, outcome_path, _OUTCOME_SCHEMA).select(
        "msg_offset", "new_value"
    )
    published = (
        topic.read(spark)
        .select("msg_key", "msg_value", F.col("msg_value").alias("new_value"))
        .distinct()
    )
    decoded = materialize(decode_messages(published, ["new_value", *LANDING_COLUMNS]))
    report = outcome_log.join(decoded, "new_value", "left")
    return report.select(
        "msg_offset", F.isnotnull("new_value").alias("repaired"), *LANDING_COLUMNS
    )


def repair_records(
    messages: DataFrame, offset_seconds: int = LOCAL_OFFSET_SECONDS
) -> DataFrame:
    """Return `msg_offset` and the record of each message that can be repaired without imputing a measure.

    Numbers are coerced as in the publisher. A missing UTC or local timestamp is derived from the other, a missing UTC
    offset defaults to `offset_seconds`, and a missing location id is parsed from the key if it matches the local time.
    """
    validated = validate_posts(messages.withColumn("body", utf8_text("msg_value")))
    text_columns = [field.name for field in RECORD_FIELDS if not field.is_number]
    numeric_columns = {
        field.name: F.col("record")[field.wire_name]
        for field in RECORD_FIELDS
        if field.is_number
    }
    decoded = decode_messages(
        validated, ["msg_offset", "msg_key", "record", *text_columns]
    ).withColumns(numeric_columns)
    decoded = decoded.select(
        prevent_inlining(F.struct("msg_offset", *LANDING_COLUMNS)).alias("read")
    ).select("read.*")
    with_timestamps = decoded.withColumns(
        {
            "date_utc": F.coalesce(
                "date_utc", to_local_time("date_local", -offset_seconds)
            ),
            "date_local": F.coalesce(
                "date_local", to_local_time("date_utc", offset_seconds)
            ),
            "utc_offset_seconds": F.coalesce(
                "utc_offset_seconds", F.lit(offset_seconds)
            ),
        }
    )
    key_matches_time = F.col("msg_key").startswith(
        F.translate(format_local("date_local"), "- :", "")
    )
    id_from_key = F.when(
        F.length("msg_key") >= _KEY_TIME_DIGITS + 3,
        F.substr("msg_key", F.lit(_KEY_TIME_DIGITS + 1)),
    )
    repaired = with_timestamps.withColumn(
        "location_id",
        F.coalesce("location_id", F.when(key_matches_time, numeric_key(id_from_key))),
    )
    is_complete = null_column_names(dict(zip(RECORD_COLUMNS, RECORD_COLUMNS))) == ""
    years_in_range = F.year("date_utc").between(0, 9999) & F.year("date_local").between(
        0, 9999
    )
    return repaired.filter(is_complete & years_in_range).select(
        "msg_offset", *RECORD_COLUMNS
    )
