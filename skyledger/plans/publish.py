"""Publish records that pass validation and quarantine those that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import validation
from skyledger.operators.messages import encode_messages
from skyledger.sources.parallel import run_concurrently
from skyledger.sources.scratch import cached
from skyledger.sources.tables import overwrite_table
from skyledger.sources.topic import Topic


def publish_posts(posts: DataFrame, topic: Topic, rejected_path: str) -> None:
    """Validate posted JSON bodies and publish their coerced values."""
    _publish_parsed(validation.validate_posts(posts), "body", topic, rejected_path)


def publish_csv_lines(lines: DataFrame, topic: Topic, rejected_path: str) -> None:
    """Validate and publish the lines of exported CSV files."""
    _publish_parsed(
        validation.validate_csv_lines(lines), "line_text", topic, rejected_path
    )


def publish_records(wire_records: DataFrame, topic: Topic, rejected_path: str) -> None:
    """Validate and publish typed wire records. The input is read twice, so cache it if it is expensive to compute."""
    validated = validation.validate_typed_records(wire_records)
    _publish(validated, validated, topic, rejected_path)


def _publish_parsed(
    validated: DataFrame, text_column: str, topic: Topic, rejected_path: str
) -> None:
    with cached(_clear_accepted_text(validated, text_column)) as results:
        _publish(results, results.drop("record"), topic, rejected_path)


def _publish(
    validated: DataFrame, diagnostics: DataFrame, topic: Topic, rejected_path: str
) -> None:
    """Publish the accepted records to the topic, and append the rejected rows of `diagnostics` to `rejected_path`."""
    run_concurrently(
        validated.sparkSession,
        lambda: diagnostics.filter(~validation.is_accepted())
        .write.mode("append")
        .parquet(rejected_path),
        lambda: topic.publish(
            encode_messages(validation.get_accepted_records(validated))
        ),
    )


def _clear_accepted_text(validated: DataFrame, text_column: str) -> DataFrame:
    return validated.withColumn(
        text_column, F.when(~validation.is_accepted(), F.col(text_column))
    )


def write_validation_results(posts: DataFrame, path: str) -> DataFrame:
    """Validate posts in one pass: write typed records to `accepted=true`, bodies and errors to `accepted=false`."""
    is_accepted = validation.is_accepted()
    results = _clear_accepted_text(
        validation.validate_posts(posts), "body"
    ).withColumns(
        {"accepted": is_accepted, "record": F.when(is_accepted, F.col("record"))}
    )
    return overwrite_table(results, path, partition_by="accepted")
