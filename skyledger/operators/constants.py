"""Collect scalar aggregates for use as literals in later queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_as_literals(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Eagerly compute aggregates and return them as literals, which Spark can push down into a scan.

    Values are collected as strings, so timestamps are not shifted by a time zone or limited to Python's year range.
    """
    aggregated = df.agg(
        *[aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)]
    )
    string_values = aggregated.select(
        [F.col(name).cast("string") for name in aggregated.columns]
    ).first()
    return [
        F.lit(value).cast(field.dataType)
        for value, field in zip(string_values, aggregated.schema)
    ]
