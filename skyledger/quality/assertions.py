"""Uniqueness, completeness and referential integrity tests. Each test is a DataFrame of failing rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import marts
from skyledger.operators.shuffles import aggregate_mostly_unique
from skyledger.operators.staging import deduplicate_readings
from skyledger.schema import LOCATION_ATTRIBUTES
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import overwrite_table


def find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys that occur more than once, with their `count`. Null is treated as a regular key value."""
    return aggregate_mostly_unique(df, key_cols, F.count("*").alias("count")).filter(
        F.col("count") > 1
    )


def find_null_or_empty(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null or an empty string."""
    is_string = dict(df.dtypes)[column] == "string"
    return df.filter(F.isnull(F.nullif(column, F.lit("")) if is_string else column))


def find_orphans(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Return the child rows with no matching parent. Null join keys never match."""
    return child_df.join(parent_df, join_key, "left_anti")


def build_warehouse_tests(landing_df: DataFrame) -> dict[str, DataFrame]:
    """Build the tests for staging and the three models, by name. Keys are compared as strings, before casting."""
    required_cols = [
        "msg_key",
        "location_id",
        "date_local",
        "temperature_2m",
        "apparent_temperature",
        "precipitation",
    ]
    staging = materialize(
        deduplicate_readings(landing_df).select(*required_cols, *LOCATION_ATTRIBUTES)
    )
    locations = materialize(marts.build_location_model(staging))
    daily = materialize(marts.build_daily_model(staging))
    # The fact view repeats each daily row once per matching location row, so its grain is testable without building it.
    duplicate_location_ids = find_duplicate_keys(
        locations.dropna(subset="location_id"), "location_id"
    )
    return {
        "staging_key_unique": find_duplicate_keys(
            staging.dropna(subset="msg_key"), "msg_key"
        ),
        "staging_location_filled": find_null_or_empty(staging, "location_id"),
        "staging_date_filled": find_null_or_empty(staging, "date_local"),
        "cities_id_unique": duplicate_location_ids,
        "cities_name_filled": find_null_or_empty(locations, "city"),
        "daily_has_city": find_orphans(daily, locations, "location_id"),
        "fact_grain_unique": daily.join(duplicate_location_ids, "location_id").select(
            *marts.DAILY_KEY, "count"
        ),
    }


def run_tests(tests: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the failing rows as JSON, partitioned by test name, and return one pass/fail result per test."""
    failure_dfs = [
        df.select(
            F.lit(name).alias("test_name"), F.to_json(F.struct("*")).alias("failure")
        )
        for name, df in tests.items()
    ]
    failures = overwrite_table(
        reduce(DataFrame.unionByName, failure_dfs), path, partition_by="test_name"
    )
    # Add one placeholder row per test so that tests without failures still appear in the result.
    placeholders = failures.sparkSession.range(1).select(
        F.explode(F.lit(list(tests))).alias("test_name")
    )
    padded_failures = failures.select("test_name").unionByName(placeholders)
    counts = padded_failures.groupBy("test_name").agg(
        (F.count("*") - 1).alias("failures")
    )
    return counts.withColumn("passed", F.col("failures") == 0)
