"""Data quality checks for the landing table. Each check deduplicates first, so replays do not affect the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    format_local,
    hour_number,
    hour_start,
    month_of,
    plus_seconds,
)
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.text import message_key, numeric_key
from skyledger.operators.series import (
    filter_with_location_and_time,
    with_weather_family,
)
from skyledger.operators.shuffles import join_skewed
from skyledger.operators.staging import deduplicate_readings
from skyledger.schema import LANDING_COLUMNS, MEASURE_FIELDS, MEASURES
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import overwrite_table


def audit_keys_and_timestamps(landing_df: DataFrame) -> DataFrame:
    """Count rows per location whose message key or local timestamp is inconsistent with the rest of the row."""
    msg_key = F.col("msg_key")
    date_local = F.col("date_local")
    failure_conditions = {
        "null_key": msg_key.isNull(),
        "unstageable_key": msg_key.isNotNull() & numeric_key(msg_key).isNull(),
        "wrong_key": msg_key != message_key(format_local(date_local), "location_id"),
        "wrong_clock": date_local != plus_seconds("date_utc", "utc_offset_seconds"),
        "off_hour": date_local != hour_start(hour_number(date_local)),
    }
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        deduplicate_readings(landing_df)
        .groupBy("location_id")
        .agg(F.count("*").alias("distinct_rows"), *counts)
    )


def find_revision_conflicts(landing_df: DataFrame) -> DataFrame:
    """Return the readings that have multiple versions, and the columns that differ between them."""
    key_cols = ["location_id", "date_local"]
    versions = deduplicate_readings(filter_with_location_and_time(landing_df))
    # Revisions are rare, so find their keys with a cheap count before comparing every column.
    revised_keys = (
        versions.groupBy(key_cols).count().filter(F.col("count") > 1).select(key_cols)
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    def value_range(name: str) -> Column:
        return F.max(finite_or_null(name)) - F.min(finite_or_null(name))

    differing_cols = [
        F.when(has_conflict(name), name)
        for name in LANDING_COLUMNS
        if name not in key_cols
    ]
    return (
        join_skewed(versions, revised_keys, key_cols)
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
            value_range("temperature_2m").alias("temperature_spread"),
            value_range("precipitation").alias("precipitation_spread"),
        )
    )


def profile_measures(landing_df: DataFrame) -> DataFrame:
    """Profile every measure by month: missing values, distinct values, range, mean and standard deviation."""
    wide_df = deduplicate_readings(landing_df).select(
        month_of("date_local").alias("local_month"),
        *[F.col(name).cast("double") for name in MEASURES]
    )
    # Measures have low cardinality, so the histogram is small, and every statistic can be derived from it.
    group_cols = ["local_month", "measure"]
    long_df = wide_df.unpivot("local_month", list(MEASURES), "measure", "value")
    histogram = materialize(long_df.groupBy(*group_cols, "value").count())
    finite_value = finite_or_null("value")
    frequency = F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    finite_count = count_where(finite_value.isNotNull())
    summary = histogram.groupBy(group_cols).agg(
        F.sum(frequency).alias("row_count"),
        count_where(F.isnull("value")).alias("null_count"),
        count_where(F.isnotnull("value") & finite_value.isNull()).alias(
            "nonfinite_count"
        ),
        F.count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("lowest"),
        F.max(finite_value).alias("highest"),
        F.try_divide(F.sum(finite_value * frequency), finite_count).alias("mean"),
    )
    join_key = F.struct(*group_cols).alias("group")
    joined = histogram.select(join_key, "value", "count").join(
        summary.select(join_key, "*"), "group"
    )
    sum_of_squares = F.sum(F.pow(finite_value - F.col("mean"), 2) * frequency)
    return joined.groupBy(summary.columns).agg(
        F.sqrt(F.try_divide(sum_of_squares, finite_count - 1)).alias("std_dev")
    )


def with_rule_violations(landing_df: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Deduplicate the rows and add `broken_rules`, the physical plausibility rules that each row violates.

    Null values violate no rule, and non-finite values violate only 'not_finite'.
    """

    def is_out_of_range(name: str, low: float, high: float) -> Column:
        return ~finite_or_null(name).between(low, high)

    double_cols = [field.name for field in MEASURE_FIELDS if not field.is_integer]
    rules = {
        # Spark orders NaN above infinity.
        "not_finite": F.greatest(*[F.abs(name) for name in double_cols])
        >= float("inf"),
        "temperature": is_out_of_range("temperature_2m", -90, 60),
        "humidity": is_out_of_range("relative_humidity_2m", 0, 100),
        "dew_point": finite_or_null("dew_point_2m") > finite_or_null("temperature_2m"),
        "precipitation": finite_or_null("precipitation") < 0,
        "wind_speed": (finite_or_null("wind_speed_10m") < 0)
        | (finite_or_null("wind_speed_100m") < 0),
        "wind_direction": is_out_of_range("wind_direction_10m", 0, 360)
        | is_out_of_range("wind_direction_100m", 0, 360),
        "is_day": ~F.col("is_day").isin(0, 1),
        "sunshine": is_out_of_range("sunshine_duration", 0, 3600),
        "code": F.isnotnull("weather_code") & F.isnull("family"),
    }
    violations = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    enriched = with_weather_family(deduplicate_readings(landing_df), weather_codes)
    return enriched.select(
        *LANDING_COLUMNS,
        F.array_remove(F.split(violations, ","), "").alias("broken_rules")
    )


def quarantine(landing_df: DataFrame, weather_codes: DataFrame, path: str) -> DataFrame:
    """Write the distinct rows to the `verdict=clean` and `verdict=quarantined` partitions under `path` in one pass.

    Return the number of rows that violate each rule, per location and local timestamp.
    """
    verdict = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantined")
    validated = with_rule_violations(landing_df, weather_codes).withColumn(
        "verdict", verdict
    )
    stored = overwrite_table(validated, path, partition_by="verdict")
    violations = stored.filter(F.col("verdict") == "quarantined").withColumn(
        "rule_name", F.explode("broken_rules")
    )
    return violations.groupBy("location_id", "date_local", "rule_name").agg(
        F.count("*").alias("bad_rows")
    )
