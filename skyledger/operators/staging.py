"""Deduplication and type casting from the landing table to the warehouse staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_to_null
from skyledger.functions.text import numeric_key
from skyledger.operators.shuffles import aggregate_mostly_unique
from skyledger.schema import EXTERNAL_COLUMN_NAMES, LANDING_COLUMNS, STAGING_SCHEMA


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename external columns, such as `date_UTC` and `key`, to their internal names. Other columns are unchanged."""
    return df.withColumnsRenamed(
        {
            external: internal
            for internal, external in EXTERNAL_COLUMN_NAMES.items()
            if internal not in df.columns
        }
    )


def deduplicate_readings(landing_df: DataFrame) -> DataFrame:
    """Remove duplicates across all 22 columns. Revisions differ in some column, so they are kept with the original."""
    return aggregate_mostly_unique(landing_df, LANDING_COLUMNS)


def count_copies(landing_df: DataFrame) -> DataFrame:
    """Return the distinct readings with their occurrence count in `copies`."""
    return aggregate_mostly_unique(
        landing_df, LANDING_COLUMNS, F.count("*").alias("copies")
    )


def with_staging_types(landing_df: DataFrame) -> DataFrame:
    """Cast to the staging schema: a numeric key, 64-bit integers, and null instead of NaN."""
    cleaned_cols = {
        name: nan_to_null(name)
        for name, dtype in landing_df.dtypes
        if dtype == "double"
    }
    return landing_df.withColumns(
        {**cleaned_cols, "msg_key": numeric_key("msg_key")}
    ).to(STAGING_SCHEMA)


def to_staging(landing_df: DataFrame) -> DataFrame:
    """Deduplicate, then cast to the staging schema. Rows that only become identical after casting are all kept."""
    return with_staging_types(deduplicate_readings(landing_df))
