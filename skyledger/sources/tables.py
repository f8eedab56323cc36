"""Input tables: Parquet files or directories named `<table>.parquet`, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schema
from skyledger.sources.files import SharedPath, overwrite_files

TABLE_SCHEMAS = {
    "weather_data": schema.LANDING_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "posted_records": schema.POST_SCHEMA,
    "csv_lines": schema.CSV_LINE_SCHEMA,
    "archive_requests": schema.REQUEST_SCHEMA,
    "archive_responses": schema.RESPONSE_SCHEMA,
    "gazetteer": schema.GAZETTEER_SCHEMA,
    "weather_codes": schema.WEATHER_CODE_SCHEMA,
}

# Per-core micro-batch size limit, which bounds each batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hourly readings from the landing table, including replayed and revised records."""
    return read_table(spark, data_dir, "weather_data")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with at least one partition per core, for rows that are expensive to parse or explode."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def repartition_if_needed(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition if the file scan has fewer partitions than cores. Large tables have enough and skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        (df if scan_df is None else scan_df).select().rdd.getNumPartitions()
    )
    return df.repartition(parallelism) if num_partitions < parallelism else df


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table with `df` and return the written table."""
    overwrite_files(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(df: DataFrame, path: str, key: str) -> None:
    """Idempotently append the rows whose key is not already in the Parquet table."""
    existing_df = read_if_present(df.sparkSession, path, df.schema)
    df.join(existing_df, key, "left_anti").write.mode("append").parquet(path)


def read_if_present(
    spark: SparkSession, path: str, table_schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    reader = spark.read.schema(table_schema)
    return (
        reader.parquet(path)
        if SharedPath(spark, path).exists()
        else create_empty_df(spark, table_schema)
    )


def create_empty_df(spark: SparkSession, table_schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune joins and unions that use it."""
    return spark.createDataFrame([], table_schema).limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream, oldest file first."""
    reader = spark.readStream.schema(table_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return repartition_if_needed(
        reader.parquet(f"{parent}{separator}{{{name}}}"),
        read_if_present(spark, path, table_schema),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )
