"""An append-only table with exactly-once semantics for each load."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.files import overwrite_files
from skyledger.sources.tables import read_if_present


class AppendTable(Protocol):
    """A table populated by incremental loads, such as streaming micro-batches."""

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows. A retried load reuses the same `load_id`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows from all loads."""


@dataclass(frozen=True)
class LoadPartitionedTable:
    """A Parquet table partitioned by load ID. Rewriting a load overwrites its partition, so retries are idempotent."""

    path: str
    schema: StructType | str

    def append(self, df: DataFrame, load_id: str) -> None:
        overwrite_files(df, self._load_path(load_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_if_present(spark, self.path, self.schema).drop("load_id")

    def read_load(self, spark: SparkSession, load_id: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._load_path(load_id))

    def _load_path(self, load_id: str) -> str:
        return f"{self.path}/load_id={load_id}"
