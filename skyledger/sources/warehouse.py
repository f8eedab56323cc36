"""Tables and views in one namespace of the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import SharedPath

_SNAPSHOTS = ("first", "second")


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace, such as `weather` or `lake.weather`.

    If `folder` is set, each table is stored in a subdirectory named after it, so it can be read and rebuilt even when
    it is no longer in the session catalog. Otherwise, tables are stored in the namespace's location. `table_format`
    and `options` select another table format or a warehouse connector.
    """

    namespace: str
    folder: str | None = None
    table_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def qualified(self, name: str) -> str:
        """Return the quoted, fully qualified name of a table or view, for use in SQL."""
        return _quote_identifier(f"{self.namespace}.{name}")

    def has_table(self, spark: SparkSession, name: str) -> bool:
        return self._is_listed(spark, name) or bool(self._noted_snapshot(spark, name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table or view without modifying the catalog or any files."""
        if not self._is_listed(spark, name) and (
            snapshot := self._noted_snapshot(spark, name)
        ):
            return spark.read.options(**self.options).load(
                f"{self._home(name)}/{snapshot}", self.table_format
            )
        return spark.table(self.qualified(name))

    def replace_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with `df` and return the new table.

        Data is written to a staging table that is swapped in only after the write completes, so a failed load leaves
        the existing table intact. Writes alternate between two snapshot directories.
        """
        spark = df.sparkSession
        table = self.qualified(name)
        staging_table = self.qualified(f"{name}__next")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)}{self._location_clause()}"
        )
        if not self.folder and (
            location := spark.catalog.getDatabase(
                _quote_identifier(self.namespace)
            ).locationUri
        ):
            return replace(self, folder=location).replace_table(name, df, partition_by)
        writer = df.write.options(partitionOverwriteMode="static", **self.options)
        if self.folder:
            snapshot = self._spare_snapshot(spark, name)
            path = f"{self._home(name)}/{snapshot}"
            SharedPath(spark, path).require_earlier_output(
                self.table_format, partition_by
            )
            writer = writer.option("path", path)
        writer.saveAsTable(staging_table, self.table_format, "overwrite", partition_by)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        if self.folder:
            self._note(spark, name).write_text(snapshot)
        return spark.table(table)

    def replace_view(self, spark: SparkSession, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it. The view stays current when its source tables are replaced."""
        spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return spark.table(self.qualified(name))

    def _is_listed(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.qualified(name))

    def _home(self, name: str) -> str:
        return f"{self.folder}/{name}.snapshots"

    def _note(self, spark: SparkSession, name: str) -> SharedPath:
        return SharedPath(spark, f"{self._home(name)}/_current")

    def _noted_snapshot(self, spark: SparkSession, name: str) -> str:
        return self._note(spark, name).read_text() if self.folder else ""

    def _spare_snapshot(self, spark: SparkSession, name: str) -> str:
        """Return the inactive snapshot. After an interrupted run, the `_current` pointer may lag the catalog."""
        active_snapshot = self._noted_snapshot(spark, name)
        if self._is_listed(spark, name):
            metadata = spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
            ).collect()
            active_snapshot = {row.col_name: row.data_type for row in metadata}.get(
                "Location", ""
            )
        return _SNAPSHOTS[active_snapshot.endswith(_SNAPSHOTS[0])]

    def _location_clause(self) -> str:
        if not self.folder:
            return ""
        escaped = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        return f" LOCATION '{escaped}'"


def _quote_identifier(dotted_name: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in dotted_name.split(".")
    )
