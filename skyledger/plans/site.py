"""Storage locations for a deployment's topic, tables and files."""

import hashlib
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from skyledger.schema import LANDING_SCHEMA
from skyledger.sources.files import SharedPath
from skyledger.sources.load_table import AppendTable, LoadPartitionedTable
from skyledger.sources.scratch import create_scratch_dir
from skyledger.sources.topic import ParquetTopic, Topic
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Site:
    """The pipeline's sinks. Use `dataclasses.replace` to swap in Kafka or a database."""

    root: str
    topic: Topic
    landing: AppendTable
    warehouse: Warehouse

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> "Site":
        """Create a file-backed site under `root`, or in a new scratch directory that lasts until the application ends.

        The default namespace is unique to the site to avoid table name collisions. An explicit namespace outlives a
        temporary site, so in that case its tables are stored in the catalog's default location.
        """
        use_catalog_location = namespace is not None and root is None
        root = root or create_scratch_dir(spark)
        if not urlsplit(root).scheme:
            # The catalog would resolve a relative path against its own warehouse directory.
            root = SharedPath(spark, root).absolute()
        default_namespace = f"weather_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        return cls(
            root,
            ParquetTopic(f"{root}/topic"),
            LoadPartitionedTable(f"{root}/landing", LANDING_SCHEMA),
            Warehouse(
                namespace or default_namespace,
                None if use_catalog_location else f"{root}/warehouse",
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
