"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import SharedPath
from skyledger.sources.tables import overwrite_table


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may do without the setting.

    Its executors share the machine, so there the machine's temporary folder serves.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{shared_root(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"
    SharedPath(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, or under a new scratch directory if none is given."""
    return f"{output_dir or create_scratch_dir(spark)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage, makes generated IDs stable, and gives the optimizer accurate size statistics. Joins
    therefore broadcast the result only if it really is small, and otherwise use a shuffle Spark can split for skew.
    """
    return overwrite_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across writes and unpersist them on exit. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
