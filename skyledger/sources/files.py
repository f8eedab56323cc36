"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on storage shared by all cluster nodes."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        return [paths[i].getName() for i in range(len(paths))]

    def require_only(self, is_previous_output: Callable[[str], bool]) -> None:
        """Raise FileExistsError if overwriting this directory would delete anything other than previous output."""
        for name in self.child_names():
            if not is_previous_output(name):
                raise FileExistsError(
                    f"{self._path.toString()} is not an earlier output: it holds {name}."
                )

    def require_earlier_output(
        self, file_format: str, partition_by: str | None = None
    ) -> None:
        """Raise FileExistsError if this directory has anything but Spark output with this format and partitioning."""

        def is_previous_output(name: str) -> bool:
            if name.startswith("part-"):
                return f".{file_format}" in name
            return name in ("_SUCCESS", "_temporary") or name.startswith(
                (f"{partition_by}=", ".spark-staging-")
            )

        self.require_only(is_previous_output)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the number of files in this directory and their total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def overwrite_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Overwrite previous output of the same format and partitioning. Fail if `path` contains anything else."""
    SharedPath(rows.sparkSession, path).require_earlier_output(
        file_format, partition_by
    )
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.save(path, file_format, mode="overwrite", partitionBy=partition_by)
