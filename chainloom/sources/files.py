"""File utilities for any Hadoop-compatible file system."""

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# A table within both of these limits can be broadcast.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
SMALL_TABLE_ROWS = 2_000_000

# Tables up to this size, such as whitelists, skip the row count check to avoid a Spark job.
TINY_TABLE_BYTES = 128 * 1024


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    sc = spark.sparkContext
    jvm_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


class RemotePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._fs, self._path = hadoop_path(spark, path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def any_child(self) -> str | None:
        """Return one entry name without listing the whole directory, or None if it is empty."""
        entries = self._fs.listStatusIterator(self._path)
        return entries.next().getPath().getName() if entries.hasNext() else None

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "RemotePath") -> None:
        """Rename this file to ``target``, failing if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")


def has_small_files(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> bool:
    """Return whether ``df`` is file-backed and its input files total at most ``max_bytes``."""
    total_bytes = 0
    # Iterate over the JVM array to avoid fetching all of a large table's file names into Python.
    for file in df._jdf.inputFiles():
        total_bytes += RemotePath(df.sparkSession, unquote(file)).size()
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0


def is_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Files can be highly compressed, so the row count matters as well as the file size.
    """
    if has_small_files(df, TINY_TABLE_BYTES):
        return True
    return has_small_files(df) and df.count() <= max_rows
