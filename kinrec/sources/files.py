"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UNKNOWN_BYTES = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the largest source table of ``df``, or ``UNKNOWN_BYTES`` if unavailable."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, sc = spark, spark.sparkContext
        self._to_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(str(path))
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, in the form Spark reports for input files."""
        return self._to_path(self.location).toUri().toString()

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._path, name))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, recursively."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self._path, f".draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def rename(self, destination: Folder) -> None:
        """Move the folder to ``destination``, which must be on the same file system and must not exist."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot rename {self.location} to {destination.location}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False) -> None:
        self.path = (
            f"{parent.rstrip('/')}/{'_' if hidden else ''}kinrec-{uuid.uuid4().hex}"
        )
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        """Delete one file or subfolder immediately."""
        self._fs.delete(self._to_path(self._path, name), True)
