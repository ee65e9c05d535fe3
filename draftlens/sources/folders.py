"""Directory operations via the Hadoop FileSystem API, for any file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._hadoop_path(f"{self.path}/{name}"))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._root).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def move_to(self, name: str, target: Folder) -> None:
        """Move the entry ``name`` to another directory on the same file system."""
        source = f"{self.path}/{name}"
        destination = f"{target.path}/{name}"
        if not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(destination)
        ):
            raise OSError(f"Could not move {source} to {destination}.")
