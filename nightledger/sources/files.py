"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI; a catalog would resolve a relative path differently."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def touch(self) -> None:
        """Create an empty file, raising an error if it already exists."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this run for deletion when the application ends."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def remove_now(self) -> None:
        """Recursively delete a scratch directory created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
