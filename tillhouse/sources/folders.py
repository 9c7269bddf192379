"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tillhouse.session import new_run_dir


@dataclass(frozen=True)
class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(self.spark, self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def absolute(self) -> HadoopPath:
        """Return the absolute form of this path."""
        fs, path = self._resolve()
        return (
            self
            if path.isAbsolute()
            else HadoopPath(self.spark, fs.makeQualified(path).toString())
        )

    def glob(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match a glob pattern, sorted by name."""
        fs, path = (self / pattern)._resolve()
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(entries).mkString("\n")
        depth = len(pattern.split("/"))
        return [
            self / "/".join(entry.split("/")[-depth:])
            for entry in sorted(listing.splitlines())
        ]

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def create(self) -> HadoopPath:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"Could not create {self.path}")
        return self

    def rename(self, target: HadoopPath) -> None:
        """Move the directory to `target`, which must not exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        target.parent.create()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` objects for this path."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[HadoopPath]:
    """Create a unique temporary directory under the shared directory and delete it on exit."""
    temp_dir = HadoopPath(spark, new_run_dir(spark)).create()
    try:
        yield temp_dir
    finally:
        fs, path = temp_dir._resolve()
        fs.delete(path, True)
