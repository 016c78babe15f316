"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def entries(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string; a JVM call per entry would be slow for large directories.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\n"))
        return sorted(name for name in names if name and name[0] not in "_.")

    def create_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new file to this directory."""
        staging_path = StagingPath(self)
        stream = self._fs.create(staging_path._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_path.publish(name)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingPath(Location):
    """A unique temporary path that the current run writes to, then publishes or discards.

    Staging paths are the only paths that the library ever deletes.
    """

    def __init__(self, folder: Location, prefix: str = "_draft_"):
        super().__init__(folder.spark, f"{folder.path}/{prefix}{uuid4().hex}")
        self._folder = folder

    def publish(self, name: str) -> None:
        """Publish as ``name`` with a single rename, never overwriting an existing path."""
        target = self._folder / name
        if target.exists():
            self.discard()
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
