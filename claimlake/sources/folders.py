"""Directory operations for any file system that Spark supports."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Folder:
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._handle).toString()
        )

    def as_sql(self) -> str:
        """Return the qualified path as an escaped SQL string literal."""
        escaped = self.qualified().path.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._handle)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._handle)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename the directory to `target`, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A uniquely named directory owned by this process. Only owned directories can be deleted."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._handle, True)

    def remove_part(self, path: str) -> None:
        """Delete a subdirectory of this directory. Raises ValueError for any other path."""
        subdir = Folder(self.spark, path).qualified()
        if not subdir.path.startswith(f"{self.qualified().path}/"):
            raise ValueError(f"{path} does not lie in {self.path}")
        self._file_system.delete(subdir._handle, True)

    def keep_until_exit(self) -> OwnedFolder:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._handle)
        return self
