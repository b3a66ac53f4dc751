"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any later job."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> Iterator[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return (
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        )

    def read_text(self) -> str:
        """Read the full contents of a control file, such as a batch date or a commit record."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a control file, which must not already exist."""
        parent_dir = self._path.getParent().toString()
        temp_file = Location(self._spark, f"{parent_dir}/.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self.path)

    def rename(self, path: str) -> None:
        """Rename this file or directory to ``path``, which must not already exist."""
        target = Location(self._spark, path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(path)


class TemporaryFolder(Location):
    """A temporary directory with a unique random name. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now rather than when the application exits."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
