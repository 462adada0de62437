"""File listing and small-file I/O through the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a shared file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(str(location))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._system.makeQualified(path).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._to_path(self.path(relative_path)))

    def make(self, relative_path: str = "") -> None:
        self._system.mkdirs(self._to_path(self.path(relative_path)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob pattern."""
        return sorted(self.sizes(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a Hadoop glob pattern, keyed by relative path."""
        statuses = self._system.globStatus(self._to_path(self.path(pattern))) or []
        return {
            status.getPath().toString().removeprefix(self.path("")): status.getLen()
            for status in statuses
        }

    def total_size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(
            self._to_path(self.path(relative_path))
        ).getLength()

    def rename(self, old_path: str, new_path: str) -> None:
        """Rename a file. Never overwrites an existing file."""
        source = self._to_path(self.path(old_path))
        target = self._to_path(self.path(new_path))
        if self.exists(new_path) or not self._system.rename(source, target):
            raise FileExistsError(self.path(new_path))

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._to_path(self.path(relative_path)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._to_path(self.path(temp_path)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/cupel-{uuid.uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._to_path(self.location))

    def close(self) -> None:
        self._system.delete(self._to_path(self.location), True)
        self._system.cancelDeleteOnExit(self._to_path(self.location))
