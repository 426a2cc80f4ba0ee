"""Folder operations on any file system that the session can read tables from."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def entry_count(self) -> int:
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or [] if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Lazily yield the name, size and modification time of each file."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def publish_as(self, target: "Folder") -> None:
        """Publish this folder atomically by renaming it to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


class TemporaryFolder(Folder):
    """A new folder with a random name, which is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately. Only temporary folders support deletion."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
