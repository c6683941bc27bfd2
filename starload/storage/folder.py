"""Access to small files on shared cluster storage, using Spark's Hadoop configuration."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def empty_files(self) -> list[tuple[str, int]]:
        """Treat the location as a glob and list the matching zero-byte files, which Spark skips.

        Return (path, modification time in epoch milliseconds) tuples.
        """
        return [
            (status.getPath().toString(), status.getModificationTime())
            for status in self._files.globStatus(self._root) or []
            if not status.getLen()
            and status.isFile()
            and status.getPath().getName()[0] not in "._"
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def read(self, name: str) -> str:
        with closing(self._files.open(self._path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically, raising `FileExistsError` if it already exists.

        Concurrent writes are reliably detected only where rename never overwrites, as on HDFS.
        """
        temp_path = self._path(self._root, f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self.has(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self._root.toString()}/{name}")


class TemporaryFolder(Folder):
    """A randomly named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/temporary-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def hand_over(self, name: str, destination: str) -> None:
        """Move a subfolder to a permanent path, which must be unused and on this file system."""
        target = self._path(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(self._root, name), target):
            raise OSError(f"{self.location}/{name} can't be moved to {destination}")

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
