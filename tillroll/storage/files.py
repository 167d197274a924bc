"""File system operations that complement Spark's readers and writers. None of them deletes data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Writer options for hand-editable files. On a mounted file system, Hadoop would otherwise write a checksum sidecar
# for each file and refuse to read the file once it has been edited.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class HadoopFileSystem:
    """Wrapper for the Hadoop file system (local, HDFS, object store) that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> str:
        """Return a version string, based on modification time and size, that changes when the file is rewritten."""
        status = self._system.getFileStatus(self._path(path))
        return f"{status.getModificationTime()}-{status.getLen()}"

    def file_count(self, folder: str) -> int:
        """Count the files in a directory recursively."""
        return (
            self._system.getContentSummary(self._path(folder)).getFileCount()
            if self.exists(folder)
            else 0
        )

    def entry_count(self, folder: str) -> int:
        """Count the files and subdirectories directly in a directory."""
        return (
            len(self._system.listStatus(self._path(folder)))
            if self.exists(folder)
            else 0
        )

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, excluding dotfiles, or an empty list if ``folder`` is missing."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder), self._filter(pattern))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith("."))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if ``target`` exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Fails if the file exists."""
        staging_path = self._path(
            self._path(path).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(staging_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path.toString(), path)


@contextmanager
def published(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory path that is renamed to ``target`` only if the block succeeds.

    An existing ``target`` is backed up under a sequential number in the sibling directory ``previous``.
    """
    filesystem = HadoopFileSystem(spark, target)
    parent = filesystem.qualified(target).rpartition("/")[0]
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    if filesystem.exists(target):
        backup_no = max(map(int, filesystem.names(f"{parent}/previous")), default=0) + 1
        filesystem.move(target, f"{parent}/previous/{backup_no:06d}")
    filesystem.move(staging_path, target)
