"""Manage small control files on the file system configured for the Spark session."""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self._created: set[str] = set()

    @property
    def location(self) -> tuple[str, str, str]:
        """The folder's scheme, authority and absolute path."""
        uri = self._root.toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._path(name))

    def has_files(self) -> bool:
        """Return whether the folder or any subfolder contains a file."""
        return self.exists() and self._files.listFiles(self._root, True).hasNext()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [self._name(status) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or ``None``."""
        matches = self._glob(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Write a new file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        try:
            stream = self._files.create(self._path(name), False)
        except Py4JJavaError as error:
            if self.exists(name):
                raise FileExistsError(self._path(name).toString()) from error
            raise
        self._created.add(name)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Move a path with a single rename, or raise ``FileExistsError`` if the target exists."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if self.exists(target) or not self._files.rename(self._path(name), destination):
            raise FileExistsError(destination.toString())

    def modified_at(self, name: str) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._path(name)).getModificationTime() / 1000

    def touch(self, name: str) -> None:
        """Set the file's modification time to now."""
        self._files.setTimes(self._path(name), int(time.time() * 1000), -1)

    def remove_created(self, name: str) -> None:
        """Delete a file created by this instance. Raise ``KeyError`` for any other name."""
        self._created.remove(name)
        self._files.delete(self._path(name), False)

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return self._root.toUri().relativize(status.getPath().toUri()).getPath()
