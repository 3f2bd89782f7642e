"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system (local, HDFS, object store) for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the path as an encoded URI, matching how Spark scans report file paths."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Iterate over matching paths in reverse name order, fetching each lazily from the JVM."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return (
            matches[index].getPath().toString()
            for index in reversed(range(len(matches)))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` rather than overwriting the target."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(FileSystem):
    """A new, randomly named folder under ``parent``. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def keep_until_exit(self) -> None:
        """Create the folder and mark it for deletion on application exit."""
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))
