"""Small-file and directory operations on any file system available to the session: local, HDFS or object store."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Return a random name that is safe to use in paths and SQL identifiers."""
    return uuid.uuid4().hex[:12]


class FileSystem:
    """Minimal Hadoop FileSystem wrapper for metadata operations. It never reads or writes table rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List a directory's sorted entry names, excluding marker and hidden files. Return [] if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        directory, name = posixpath.split(path)
        temp_path = f"{directory}/.{name}.{unique_name()}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Only use this on directories the caller created with a `unique_name`."""
        self._hadoop.delete(self._path(directory), True)
