"""A commit log stored as numbered JSON files. Adding an entry is the atomic step that makes new data visible."""

import json

from pyspark.sql import SparkSession

from tillstream.tables.filesystem import FileSystem


class Journal:
    """Append-only log of immutable entries numbered from 0. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = folder

    def __len__(self) -> int:
        """Return the number of entries, using exponential search to avoid a full directory listing."""
        length, step = 0, 1
        while step:
            if self._files.exists(self._path(length + step - 1)):
                length += step
                step *= 2
            else:
                step //= 2
        return length

    def read(self, index: int) -> dict:
        """Read the entry at the given index."""
        return json.loads(self._files.read_text(self._path(index)))

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return self.read(length - 1) if length else None

    def write(self, index: int, entry: dict) -> None:
        """Add an entry. Raise `FileExistsError` if a concurrent writer has already written this index."""
        self._files.write_text(self._path(index), json.dumps(entry))

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:08d}.json"
