"""Idempotent batch ingestion that loads each file exactly once.

Files are identified by their full path. An interrupted append commits nothing, so the load is safe to rerun.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.sources.files import (
    FILES_PER_PAGE,
    Feed,
    list_files,
    paginate,
    read_files,
)
from tillstream.tables.versioned import TableVersion, VersionedTable


@dataclass(frozen=True)
class LoadResult:
    """The result of a `load_new_files` call."""

    versions: list[TableVersion]
    total_rows: int

    @property
    def rows_inserted(self) -> int:
        """The number of rows inserted, or zero if there were no new files."""
        return sum(version.rows_inserted for version in self.versions)


def load_new_files(
    table: VersionedTable,
    feed: Feed,
    folder: str,
    files_per_version: int = FILES_PER_PAGE,
) -> LoadResult:
    """Append the feed's files under `folder` that have not yet been loaded into the table.

    Creates the table if needed, using the schema of the files. Later files may add columns. A large
    backlog is split into several versions, and committed versions are kept if the load is interrupted.
    """
    versions = list(
        load_listed_files(
            table, feed, list_files(table.spark, feed, folder), files_per_version
        )
    )
    return LoadResult(versions, table.row_count())


def load_listed_files(
    table: VersionedTable,
    feed: Feed,
    files_df: DataFrame,
    files_per_version: int = FILES_PER_PAGE,
) -> Iterator[TableVersion]:
    """Append the listed files that have not yet been loaded, yielding each table version as it is committed."""
    table.create_if_missing()
    for page in paginate(
        files_df.join(table.loaded_files(), "path", "left_anti"), files_per_version
    ):
        paths = [file.path for file in page]
        yield table.append(read_files(table.spark, feed, paths), source_files=paths)
