"""A versioned Parquet table with atomic commits and time travel.

A table is a snapshot directory plus a journal entry that points to it. Replace, upsert and merge write a new snapshot,
while append adds a subdirectory to the current one. A write commits only when a new journal entry references it, so
failed or interrupted writes leave the table unchanged and readers never see a mix of two versions.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from tillstream.operators.merge import (
    EFFECT,
    MergeClause,
    MergeAction,
    compute_merge_effects,
    naming_conflict,
    get_merged_rows,
)
from tillstream.session import create_empty_df, create_small_df, get_compression_codec
from tillstream.sources.files import Feed, stream_files
from tillstream.tables.filesystem import FileSystem, unique_name
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import merge_schemas

# Snapshot directory levels: one directory per write and, in a partitioned table, one subdirectory per partition.
ADDED_IN_VERSION_COLUMN = "added_in_version"
PARTITION_COLUMN = "partition_key"

DATA_FILE_GLOB = "*.parquet"
_SOURCE_FILES_MANIFEST = "source_files.json"

CommitMetadata = Mapping[str, Any] | None


@dataclass(frozen=True, kw_only=True)
class TableVersion:
    """A committed table version: its snapshot, operation details and commit metadata (`notes`).

    An append is staged in the directory named by `incoming` and moved into the snapshot after it commits. Each
    entry in `rewrites` holds the first partition of a rewritten range and the version that rewrote it. Versions
    before `first_readable` have been purged.
    """

    number: int = -1
    operation: str = "none"
    written_at: str = ""
    snapshot: str | None = None
    incoming: str | None = None
    rewrites: Sequence[tuple[int, int]] = ()
    first_readable: int = 0
    schema_json: dict = field(default_factory=StructType().jsonValue)
    total_rows: int = 0
    rows_inserted: int = 0
    rows_updated: int | None = 0
    rows_deleted: int = 0
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema as of this version."""
        return StructType.fromJson(self.schema_json)

    @property
    def condition(self) -> str:
        """The SQL partition filter that selects this version's data within its snapshot."""
        rewrite_filters = (
            f"({PARTITION_COLUMN} < {start_partition} OR {ADDED_IN_VERSION_COLUMN} >= {rewrite_version})"
            for start_partition, rewrite_version in self.rewrites
        )
        return " AND ".join(
            [f"{ADDED_IN_VERSION_COLUMN} <= {self.number}", *rewrite_filters]
        )


class VersionedTable:
    """A versioned table stored in `folder`. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self._files = FileSystem(spark, folder)
        self._journal = Journal(spark, f"{folder}/versions")
        self._own_snapshots: list[str] = []

    def latest(self) -> TableVersion:
        """Return the current version. Its number is -1 if the table has no commits."""
        version = TableVersion(**self._journal.latest() or {})
        self._move_in(version)
        return version

    def versions(self) -> list[TableVersion]:
        """Return all versions, oldest first."""
        return [
            TableVersion(**self._journal.read(version_number))
            for version_number in range(len(self._journal))
        ]

    def latest_note(self, key: str, default: Any = None) -> Any:
        """Return the most recent commit metadata value for `key`, or `default` if no version has it."""
        for version_number in reversed(range(len(self._journal))):
            notes = self._journal.read(version_number)["notes"]
            if key in notes:
                return notes[key]
        return default

    def position(self) -> int:
        """Return the number of commits, which increases whenever the table changes."""
        return len(self._journal)

    def schema(self) -> StructType:
        """Return the schema of the current version."""
        return self.latest().schema

    def row_count(self) -> int:
        """Return the number of rows in the current version."""
        return self.latest().total_rows

    def location(self) -> str:
        """Return the current snapshot directory. Appends do not change this path."""
        return self._data(self.latest().snapshot)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default, using that version's schema."""
        latest = self.latest()
        if version is None:
            return self._scan(latest)
        if not latest.first_readable <= version <= latest.number:
            raise LookupError(
                f"The table in {self.folder} has no version {version}, or it has been purged."
            )
        return self._scan(TableVersion(**self._journal.read(version)))

    def read_last_append(self) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the rows that existed before the last write, and the rows it appended."""
        latest = self.latest()
        previous_df = (
            self.read(latest.number - 1)
            if latest.number
            else create_empty_df(self.spark, latest.schema)
        )
        return previous_df, self.spark.read.schema(latest.schema).parquet(
            self._written_by(latest)
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        feed = Feed(
            name=self.folder,
            format="parquet",
            schema=self.schema().toDDL(),
            pattern=DATA_FILE_GLOB,
        )
        return stream_files(self.spark, feed, self.location(), batch_bytes)

    def loaded_files(self) -> DataFrame:
        """Return the `path` of each source file recorded by an append, with the version that loaded it as `batch_id`."""
        if not self.latest().snapshot:
            return create_empty_df(self.spark, "path string, batch_id bigint")
        manifests_df = self.spark.read.json(
            self.location(),
            f"path string, {ADDED_IN_VERSION_COLUMN} bigint",
            pathGlobFilter=_SOURCE_FILES_MANIFEST,
        )
        return manifests_df.withColumnRenamed(ADDED_IN_VERSION_COLUMN, "batch_id")

    def history(self) -> DataFrame:
        """Return one row per version with its timestamp, operation, row counts and commit metadata."""
        rows = [
            (
                version.number,
                datetime.fromisoformat(version.written_at),
                version.operation,
                version.rows_inserted,
                version.rows_updated,
                version.rows_deleted,
                version.total_rows,
                [(key, str(value)) for key, value in version.notes.items()],
            )
            for version in self.versions()
        ]
        schema = (
            "version bigint, written_at timestamp, operation string, rows_inserted bigint, "
            "rows_updated bigint, rows_deleted bigint, total_rows bigint, notes map<string,string>"
        )
        return create_small_df(self.spark, rows, schema)

    def unused_paths(self, keep_versions: int) -> list[str]:
        """List data directories not referenced by the last `keep_versions` versions, plus those of purged versions.

        The library does not delete them. A retention job can do so while no writes to the table are in progress.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept.")
        retained_versions = self.versions()[self.latest().first_readable :][
            -keep_versions:
        ]
        dir_names = self._files.names_in(f"{self.folder}/data")
        unreferenced_paths = [
            self._data(name)
            for name in dir_names
            if name not in {version.snapshot for version in retained_versions}
        ]
        return unreferenced_paths + (
            self._rewritten_partitions(retained_versions[0])
            if retained_versions
            else []
        )

    def create_if_missing(self) -> None:
        """Create the table with an empty schema if it does not exist. The first append defines its columns."""
        if not self.position():
            self._commit(TableVersion(), "create", StructType(), None)

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata = None,
        partition_by: Column | None = None,
    ) -> TableVersion:
        """Overwrite the table's data and schema. `df` may read from this same table.

        If `partition_by` is given, it is added as `PARTITION_COLUMN` and the table is partitioned by that column.
        """
        if partition_by is not None:
            df = df.withColumn(PARTITION_COLUMN, partition_by)
        base = self.latest()
        return self._replace(
            base, "replace" if self.position() else "create", df, notes
        )

    def purge(self, df: DataFrame, notes: CommitMetadata = None) -> TableVersion:
        """Overwrite the table and make all earlier versions unreadable in a single commit.

        Earlier snapshots written by this instance are deleted immediately. Any others are listed by `unused_paths`.
        """
        base = self.latest()
        stale_snapshots = list(self._own_snapshots)
        version = self._replace(
            base, "purge", df, notes, first_readable=base.number + 1
        )
        for snapshot in stale_snapshots:
            self._files.remove(self._data(snapshot))
        return version

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata = None,
        source_files: Sequence[str] = (),
    ) -> TableVersion:
        """Append rows. New columns are null in existing rows; type changes are rejected before writing.

        A manifest of `source_files` is stored alongside the data, so both are committed atomically.
        """
        base, staging_name = self.latest(), unique_name()
        schema = merge_schemas(base.schema, df.schema)
        rows_written = self._write(df, self._data(staging_name))
        if source_files:
            manifest = "".join(
                json.dumps({"path": path}) + "\n" for path in source_files
            )
            self._files.write_text(
                f"{self._data(staging_name)}/{_SOURCE_FILES_MANIFEST}", manifest
            )
        counts = {
            "total_rows": base.total_rows + rows_written,
            "rows_inserted": rows_written,
        }
        return self._commit(
            base,
            "append",
            schema,
            notes,
            **self._extending(base, staging_name),
            **counts,
        )

    def rewrite_from(
        self, start_partition: int, df: DataFrame, notes: CommitMetadata = None
    ) -> TableVersion:
        """Overwrite all partitions from `start_partition` onward. Rows in `df` for earlier partitions are appended."""
        base, staging_name = self.latest(), unique_name()
        schema = merge_schemas(base.schema, df.schema)
        rows_replaced = (
            self._scan(base).filter(col(PARTITION_COLUMN) >= start_partition).count()
            if base.total_rows
            else 0
        )
        net_rows_added = self._write(df, self._data(staging_name)) - rows_replaced
        rewrites = [
            *(rewrite for rewrite in base.rewrites if rewrite[0] < start_partition),
            (start_partition, base.number + 1),
        ]
        state = self._extending(base, staging_name) | {
            "rewrites": rewrites,
            "total_rows": base.total_rows + net_rows_added,
        }
        return self._commit(
            base,
            "upsert",
            schema,
            notes,
            rows_inserted=net_rows_added,
            rows_updated=None,
            **state,
        )

    def upsert(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata = None,
    ) -> TableVersion:
        """Upsert rows in one pass. `combine` transforms the union of existing and new rows into the next snapshot."""
        base = self.latest()
        result_df = combine(
            self._scan(base).unionByName(df, allowMissingColumns=True)
            if base.snapshot
            else df
        )
        schema = merge_schemas(base.schema, result_df.schema)
        state = self._write_snapshot(base, result_df)
        net_rows_added = state["total_rows"] - base.total_rows
        return self._commit(
            base,
            "upsert",
            schema,
            notes,
            rows_inserted=net_rows_added,
            rows_updated=None,
            **state,
        )

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        clauses: Sequence[MergeClause],
        notes: CommitMetadata = None,
    ) -> TableVersion:
        """Apply conditional updates, deletes and inserts in a single commit, or raise `MergeConflictError`."""
        base, observation = self.latest(), Observation()
        effects_df = compute_merge_effects(
            self._scan(base), source_df, keys, clauses
        ).observe(
            observation,
            *(
                count_if(col(EFFECT) == action.value).alias(f"rows_{action}")
                for action in MergeAction
            ),
        )
        with naming_conflict():
            state = self._write_snapshot(base, get_merged_rows(effects_df))
        return self._commit(
            base, "merge", base.schema, notes, **state, **observation.get
        )

    def _replace(
        self,
        base: TableVersion,
        operation: str,
        df: DataFrame,
        notes: CommitMetadata,
        **state,
    ) -> TableVersion:
        state |= self._write_snapshot(base, df)
        counts = {"rows_inserted": state["total_rows"], "rows_deleted": base.total_rows}
        return self._commit(base, operation, df.schema, notes, **state, **counts)

    def _data(self, name: str) -> str:
        return f"{self.folder}/data/{name}"

    def _written_by(self, version: TableVersion) -> str:
        return (
            f"{self._data(version.snapshot)}/{ADDED_IN_VERSION_COLUMN}={version.number}"
        )

    def _scan(self, version: TableVersion) -> DataFrame:
        if not version.snapshot:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(
            version.schema.add(ADDED_IN_VERSION_COLUMN, "long")
        )
        df = reader.parquet(self._data(version.snapshot), pathGlobFilter=DATA_FILE_GLOB)
        return df.filter(version.condition).drop(ADDED_IN_VERSION_COLUMN)

    def _rewritten_partitions(self, version: TableVersion) -> list[str]:
        paths = []
        snapshot_path = self._data(version.snapshot)
        for version_dir in (
            self._files.names_in(snapshot_path) if version.rewrites else ()
        ):
            for partition_dir in self._files.names_in(f"{snapshot_path}/{version_dir}"):
                added_in_version, partition = (
                    int(dir_name.partition("=")[2])
                    for dir_name in (version_dir, partition_dir)
                )
                if any(
                    partition >= start_partition and added_in_version < rewrite_version
                    for start_partition, rewrite_version in version.rewrites
                ):
                    paths.append(f"{snapshot_path}/{version_dir}/{partition_dir}")
        return paths

    def _write_snapshot(self, base: TableVersion, df: DataFrame) -> dict[str, Any]:
        snapshot = unique_name()
        self._own_snapshots.append(snapshot)
        rows_written = self._write(
            df,
            self._written_by(replace(base, snapshot=snapshot, number=base.number + 1)),
        )
        return {"snapshot": snapshot, "total_rows": rows_written}

    def _extending(self, base: TableVersion, staging_name: str) -> dict[str, Any]:
        return {
            "snapshot": base.snapshot or unique_name(),
            "incoming": staging_name,
            "rewrites": base.rewrites,
        }

    def _write(self, df: DataFrame, folder: str) -> int:
        observation = Observation()
        partition_columns = [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []
        output_df = df.hint("rebalance", PARTITION_COLUMN) if partition_columns else df
        writer = output_df.observe(
            observation, count("*").alias("rows")
        ).write.partitionBy(partition_columns)
        writer.parquet(folder, compression=get_compression_codec(self.spark))
        return observation.get["rows"]

    def _commit(
        self,
        base: TableVersion,
        operation: str,
        schema: StructType,
        notes: CommitMetadata,
        **state,
    ) -> TableVersion:
        version = TableVersion(
            number=base.number + 1,
            operation=operation,
            written_at=datetime.now(UTC).isoformat(),
            schema_json=schema.jsonValue(),
            notes=dict(notes or {}),
            **{"first_readable": base.first_readable, **state},
        )
        self._journal.write(version.number, asdict(version))
        self._move_in(version)
        return version

    def _move_in(self, version: TableVersion) -> None:
        """Move staged data into the snapshot. If the writer crashed after committing, the next caller completes the move."""
        if version.incoming and not self._files.exists(
            target := self._written_by(version)
        ):
            self._files.make_folder(self._data(version.snapshot))
            try:
                self._files.move(self._data(version.incoming), target)
            except OSError:
                if not self._files.exists(target):
                    raise
