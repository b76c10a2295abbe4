"""Warehouse dataset types. A dataset defines a table's contents independently of its storage location."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import TYPE_CHECKING, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, when
from pyspark.sql.types import StructType

from tillstream.functions.text import quoted
from tillstream.operators.cdc import (
    DELETED,
    ChangeSpec,
    full_history,
    latest_state,
    mark_deletes,
    drop_tombstones,
)
from tillstream.operators.keyed import add_up
from tillstream.operators.quality import (
    Action,
    Rule,
    enforce_rules,
    passes_drop_rules,
    split_quarantine,
    violates_fail_rule,
)
from tillstream.session import create_empty_df
from tillstream.sources.files import (
    Feed,
    paginate,
    read_files,
    source_file,
    source_landed_at,
    source_wave,
    stream_files,
    stream_paths,
)
from tillstream.sources.json_lines import parse_json_lines
from tillstream.sources.load_once import load_listed_files
from tillstream.streaming.append_table import AppendTable
from tillstream.streaming.joins import append_stream_join
from tillstream.streaming.keyed import update_history, update_state
from tillstream.streaming.runs import (
    Batch,
    write_stream_to_table,
    list_processed_files,
    validated,
)
from tillstream.streaming.schemas import infer_json_kinds, load_or_infer
from tillstream.tables.versioned import CommitMetadata, TableVersion, VersionedTable

if TYPE_CHECKING:
    from tillstream.warehouse.store import Warehouse

Table = AppendTable | VersionedTable

RELEASED = "__RELEASED"


@dataclass(frozen=True, kw_only=True, eq=False)
class Dataset(ABC):
    """A named table in a layer. A `protected` table keeps its data and checkpoint during a full refresh."""

    storage: ClassVar[type[Table]] = VersionedTable
    # Name of a boolean column flagging rows that are stored but filtered out on read.
    hide_where: ClassVar[str | None] = None

    layer: str
    name: str
    comment: str
    protected: bool = False

    @property
    def upstream(self) -> Sequence[Dataset]:
        """The datasets that must be refreshed before this one."""
        return ()

    @property
    def properties(self) -> dict[str, str]:
        """The table's properties in the catalog."""
        return {"quality": self.layer, "reset_allowed": str(not self.protected).lower()}

    @abstractmethod
    def update(self, warehouse: Warehouse, table: Table) -> Iterable[Batch]:
        """Update `table` lazily as the result is iterated, yielding each batch as it commits."""

    def recompute(self, warehouse: Warehouse) -> DataFrame:
        """Recompute the dataset with a single batch query over the stored upstream tables, if supported."""
        raise TypeError(f"{self.name} cannot be recomputed from other tables.")


@dataclass(frozen=True, kw_only=True, eq=False)
class RawTable(Dataset):
    """A streaming table of unmodified feed records, with ingestion time and source file name, wave and landing time.

    If the feed declares no schema, one is inferred and persisted on the first run that finds files.
    """

    storage = AppendTable

    feed: Feed
    time_column: str = "processing_time"
    file_column: str = "source_file"

    def update(self, warehouse: Warehouse, table: Table) -> Iterator[Batch]:
        for source_path in warehouse.landing_sources(self.feed):
            yield from self._take(warehouse, table, source_path)

    def loaded_files(self, table: Table) -> DataFrame:
        """Return the `path` and `batch_id` of every file ingested into the table."""
        return list_processed_files(table.spark, table.checkpoint)

    def _take(
        self, warehouse: Warehouse, table: Table, source_path: str
    ) -> Iterator[Batch]:
        spark = warehouse.spark
        landing_dir = warehouse.landing_folder(self.feed)

        def infer_schema() -> str:
            return read_files(spark, self.feed, [landing_dir]).schema.toDDL()

        if schema := self.feed.schema or load_or_infer(
            spark, f"{table.folder}/feed_schema", infer_schema
        ):
            stream_df = stream_files(
                spark,
                replace(self.feed, schema=schema),
                source_path,
                warehouse.batch_bytes,
            )
            yield from self._append(table, stream_df.withColumns(self._lineage()))

    def _append(self, table: AppendTable, stream_df: DataFrame) -> Iterator[Batch]:
        return table.append(stream_df)

    def _lineage(self) -> dict[str, Column]:
        return {
            self.time_column: current_timestamp(),
            self.file_column: source_file(),
            "source_wave": source_wave(),
            "source_landed_at": source_landed_at(),
        }


@dataclass(frozen=True, kw_only=True, eq=False)
class PurgeableTable(RawTable):
    """A raw table that can be rewritten to purge personal data without losing its streaming checkpoint."""

    storage = VersionedTable

    def _append(self, table: VersionedTable, stream_df: DataFrame) -> Iterator[Batch]:
        yield from write_stream_to_table(stream_df, table, table.append)
        _ensure_table_schema(table, lambda: stream_df.schema)


@dataclass(frozen=True, kw_only=True, eq=False)
class DriftingTable(RawTable):
    """A raw table with schema evolution for self-describing files, such as Parquet or CSV with a header.

    Spark streams the new file paths, and each batch reads its files with their own schema. The first batch persists
    the schema. Later batches may add columns, but fail if they change the type of an existing column.
    """

    storage = VersionedTable

    def _take(
        self, warehouse: Warehouse, table: VersionedTable, source_path: str
    ) -> Iterator[Batch]:
        def write_batch(files_df: DataFrame, metadata: CommitMetadata) -> None:
            path_pages = ([file.path for file in page] for page in paginate(files_df))
            if dfs := [
                read_files(files_df.sparkSession, self.feed, page, self._lineage())
                for page in path_pages
            ]:
                table.append(
                    reduce(
                        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
                    ),
                    metadata,
                )

        yield from write_stream_to_table(
            stream_paths(
                warehouse.spark, self.feed, source_path, warehouse.batch_bytes
            ),
            table,
            write_batch,
        )
        if self.feed.schema:
            _ensure_table_schema(
                table,
                lambda: read_files(
                    warehouse.spark, self.feed, [], self._lineage()
                ).schema,
            )


@dataclass(frozen=True, kw_only=True, eq=False)
class RescuingTable(RawTable):
    """A raw table for JSON Lines subject to schema drift. The feed must use the text format with a `line` column.

    The schema is fixed to the fields inferred on the first run. Values that do not match it are kept as rescued data.
    """

    def _take(
        self, warehouse: Warehouse, table: AppendTable, source_path: str
    ) -> Iterator[Batch]:
        if field_types := self.saved_fields(warehouse, table):
            lines_df = stream_files(
                warehouse.spark, self.feed, source_path, warehouse.batch_bytes
            )
            yield from table.append(
                parse_json_lines(
                    lines_df.withColumns(self._lineage()), "line", field_types
                )
            )

    def saved_fields(self, warehouse: Warehouse, table: AppendTable) -> dict[str, str]:
        """Return the persisted field types by name. If missing, infer them from the landed files and persist them."""

        def infer_field_types() -> dict[str, str]:
            return infer_json_kinds(
                read_files(
                    warehouse.spark, self.feed, [warehouse.landing_folder(self.feed)]
                ),
                "line",
            )

        return load_or_infer(
            warehouse.spark, f"{table.folder}/feed_schema", infer_field_types
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class LoadOnceTable(Dataset):
    """A table that batch-loads a feed incrementally, skipping files that were already ingested."""

    feed: Feed

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterable[Batch]:
        return map(
            Batch.of,
            load_listed_files(table, self.feed, warehouse.landed_files(self.feed)),
        )

    def loaded_files(self, table: VersionedTable) -> DataFrame:
        """Return the `path` and `batch_id` of every file ingested into the table."""
        return table.loaded_files()


@dataclass(frozen=True, kw_only=True, eq=False)
class FullLoadTable(Dataset):
    """A table fully reloaded from a feed's landing directory on each refresh, with an `ingestion_time` column."""

    feed: Feed

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterable[Batch]:
        df = read_files(
            warehouse.spark, self.feed, [warehouse.landing_folder(self.feed)]
        )
        yield Batch.of(
            table.replace(df.withColumn("ingestion_time", current_timestamp()))
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class RuledTable(Dataset):
    """A table that reads new rows from `source` incrementally and enforces data quality rules on them.

    A fail rule blocks updates until the violating rows are handled. `quarantine` is a table containing only
    the violating rows of the same source, populated by `Warehouse.refresh_or_quarantine`.
    """

    source: Dataset
    quarantine: Dataset | None = None

    @property
    def upstream(self) -> Sequence[Dataset]:
        return (self.source,)

    @abstractmethod
    def lenient(self) -> RuledTable:
        """Return a copy of this dataset with fail rules downgraded to drop rules."""


@dataclass(frozen=True, kw_only=True, eq=False)
class ValidatedTable(RuledTable):
    """A table of source rows transformed by `select` and then validated against `rules`."""

    storage = AppendTable

    select: Callable[[DataFrame], DataFrame]
    rules: Sequence[Rule] = ()

    def update(self, warehouse: Warehouse, table: AppendTable) -> Iterable[Batch]:
        return table.append(
            validated(self.select(warehouse.stream(self.source)), self.rules)
        )

    def recompute(self, warehouse: Warehouse) -> DataFrame:
        return enforce_rules(
            self.select(warehouse.read(self.source)), self.lenient().rules
        )

    def lenient(self) -> ValidatedTable:
        rules = [
            replace(rule, action=Action.DROP) if rule.action == Action.FAIL else rule
            for rule in self.rules
        ]
        return replace(self, rules=rules)


@dataclass(frozen=True, kw_only=True, eq=False)
class DroppedRows(Dataset):
    """Rows rejected by the drop rules of the `validated` table, retained with their `broken_rules` for repair.

    Released rows remain stored in their repaired form, but are filtered out on read.
    """

    hide_where = RELEASED

    validated: ValidatedTable

    @property
    def upstream(self) -> Sequence[Dataset]:
        return self.validated.upstream

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterator[Batch]:
        stream_df = self.validated.select(warehouse.stream(self.validated.source))
        dropped_df = split_quarantine(stream_df, self.validated.rules)[1].withColumn(
            RELEASED, lit(False)
        )
        yield from write_stream_to_table(dropped_df, table, table.append)
        _ensure_table_schema(table, lambda: dropped_df.schema)

    def judge_again(
        self, stored: DataFrame, repair_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repair and revalidate `stored`. Rows that now pass are marked as released; the rest are left unchanged."""
        rules = self.validated.lenient().rules
        row_struct = struct(*map(quoted, stored.columns))
        repaired_df = repair_fn(stored.withColumn("_before", row_struct)).withColumn(
            RELEASED, lit(True)
        )
        return repaired_df.select(
            when(passes_drop_rules(rules), row_struct)
            .otherwise(col("_before"))
            .alias("row")
        ).select("row.*")

    def released(self, stored: DataFrame) -> DataFrame:
        """Return the released rows of `stored`, with the schema of the validated table."""
        return stored.filter(RELEASED).drop(RELEASED, "broken_rules")


@dataclass(frozen=True, kw_only=True, eq=False)
class ChangeTable(RuledTable):
    """The latest state per key of the CDC feed `source` (SCD Type 1), or all versions with `keep_history` (Type 2).

    Changes released from `dropped` are treated as part of the feed.
    """

    hide_where = DELETED

    spec: ChangeSpec
    keep_history: bool = False
    dropped: DroppedRows | None = None

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterator[Batch]:
        changes_df = warehouse.stream(self.source)
        yield from write_stream_to_table(changes_df, table, partial(self.apply, table))
        if not table.position():
            self.apply(table, create_empty_df(table.spark, changes_df.schema))

    def apply(
        self,
        table: VersionedTable,
        changes_df: DataFrame,
        metadata: CommitMetadata = None,
    ) -> TableVersion:
        """Apply a batch of changes idempotently. Batches may arrive out of order."""
        marked_df = mark_deletes(enforce_rules(changes_df, self.spec.rules), self.spec)
        return (update_history if self.keep_history else update_state)(
            table, marked_df, self.spec, metadata
        )

    def recompute(self, warehouse: Warehouse) -> DataFrame:
        changes_df = warehouse.read(self.source)
        if self.dropped and (dropped_table := warehouse.table(self.dropped)).position():
            changes_df = changes_df.unionByName(
                self.dropped.released(dropped_table.read()), allowMissingColumns=True
            )
        marked_df = mark_deletes(
            enforce_rules(changes_df, self.lenient().spec.rules), self.spec
        )
        return drop_tombstones(
            (full_history if self.keep_history else latest_state)(marked_df, self.spec)
        )

    def lenient(self) -> ChangeTable:
        return replace(self, spec=replace(self.spec, if_unplaceable=Action.DROP))


@dataclass(frozen=True, kw_only=True, eq=False)
class MaintainedTable(Dataset):
    """A table maintained by a custom streaming job: `maintain(table, *streams, *lookups)`.

    `streams` are read incrementally, while `lookups` are read in full.
    """

    streams: Sequence[Dataset]
    lookups: Sequence[Dataset] = ()
    maintain: Callable[..., Iterable[Batch]]

    @property
    def upstream(self) -> Sequence[Dataset]:
        return (*self.streams, *self.lookups)

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterable[Batch]:
        return self.maintain(
            table,
            *map(warehouse.stream, self.streams),
            *map(warehouse.read, self.lookups),
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class View(Dataset):
    """The materialized result of `query(*inputs)`."""

    inputs: Sequence[Dataset]
    query: Callable[..., DataFrame]

    @property
    def upstream(self) -> Sequence[Dataset]:
        return self.inputs

    def recompute(self, warehouse: Warehouse) -> DataFrame:
        return self.query(*map(warehouse.read, self.inputs))


@dataclass(frozen=True, kw_only=True, eq=False)
class MaterializedView(View):
    """A view that is fully recomputed whenever one of its inputs has changed."""

    partition_by: Callable[[], Column] | None = None

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterator[Batch]:
        positions = [warehouse.position(dataset) for dataset in self.inputs]
        if None in positions or positions != table.latest_note("input_positions"):
            partition_expr = self.partition_by() if self.partition_by else None
            yield Batch.of(
                table.replace(
                    self.recompute(warehouse),
                    {"input_positions": positions},
                    partition_expr,
                )
            )


@dataclass(frozen=True, kw_only=True, eq=False)
class SummedView(View):
    """Counts and sums over one append-only input, keyed by `grouped_by` and updated incrementally per micro-batch."""

    grouped_by: Sequence[str]

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterator[Batch]:
        (stream_df,) = map(warehouse.stream, self.inputs)
        yield from write_stream_to_table(stream_df, table, partial(self.add, table))
        _ensure_table_schema(table, lambda: self.query(stream_df).schema)

    def add(
        self,
        table: VersionedTable,
        batch_df: DataFrame,
        metadata: CommitMetadata = None,
    ) -> TableVersion:
        """Aggregate a batch of new input rows and add the results to the stored totals."""
        return table.upsert(
            self.query(batch_df), partial(add_up, keys=self.grouped_by), metadata
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class JoinedView(View):
    """An incremental inner join that streams two append-only inputs and appends each new match.

    Previously processed rows are read directly from the inputs' files. `joined_on` lists the equi-join keys, which
    let a batch avoid shuffling earlier rows that it cannot match.
    """

    joined_on: Sequence[str] = ()

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterator[Batch]:
        yield from append_stream_join(
            table,
            *map(warehouse.stream, self.inputs),
            self.query,
            self.joined_on,
            in_place=True,
        )
        _ensure_table_schema(table, lambda: self.recompute(warehouse).schema)


@dataclass(frozen=True, kw_only=True, eq=False)
class ManualTable(Dataset):
    """A table written directly by a job. It cannot be recomputed, so refreshes do not modify it."""

    protected: bool = True

    def update(self, warehouse: Warehouse, table: VersionedTable) -> Iterable[Batch]:
        return []


def quarantine_table(
    name: str, source: Dataset, rules: Sequence[Rule]
) -> ValidatedTable:
    """Define a quarantine table for the unmodified rows of `source` that violate a fail rule."""
    return ValidatedTable(
        layer=source.layer,
        name=name,
        comment=f"Rows of {source.name} that were set aside because they break a fail rule",
        source=source,
        select=lambda df: df.filter(violates_fail_rule(rules)),
    )


def _ensure_table_schema(
    table: VersionedTable, get_schema: Callable[[], StructType]
) -> None:
    """Initialize an empty table with its schema if no batch has been committed, so that consumers can read it."""
    if not table.position():
        table.replace(create_empty_df(table.spark, get_schema()))
