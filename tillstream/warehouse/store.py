"""Storage layout and refresh orchestration for warehouse tables."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.operators.keyed import add_up
from tillstream.operators.quality import RuleViolation
from tillstream.session import configure_session, create_small_df
from tillstream.sources.files import (
    Feed,
    list_files,
    paths_to_glob,
    paginate,
    read_files,
    stream_files,
)
from tillstream.streaming.runs import Batch
from tillstream.tables.catalog import Catalog, TableMetadata
from tillstream.tables.filesystem import FileSystem, unique_name
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import SchemaConflict
from tillstream.tables.versioned import (
    ADDED_IN_VERSION_COLUMN,
    PARTITION_COLUMN,
    VersionedTable,
)
from tillstream.warehouse.datasets import (
    Dataset,
    LoadOnceTable,
    RawTable,
    RuledTable,
    Table,
)
from tillstream.warehouse.event_log import Attempt, EventLog

log = logging.getLogger(__name__)

_FIRST_BUILD = "initial"


class Warehouse:
    """Tables stored under `root`, one directory per layer, and loaded from the feeds under `landing_root`.

    If a `catalog` is given, `set_up` creates its layers and every refreshed table is registered in it. A refresh
    is tried up to `attempts` times, but rule violations and schema conflicts are not retried. `batch_bytes` splits
    a large backlog into separately committed batches; without it, each table refreshes in a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing_root: str | None = None,
        *,
        catalog: Catalog | None = None,
        attempts: int = 1,
        batch_bytes: int | None = None,
    ):
        configure_session(spark)
        self.spark = spark
        self.root = root
        self.landing_root = landing_root or f"{root}/landing_zone"
        self.catalog = catalog
        self.attempts = attempts
        self.batch_bytes = batch_bytes
        self.event_log = EventLog(spark, f"{root}/event_log")
        self._attached: dict[Dataset, tuple[Feed, str]] = {}
        self._admitted: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether any table has ever been refreshed under this root."""
        return self.event_log.exists()

    def set_up(self) -> None:
        """Create the landing directory and catalog layers if they do not exist."""
        FileSystem(self.spark, self.landing_root).make_folder(self.landing_root)
        self.create_layers()

    def create_layers(self) -> None:
        """Create any missing catalog layers, if a catalog is configured."""
        if self.catalog:
            self.catalog.create_layers(f"{self.root}/catalog")

    def attach(self, dataset: Dataset, location: str, schema: str) -> None:
        """Back a dataset with external append-only Parquet files maintained by another job."""
        self._attached[dataset] = (
            Feed(name=dataset.name, format="parquet", schema=schema),
            location,
        )

    def landing_folder(self, feed: Feed) -> str:
        """Return the feed's landing directory, creating it if the feed has not delivered any files yet."""
        fs = FileSystem(self.spark, self.landing_root)
        landing_dir = f"{self.landing_root}/{feed.name}"
        if not fs.exists(landing_dir):
            if not fs.exists(self.landing_root):
                raise FileNotFoundError(
                    f"There is no landing zone at {self.landing_root}."
                )
            fs.make_folder(landing_dir)
        return landing_dir

    def admit(self, feed: Feed, files_df: DataFrame) -> None:
        """Restrict refreshes to the feed's files listed in `files_df`, ignoring any that arrive in the meantime."""
        self._admitted[feed.name] = files_df

    def landed_files(self, feed: Feed) -> DataFrame:
        """Return the `path` and `size_bytes` of the feed's files that are eligible for ingestion."""
        if feed.name in self._admitted:
            return self._admitted[feed.name]
        return list_files(self.spark, feed, self.landing_folder(feed))

    def landing_sources(self, feed: Feed) -> Iterator[str]:
        """Yield streaming source paths for the eligible files: the landing directory, or one or more glob patterns."""
        landing_dir = self.landing_folder(feed)
        if feed.name not in self._admitted:
            yield landing_dir
            return
        patterns = (
            paths_to_glob([file.path for file in page])
            for page in paginate(self._admitted[feed.name])
        )
        no_match_pattern = f"{landing_dir}/{unique_name()}*"
        yield next(patterns, no_match_pattern)
        yield from patterns

    def build(self, dataset: Dataset) -> str:
        """Return the dataset's current build ID. Every full rebuild generates a new one."""
        latest_build = self._builds(dataset).latest()
        return latest_build["build"] if latest_build else _FIRST_BUILD

    def table(self, dataset: Dataset) -> Table:
        """Return the table backing the dataset's current build."""
        return self._open(dataset, self.build(dataset))

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset as of its last refresh."""
        if dataset in self._attached:
            feed, location = self._attached[dataset]
            return read_files(self.spark, feed, [location])
        df = self.table(dataset).read()
        hidden_flag = dataset.hide_where
        return (
            df.filter(~col(hidden_flag)).drop(hidden_flag, PARTITION_COLUMN)
            if hidden_flag in df.columns
            else df
        )

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read an append-only dataset as a stream."""
        if dataset in self._attached:
            return stream_files(self.spark, *self._attached[dataset], self.batch_bytes)
        return self.table(dataset).stream(self.batch_bytes)

    def position(self, dataset: Dataset) -> int | None:
        """Return a counter that increases whenever the dataset changes, or None for an untracked external dataset."""
        return None if dataset in self._attached else self.table(dataset).position()

    def pending_files(self, dataset: RawTable | LoadOnceTable) -> DataFrame:
        """Return the `path` and `size_bytes` of landed files that the dataset has not ingested yet."""
        return self.landed_files(dataset.feed).join(
            dataset.loaded_files(self.table(dataset)), "path", "left_anti"
        )

    def row_counts(self, datasets: Sequence[Dataset]) -> DataFrame:
        """Return the `layer`, `table_name` and current `row_count` of each dataset, computed in a single job.

        Row counts are tracked at write time, so only external datasets and those that hide rows are scanned.
        """
        tracked_counts, scan_dfs = [], []
        for dataset in datasets:
            is_tracked = not dataset.hide_where and dataset not in self._attached
            tracked_counts.append(
                (
                    dataset.layer,
                    dataset.name,
                    self.table(dataset).row_count() if is_tracked else 0,
                )
            )
            if not is_tracked:
                scan_dfs.append(
                    self.read(dataset).select(
                        lit(dataset.layer), lit(dataset.name), lit(1)
                    )
                )
        counts_df = create_small_df(
            self.spark,
            tracked_counts,
            "layer string, table_name string, row_count bigint",
        )
        return add_up(
            reduce(DataFrame.union, scan_dfs, counts_df), ["layer", "table_name"]
        )

    def refresh(
        self, *datasets: Dataset, full: bool = False, alone: bool = False
    ) -> dict[str, list[Batch]]:
        """Refresh the datasets and, unless `alone`, their upstream dependencies. Return the batches by dataset name.

        Each table starts as soon as its dependencies finish, so independent tables run concurrently.
        If one fails, its downstream tables are skipped, the others finish, and its error is raised. A
        `full` refresh rebuilds every unprotected table from scratch.
        """
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        sorted_datasets = [
            dataset
            for dataset in self._upstream_first(datasets)
            if dataset in datasets or not alone
        ]

        def wait_and_refresh(upstream: list[Future], dataset: Dataset) -> list[Batch]:
            for future in upstream:
                future.result()
            return self._refresh_one(dataset, full, run_id)

        futures: dict[Dataset, Future] = {}
        with ThreadPoolExecutor(max(len(sorted_datasets), 1)) as pool:
            for dataset in sorted_datasets:
                upstream = [
                    futures[dependency]
                    for dependency in dataset.upstream
                    if dependency in futures
                ]
                futures[dataset] = pool.submit(
                    inheritable_thread_target(self.spark)(wait_and_refresh),
                    upstream,
                    dataset,
                )
        return {dataset.name: future.result() for dataset, future in futures.items()}

    def refresh_or_quarantine(self, dataset: RuledTable, full: bool = False) -> None:
        """Refresh a table. If a fail rule is violated, quarantine the violating rows and retry without them.

        The source is not refreshed again before the retry, so every excluded row is in the quarantine table.
        Subsequent refreshes enforce the fail rules again.
        """
        if not dataset.quarantine:
            raise ValueError(f"{dataset.name} has no quarantine.")
        self.refresh(dataset.source, full=full)
        try:
            self.refresh(dataset, full=full, alone=True)
        except RuleViolation as violation:
            log.warning(
                "%s Setting all such rows aside in %s and restarting.",
                violation,
                dataset.quarantine.name,
            )
            self.refresh(dataset.quarantine, alone=True)
            self.refresh(dataset.lenient(), full=full, alone=True)

    def describe(self, dataset: Dataset) -> TableMetadata:
        """Return a dataset's comment, properties and stored schema."""
        return TableMetadata(
            dataset.comment, dataset.properties, self.table(dataset).schema()
        )

    def publish(self, dataset: Dataset) -> None:
        """Register the dataset's current data in the catalog, if one is configured.

        A dataset that hides rows is registered as a filtered view over `<name>_state`, a table containing all rows.
        """
        if not self.catalog or not (metadata := self.describe(dataset)).schema:
            return
        table = self.table(dataset)
        if not dataset.hide_where:
            self.catalog.register(
                dataset.layer, dataset.name, table.location(), metadata
            )
            return

        state_table = f"{dataset.name}_state"
        version = table.latest()
        fields = [field for field in metadata.schema if field.name != PARTITION_COLUMN]
        state_schema = StructType(fields[:])
        partition_cols = []
        condition = f"NOT {dataset.hide_where}"
        if version.rewrites:
            state_schema.add(ADDED_IN_VERSION_COLUMN, "long").add(
                PARTITION_COLUMN, "long"
            )
            partition_cols = [ADDED_IN_VERSION_COLUMN, PARTITION_COLUMN]
            condition = f"{condition} AND {version.condition}"
        view_schema = StructType(
            [field for field in fields if field.name != dataset.hide_where]
        )
        self.catalog.register(
            dataset.layer,
            state_table,
            table.location(),
            replace(metadata, schema=state_schema),
            partition_cols,
        )
        self.catalog.register_view(
            dataset.layer,
            dataset.name,
            state_table,
            condition,
            replace(metadata, schema=view_schema),
        )

    def unused_paths(self, dataset: Dataset, keep_versions: int = 1) -> list[str]:
        """Return the directories of a dataset's obsolete builds and versions, for a retention job to delete."""
        dataset_dir = f"{self.root}/{dataset.layer}/{dataset.name}"
        table = self.table(dataset)
        old_builds = set(FileSystem(self.spark, dataset_dir).names_in(dataset_dir)) - {
            "builds",
            self.build(dataset),
        }
        old_version_paths = (
            table.unused_paths(keep_versions)
            if isinstance(table, VersionedTable)
            else []
        )
        return [
            *(f"{dataset_dir}/{build_id}" for build_id in sorted(old_builds)),
            *old_version_paths,
        ]

    def made_from(self, source: Dataset, datasets: Iterable[Dataset]) -> list[Dataset]:
        """Return the materialized datasets that depend on `source`, directly or transitively, in topological order."""
        materialized = (
            dataset
            for dataset in self._upstream_first(datasets)
            if self.table(dataset).schema()
        )
        return [
            dataset
            for dataset in materialized
            if source in self._upstream_first(dataset.upstream)
        ]

    def create_views(self, datasets: Iterable[Dataset]) -> None:
        """Create a session-scoped temporary view over the current rows of each materialized dataset."""
        for dataset in datasets:
            if (df := self.read(dataset)).columns:
                df.createOrReplaceTempView(dataset.name)

    def _upstream_first(self, datasets: Iterable[Dataset]) -> list[Dataset]:
        sorted_datasets = []
        for dataset in datasets:
            if dataset not in self._attached:
                sorted_datasets += [*self._upstream_first(dataset.upstream), dataset]
        return list(dict.fromkeys(sorted_datasets))

    def _refresh_one(self, dataset: Dataset, full: bool, run_id: str) -> list[Batch]:
        batches = []
        for attempt_number in count(1):
            attempt = Attempt(run_id, dataset, self.build(dataset), attempt_number)
            try:
                outcome = self._update(attempt, full, batches)
                self.publish(dataset)
                break
            except Exception as error:
                self.event_log.record_end(attempt, "failed", error)
                if attempt_number >= self.attempts or isinstance(
                    error, (RuleViolation, SchemaConflict)
                ):
                    raise
                log.warning(
                    "Attempt %d at %s failed; trying again.",
                    attempt_number,
                    dataset.name,
                )
        self.event_log.record_end(replace(attempt, build=self.build(dataset)), outcome)
        log.info("%s.%s: %s", dataset.layer, dataset.name, outcome)
        return batches

    def _update(self, attempt: Attempt, full: bool, batches: list[Batch]) -> str:
        """Update the dataset's current build, or create a new build and switch to it once it is complete.

        Data and checkpoint are always replaced together. A build records its upstream generations, so a table is also
        rebuilt if a dependency was rebuilt or purged, even in an earlier run. Each batch is logged as it commits.
        """
        dataset = attempt.dataset
        build_journal = self._builds(attempt.dataset)
        upstream_generations = {
            dependency.name: self._generation(dependency)
            for dependency in dataset.upstream
        }
        current_build = build_journal.latest() or {
            "reads": dict.fromkeys(upstream_generations, _FIRST_BUILD)
        }
        needs_rebuild = full or current_build["reads"] != upstream_generations
        if needs_rebuild and dataset.protected and self.table(dataset).position():
            if full:
                return "unchanged"
            raise RuntimeError(
                f"{dataset.name} is protected, but a table that it reads was rebuilt."
            )

        if needs_rebuild:
            attempt = replace(attempt, build=unique_name())
        for batch in dataset.update(self, self._open(dataset, attempt.build)):
            self.event_log.record_batch(attempt, batch)
            batches.append(batch)
        if not needs_rebuild:
            return "updated" if batches else "unchanged"
        build_journal.write(
            len(build_journal), {"build": attempt.build, "reads": upstream_generations}
        )
        return "rebuilt"

    def _generation(self, dataset: Dataset) -> str:
        """Return an identifier that changes whenever a rebuild or purge invalidates rows consumed downstream."""
        purged_at = (
            dataset.storage is VersionedTable
            and self.table(dataset).latest().first_readable
        )
        return (
            f"{self.build(dataset)} purged at {purged_at}"
            if purged_at
            else self.build(dataset)
        )

    def _builds(self, dataset: Dataset) -> Journal:
        return Journal(self.spark, f"{self.root}/{dataset.layer}/{dataset.name}/builds")

    def _open(self, dataset: Dataset, build_id: str) -> Table:
        return dataset.storage(
            self.spark, f"{self.root}/{dataset.layer}/{dataset.name}/{build_id}"
        )
