"""Warehouse maintenance: pending files, refresh history, reconciliation and full refreshes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from tillstream.functions.paths import get_source_file_path
from tillstream.operators.bags import count_differences
from tillstream.operators.stack import union_with_label
from tillstream.session import create_small_df
from tillstream.sources.files import deliveries
from tillstream.warehouse import Dataset, LoadOnceTable, RawTable, Warehouse


def list_pending_files(
    warehouse: Warehouse, loaders: Sequence[RawTable | LoadOnceTable]
) -> DataFrame:
    """Return the `feed`, `wave` and `file_name` of each landing file that has not been ingested yet."""
    return union_with_label(
        "feed",
        {
            loader.feed.name: deliveries(warehouse.pending_files(loader))
            for loader in loaders
        },
    )


def get_refresh_events(
    warehouse: Warehouse, loaders: Sequence[RawTable | LoadOnceTable]
) -> DataFrame:
    """Return the event log with a `files` count for each batch in the loaders' current builds.

    A directory of part files counts as one file in each batch that loaded any of its parts.
    """
    files_by_table = {
        loader.name: loader.loaded_files(warehouse.table(loader)).withColumn(
            "build", lit(warehouse.build(loader))
        )
        for loader in loaders
    }
    join_keys = ["table_name", "build", "batch_id", "event"]
    files_df = union_with_label("table_name", files_by_table).withColumn(
        "event", lit("batch")
    )
    events_df = warehouse.event_log.read()
    file_count = count_distinct(get_source_file_path(col("path")))
    joined_df = events_df.join(
        files_df.groupBy(join_keys).agg(file_count.alias("files")), join_keys, "left"
    )
    return joined_df.select(*events_df.columns, "files")


def measure_growth_by_run(
    warehouse: Warehouse, dataset: Dataset, arrivals: Iterable
) -> DataFrame:
    """Refresh a dataset after each item in `arrivals` and report the appended and total row counts per run."""
    metrics = []
    rows_before = warehouse.table(dataset).row_count()
    for run_no, _ in enumerate(arrivals, start=1):
        warehouse.refresh(dataset)
        rows_after = warehouse.table(dataset).row_count()
        metrics.append((run_no, rows_after - rows_before, rows_after))
        rows_before = rows_after
    return create_small_df(
        warehouse.spark, metrics, "run_no int, rows_appended bigint, total_rows bigint"
    )


def reconcile(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Compare each derived table with a recomputation and report `stored_rows`, `missing_rows` and `surplus_rows`.

    A mismatch means the table is stale. If it persists after a refresh, the table's rules or query
    have changed since some of its rows were written, and it needs a full refresh.
    """

    def reconcile_dataset(dataset: Dataset) -> DataFrame:
        expected_df = dataset.recompute(warehouse)
        return count_differences(
            warehouse.read(dataset).to(expected_df.schema.toNullable()), expected_df
        )

    return union_with_label(
        "table_name", {dataset.name: reconcile_dataset(dataset) for dataset in datasets}
    )


def run_full_refresh(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Run a full refresh and compare each table's row count before and after.

    Unprotected raw tables and their downstream tables lose any rows whose landing files
    have expired.
    """
    counts_before = {
        row.table_name: row.row_count
        for row in warehouse.row_counts(datasets).collect()
    }
    warehouse.refresh(*datasets, full=True)
    before_df = create_small_df(
        warehouse.spark,
        [
            (dataset.name, dataset.protected, counts_before[dataset.name])
            for dataset in datasets
        ],
        "table_name string, is_protected boolean, rows_before bigint",
    )
    after_df = warehouse.row_counts(datasets).select(
        "table_name", col("row_count").alias("rows_after")
    )
    return before_df.join(after_df, "table_name")
