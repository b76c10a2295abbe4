"""Scheduled entry point: validate new files, refresh every layer, and write a run summary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillstream.operators.keyed import add_up
from tillstream.operators.quality import Action, apply_quality_gate, evaluate_rules
from tillstream.operators.stack import union_with_label
from tillstream.plans import customers, employees, orders, products, regions, status
from tillstream.session import materialize, scratch, create_small_df
from tillstream.sources.files import FILES_PER_PAGE, paginate, read_files
from tillstream.warehouse import ManualTable, Warehouse

log = logging.getLogger(__name__)

# Maximum fraction of a feed's new rows that may violate any single rule.
MAX_VIOLATION_RATE = 0.25

VALIDATED_TABLES = (
    orders.ORDERS_SILVER,
    status.STATUS_SILVER,
    customers.CUSTOMERS_BRONZE_CLEAN,
    employees.EMPLOYEES_BRONZE_CLEAN,
)
INGESTION_TABLES = (
    products.PRODUCTS_LOAD_ONCE,
    *(dataset.source for dataset in VALIDATED_TABLES),
)
TABLES = (
    *INGESTION_TABLES,
    *VALIDATED_TABLES,
    customers.CUSTOMERS_CURRENT,
    employees.CURRENT_EMPLOYEES,
    orders.ORDERS_BY_DATE,
    status.FULL_ORDER_INFO,
    status.CANCELLED_ORDERS,
    status.DELIVERED_ORDERS,
    regions.REGION_SUMMARY,
)

RUN_SUMMARY = ManualTable(
    layer="gold",
    name="run_summary",
    comment="The row count of every table after the last run",
)


@dataclass(frozen=True)
class RunResult:
    """The run summary, the number of new files, and any rules that failed the quality gate."""

    summary: DataFrame
    new_files: int
    stopped_by: list[Row]


def run_all(
    spark: SparkSession, landing_root: str, output_root: str, **options
) -> RunResult:
    """Ingest new files from `landing_root` and refresh all tables under `output_root`.

    Nothing is loaded if too many of a feed's new rows violate a rule. Only checked files are loaded; files that
    arrive mid-run are deferred to the next run. The job is idempotent: a rerun completes any work left by an
    interrupted run and otherwise leaves the tables unchanged. `options` are passed to `Warehouse`.
    """
    warehouse = Warehouse(spark, output_root, landing_root, **options)
    with scratch(spark):
        pending_df = pin_new_files(warehouse)
        new_file_count, failed_rules = check_new_files(warehouse, pending_df)
        for feed, rule, rate in failed_rules:
            log.error(
                "Nothing is loaded: %.0f%% of the new %s rows break %s.",
                100 * rate,
                feed,
                rule,
            )
        warehouse.set_up()
        if not failed_rules:
            warehouse.refresh(*TABLES, customers.CUSTOMERS_DROPPED)
    return RunResult(write_run_summary(warehouse), new_file_count, failed_rules)


def pin_new_files(warehouse: Warehouse) -> DataFrame:
    """Snapshot the `feed` and `path` of all pending files and restrict ingestion to that snapshot."""
    pending_df = materialize(
        union_with_label(
            "feed",
            {
                loader.feed.name: warehouse.pending_files(loader)
                for loader in INGESTION_TABLES
            },
        )
    )
    for loader in INGESTION_TABLES:
        warehouse.admit(
            loader.feed,
            pending_df.filter(pending_df.feed == loader.feed.name).drop("feed"),
        )
    return pending_df


def check_new_files(
    warehouse: Warehouse,
    pending_df: DataFrame,
    threshold: float = MAX_VIOLATION_RATE,
    files_per_page: int = FILES_PER_PAGE,
) -> tuple[int, list[Row]]:
    """Run data quality checks on the pending files without ingesting them.

    Returns the file count and the `feed`, `rule` and `rate` of each rule whose violation rate exceeds `threshold`.
    """
    new_file_count, rule_counts = 0, []
    for page in paginate(pending_df, files_per_page):
        new_file_count += len(page)
        rule_counts += _evaluate_file_quality(warehouse.spark, page)
    if not rule_counts:
        return new_file_count, []
    schema = "feed string, rule string, action string, checked_rows bigint, failed_rows bigint"
    totals_df = add_up(
        create_small_df(warehouse.spark, rule_counts, schema),
        ["feed", "rule", "action"],
    )
    gate_results_df = apply_quality_gate(totals_df, dict.fromkeys(Action, threshold))
    return (
        new_file_count,
        gate_results_df.filter("NOT passed").select("feed", "rule", "rate").collect(),
    )


def write_run_summary(warehouse: Warehouse) -> DataFrame:
    """Write and return each table's row count, skipping the write if no table has changed since the last summary."""
    table = warehouse.table(RUN_SUMMARY)
    state = [
        [warehouse.build(dataset), warehouse.position(dataset)] for dataset in TABLES
    ]
    if state != table.latest_note("state"):
        table.replace(warehouse.row_counts(TABLES), {"state": state})
    warehouse.publish(RUN_SUMMARY)
    return table.read()


def _evaluate_file_quality(spark: SparkSession, files: Sequence[Row]) -> list[Row]:
    """Return the checked and failed row counts per feed and rule for the given files."""
    results_by_feed = {}
    for dataset in VALIDATED_TABLES:
        feed = dataset.source.feed
        if paths := [file.path for file in files if file.feed == feed.name]:
            results_by_feed[feed.name] = evaluate_rules(
                dataset.select(read_files(spark, feed, paths)), dataset.rules
            )
    return (
        union_with_label("feed", results_by_feed).collect() if results_by_feed else []
    )
