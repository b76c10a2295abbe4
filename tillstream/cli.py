"""The command line: run the daily job, refresh or inspect single tables, and write reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillstream import models, reports
from tillstream.operators.quality import RuleViolation
from tillstream.plans import DATASETS, customer_care, daily_run, operations, outlets
from tillstream.plans.price_catalog import update_catalog
from tillstream.plans.products import PRODUCTS_LOAD_ONCE
from tillstream.session import build_session, materialize, scratch
from tillstream.sources.load_once import load_new_files
from tillstream.tables.catalog import Catalog
from tillstream.tables.schemas import SchemaConflict
from tillstream.tables.versioned import VersionedTable
from tillstream.warehouse import RuledTable, View, Warehouse

log = logging.getLogger(__name__)

REPORTS = {
    name: getattr(package, name)
    for package in (reports, models)
    for name in package.__all__
}
VERSIONED_DATASETS = [
    name for name, dataset in DATASETS.items() if dataset.storage is VersionedTable
]
DERIVED_DATASETS = [
    name
    for name, dataset in DATASETS.items()
    if isinstance(dataset, (RuledTable, View))
]
DATASETS_WITH_QUARANTINE = [
    name for name, dataset in DATASETS.items() if getattr(dataset, "quarantine", None)
]
DRIFT_REPORTS = {
    outlets.OUTLET_STATUS_BRONZE.name: outlets.drift_by_wave,
    outlets.OUTLET_ORDERS_BRONZE.name: outlets.column_origins,
}

# The exit status of a command that found fault with the data. A crash gives 1, misuse 2.
EXIT_BAD_DATA = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch(spark):
            return options.command(spark, options) or 0
    except (RuleViolation, SchemaConflict) as fault:
        log.error("%s", fault)
        return EXIT_BAD_DATA


def set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the landing zone with a folder for each daily feed, and the catalog's layers."""
    warehouse = _warehouse(spark, options)
    warehouse.set_up()
    for loader in daily_run.INGESTION_TABLES:
        print(warehouse.landing_folder(loader.feed))


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check what has landed, refresh all layers, and print the summary."""
    result = daily_run.run_all(
        spark, options.landing, options.warehouse, **_build_settings(spark, options)
    )
    result.summary.orderBy("layer", "table_name").show(
        len(daily_run.TABLES), truncate=False
    )
    return EXIT_BAD_DATA if result.stopped_by else 0


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the named tables and all that they are made from."""
    datasets = [DATASETS[name] for name in options.tables]
    _warehouse(spark, options).refresh(
        *datasets, full=options.full, alone=options.alone
    )


def load_products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the product files of any folder, skipping those that were loaded before."""
    warehouse = _warehouse(spark, options)
    feed = replace(PRODUCTS_LOAD_ONCE.feed, pattern=options.pattern)
    load = load_new_files(warehouse.table(PRODUCTS_LOAD_ONCE), feed, options.folder)
    warehouse.publish(PRODUCTS_LOAD_ONCE)
    print(f"{load.rows_inserted} rows inserted, {load.total_rows} in all")


def unblock(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh a table, setting any rows that break a fail rule aside in its quarantine."""
    _warehouse(spark, options).refresh_or_quarantine(
        DATASETS[options.table], full=options.full
    )


def release_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair padded emails in the dropped customer changes, and apply those that then pass the rules."""
    release = customer_care.reprocess_quarantined_changes(_warehouse(spark, options))
    print(f"{release.released_rows} changes released, {release.remaining_rows} remain")


def purge_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Purge deleted customers from all tables, and print the unused folders that still hold their data."""
    for path in customer_care.purge_customers(
        _warehouse(spark, options), DATASETS.values()
    ):
        print(path)


def merge_catalog(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the price catalog, merge batches of changes into it, or both."""
    batches = {int(number): path for number, path in options.batch}
    results = update_catalog(_warehouse(spark, options), options.price_list, batches)
    for result in results:
        print(f"batch {result.batch_no}: {result.outcome}")
    return EXIT_BAD_DATA if any(result.refusal for result in results) else 0


def pending(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the landed files that the daily job has not loaded yet."""
    files = operations.list_pending_files(
        Warehouse(spark, options.warehouse, options.landing), daily_run.INGESTION_TABLES
    )
    files.orderBy("feed", "wave", "file_name").show(options.rows, truncate=False)


def events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the latest entries of the event log."""
    logged = operations.get_refresh_events(
        Warehouse(spark, options.warehouse), daily_run.INGESTION_TABLES
    )
    logged.orderBy("logged_at", ascending=False).show(options.rows, truncate=60)


def drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print how the outlets' lines in a table have departed from their first shape."""
    DRIFT_REPORTS[options.table](Warehouse(spark, options.warehouse)).show(
        options.rows, truncate=60
    )


def verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare the named tables with a recomputation from their inputs."""
    datasets = [DATASETS[name] for name in options.tables]
    compared = materialize(
        operations.reconcile(Warehouse(spark, options.warehouse), datasets)
    )
    compared.orderBy("table_name").show(len(datasets), truncate=False)
    return (
        0
        if compared.filter("missing_rows + surplus_rows > 0").isEmpty()
        else EXIT_BAD_DATA
    )


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's versions, or the rows of one of them."""
    table = Warehouse(spark, options.warehouse).table(DATASETS[options.table])
    if options.version is None:
        table.history().orderBy("version", ascending=False).show(
            options.rows, truncate=60
        )
    else:
        table.read(options.version).show(options.rows, truncate=60)


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print some rows of a table."""
    Warehouse(spark, options.warehouse).read(DATASETS[options.table]).show(
        options.rows, truncate=60
    )


def describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's comment, properties, row count and columns."""
    dataset = DATASETS[options.table]
    rows = Warehouse(spark, options.warehouse).read(dataset)
    for label, value in {
        "comment": dataset.comment,
        **dataset.properties,
        "rows": rows.count(),
    }.items():
        print(f"{label}: {value}")
    rows.printSchema()


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query, in which every stored table goes by its name, and print the result."""
    Warehouse(spark, options.warehouse).create_views(DATASETS.values())
    spark.sql(options.query, args=dict(options.parameter)).show(
        options.rows, truncate=60
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute a report or model from the archive, and write it as Parquet or print some rows."""
    rows = REPORTS[options.name](spark, options.archive)
    if options.to:
        rows.write.parquet(options.to)
    else:
        rows.show(options.rows, truncate=60)


def _build_settings(spark: SparkSession, options: argparse.Namespace) -> dict:
    catalog = None if options.publish is None else Catalog(spark, options.publish)
    return {
        "catalog": catalog,
        "attempts": options.attempts,
        "batch_bytes": options.batch_bytes,
    }


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark,
        options.warehouse,
        getattr(options, "landing", None),
        **_build_settings(spark, options),
    )
    warehouse.create_layers()
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    stored, landed, writing, rebuilding, printing = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    landed.add_argument(
        "--landing", required=True, help="folder with one subfolder for each feed"
    )
    writing.add_argument(
        "--publish",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="name the tables in the catalog",
    )
    writing.add_argument("--attempts", type=int, default=2, help="tries for each table")
    writing.add_argument(
        "--batch-bytes", type=int, help="commit a backlog in batches of about this size"
    )
    rebuilding.add_argument(
        "--full",
        action="store_true",
        help="rebuild all but protected tables from scratch",
    )
    printing.add_argument("--rows", type=int, default=40, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add(set_up, stored, landed, writing)
    add(run, stored, landed, writing)
    refreshing = add(refresh, stored, landed, writing, rebuilding)
    refreshing.add_argument(
        "tables", nargs="+", choices=DATASETS, metavar="TABLE", help="%(choices)s"
    )
    refreshing.add_argument(
        "--alone", action="store_true", help="leave the tables upstream as they are"
    )
    loading = add(load_products, stored, writing)
    loading.add_argument("folder", help="folder with Parquet files")
    loading.add_argument(
        "--pattern",
        default=PRODUCTS_LOAD_ONCE.feed.pattern,
        help="names to load: %(default)s",
    )
    unblocking = add(unblock, stored, landed, writing, rebuilding)
    unblocking.add_argument(
        "table", choices=DATASETS_WITH_QUARANTINE, metavar="TABLE", help="%(choices)s"
    )
    add(release_customers, stored, writing)
    add(purge_customers, stored, writing)
    merging = add(merge_catalog, stored, writing)
    merging.add_argument("--price-list", help="CSV file that replaces the catalog")
    merging.add_argument(
        "--batch", nargs=2, action="append", default=[], metavar=("NUMBER", "CSV")
    )
    add(pending, stored, landed, printing)
    add(events, stored, printing)
    add(drift, stored, printing).add_argument(
        "table", choices=DRIFT_REPORTS, metavar="TABLE", help="%(choices)s"
    )
    add(verify, stored).add_argument(
        "tables",
        nargs="+",
        choices=DERIVED_DATASETS,
        metavar="TABLE",
        help="%(choices)s",
    )
    versions = add(history, stored, printing)
    versions.add_argument(
        "table", choices=VERSIONED_DATASETS, metavar="TABLE", help="%(choices)s"
    )
    versions.add_argument("--version", type=int, help="print this version's rows")
    add(show, stored, printing).add_argument(
        "table", choices=DATASETS, metavar="TABLE", help="%(choices)s"
    )
    add(describe, stored).add_argument(
        "table", choices=DATASETS, metavar="TABLE", help="%(choices)s"
    )
    querying = add(sql, stored, printing)
    querying.add_argument("query", help="Spark SQL, with :NAME for each parameter")
    querying.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    reporting = add(report, printing)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="REPORT", help="%(choices)s"
    )
    reporting.add_argument(
        "--archive",
        required=True,
        help="a warehouse, or a folder with one table for each feed",
    )
    reporting.add_argument("--to", help="new folder for the result")
    return parser
