"""Price catalog pipeline: load a price list, then merge each change batch atomically."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.text import empty_to_null, quoted
from tillstream.operators.merge import MergeConflictError, delete, insert, update
from tillstream.plans.feeds import PRICE_LISTS
from tillstream.session import materialize, scratch
from tillstream.sources.files import read_files
from tillstream.tables.filesystem import unique_name
from tillstream.tables.versioned import VersionedTable
from tillstream.warehouse import ManualTable, Warehouse

log = logging.getLogger(__name__)

CATALOG_TYPES = {
    "product_id": "bigint",
    "product_name": "string",
    "price": "double",
    "status": "string",
}
CATALOG_KEY = ["product_id"]

# The source row's status selects the merge action. Updates do not change the product name.
CATALOG_MERGE_CLAUSES = (
    update(
        {"price": "source.price", "status": "source.status"},
        when="source.status = 'update'",
    ),
    delete(when="source.status = 'delete'"),
    insert(
        {name: f"source.{name}" for name in CATALOG_TYPES}, when="source.status = 'new'"
    ),
)

PRODUCTS_CATALOG = ManualTable(
    layer="gold",
    name="products_catalog",
    comment="The products on offer, with their prices",
)


class BatchOutcome(StrEnum):
    """Outcome of merging a batch. A batch is skipped only if it has already been applied."""

    APPLIED = "applied"
    SKIPPED = "skipped"
    REFUSED = "refused"


@dataclass(frozen=True)
class BatchResult:
    """Result of a change batch, including the catalog version before the merge and any rejection reason."""

    batch_no: int
    met_version: int
    outcome: BatchOutcome
    refusal: str | None = None


def normalize_catalog_rows(rows: DataFrame) -> DataFrame:
    """Cast a price list or change batch to the catalog schema and convert empty strings to null."""
    return rows.select(
        [
            (
                empty_to_null(name)
                if data_type == "string"
                else col(name).cast(data_type)
            ).alias(name)
            for name, data_type in CATALOG_TYPES.items()
        ]
    )


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV price list or change batch, inferring the schema from the file.

    The catalog's string columns are read as strings even if every value looks like a number or date.
    """
    inferred_types = read_files(spark, PRICE_LISTS, [path]).dtypes
    column_types = {
        name: "string" if CATALOG_TYPES.get(name) == "string" else data_type
        for name, data_type in inferred_types
    }
    schema = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
    return read_files(spark, replace(PRICE_LISTS, schema=schema), [path])


def merge_batches(
    catalog: VersionedTable,
    batch_numbers: Iterable[int],
    read_batch: Callable[[int], DataFrame],
) -> list[BatchResult]:
    """Merge batches in ascending order, logging and returning the result of each.

    Each version's metadata lists all batches applied since the price list was loaded. Only those are skipped,
    without being read, so reruns are safe and late or corrected batches are still attempted.
    """
    results = []
    for number in sorted(batch_numbers):
        results.append(_merge_batch(catalog, number, read_batch))
        if results[-1].refusal:
            log.warning("Catalog batch %d was refused: %s", number, results[-1].refusal)
        else:
            log.info("Catalog batch %d was %s.", number, results[-1].outcome)
    return results


def update_catalog(
    warehouse: Warehouse, price_list: str | None, change_files: Mapping[int, str]
) -> list[BatchResult]:
    """Create or replace the catalog if a `price_list` is given, then merge the change files."""
    spark = warehouse.spark
    catalog = warehouse.table(PRODUCTS_CATALOG)
    if price_list:
        catalog.replace(normalize_catalog_rows(read_price_list(spark, price_list)))
    elif not catalog.position():
        raise ValueError("There is no catalog yet, so a price list is needed.")
    results = merge_batches(
        catalog,
        change_files,
        lambda number: read_price_list(spark, change_files[number]),
    )
    warehouse.publish(PRODUCTS_CATALOG)
    return results


def _merge_batch(
    catalog: VersionedTable, number: int, read_batch: Callable[[int], DataFrame]
) -> BatchResult:
    """Commit one batch as the next catalog version, or reject the entire batch on a merge conflict."""
    spark = catalog.spark
    base_version = catalog.latest()
    view_name = f"catalog_changes_{unique_name()}"
    applied_batches = base_version.notes.get("accepted", [])
    if number in applied_batches:
        return BatchResult(number, base_version.number, BatchOutcome.SKIPPED)
    metadata = {"batch_no": number, "accepted": [*applied_batches, number]}
    with scratch(spark):
        materialize(normalize_catalog_rows(read_batch(number))).createTempView(
            view_name
        )
        try:
            catalog.merge(
                spark.table(view_name), CATALOG_KEY, CATALOG_MERGE_CLAUSES, metadata
            )
        except MergeConflictError as conflict:
            return BatchResult(
                number, base_version.number, BatchOutcome.REFUSED, str(conflict)
            )
        finally:
            spark.catalog.dropTempView(view_name)
    return BatchResult(number, base_version.number, BatchOutcome.APPLIED)
