"""Product pipeline: full, incremental and streaming Parquet ingestion, plus a latest-state table."""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillstream.operators.profile import count_non_nulls
from tillstream.plans.feeds import PRODUCTS
from tillstream.session import create_empty_df, create_small_df
from tillstream.sources.files import read_files
from tillstream.sources.load_once import load_new_files
from tillstream.tables.catalog import TableMetadata
from tillstream.tables.versioned import TableVersion, VersionedTable
from tillstream.warehouse import DriftingTable, FullLoadTable, LoadOnceTable, Warehouse

log = logging.getLogger(__name__)

PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "price",
    "stock",
    "active",
    "description",
)

# When a product has multiple rows in one wave, keep the row that sorts highest by these columns.
_TIE_BREAKERS = ("price", "stock", "active", "product_name", "category", "description")

_PREVIEW_ROWS = 10

PRODUCTS_FULL_LOAD = FullLoadTable(
    layer="bronze",
    name="products_full_load",
    comment="The products in the landing folder, all read anew on each refresh",
    feed=PRODUCTS,
)

PRODUCTS_LOAD_ONCE = LoadOnceTable(
    layer="bronze",
    name="products_load_once",
    comment="Every product as it was sent, loaded in batches",
    feed=PRODUCTS,
)

PRODUCTS_STREAM_LOAD = DriftingTable(
    layer="bronze",
    name="products_stream_load",
    comment="Every product as it was sent, loaded by a stream",
    feed=PRODUCTS,
    time_column="ingestion_time",
    file_column="file_name",
)


@dataclass(frozen=True)
class RebuildResult:
    """Result of a full load: a preview of the source rows, and the rebuilt table's row count and metadata."""

    preview: list[Row]
    row_count: int
    description: TableMetadata


def rebuild_products(warehouse: Warehouse) -> RebuildResult:
    """Reload all product files, logging a preview before the load and the table metadata after it."""
    preview = read_files(
        warehouse.spark, PRODUCTS, [warehouse.landing_folder(PRODUCTS)]
    ).take(_PREVIEW_ROWS)
    for row in preview:
        log.info("Preview: %s", row)
    warehouse.refresh(PRODUCTS_FULL_LOAD)
    result = RebuildResult(
        preview,
        warehouse.table(PRODUCTS_FULL_LOAD).row_count(),
        warehouse.describe(PRODUCTS_FULL_LOAD),
    )
    log.info("Loaded %d products into %s", result.row_count, result.description)
    return result


def load_waves(
    table: VersionedTable, wave_folders: Iterable[tuple[int, str]]
) -> DataFrame:
    """Load each wave folder in order and report row counts per load. A wave may appear more than once."""
    attempts, metrics = Counter(), []
    for wave, folder in wave_folders:
        result = load_new_files(table, PRODUCTS, folder)
        attempts[wave] += 1
        metrics.append(
            (
                wave,
                attempts[wave],
                result.rows_inserted,
                result.rows_inserted,
                result.total_rows,
            )
        )
    schema = "wave int, attempt int, num_affected_rows bigint, num_inserted_rows bigint, total_rows bigint"
    return create_small_df(table.spark, metrics, schema)


def load_waves_tracking_schema(
    table: VersionedTable, wave_folders: Iterable[tuple[int, str]]
) -> DataFrame:
    """Load each wave folder in order and report the table's schema and non-null counts after each load."""
    schema = "wave int, column_name string, data_type string, total_rows bigint, filled_rows bigint"
    report_dfs = [create_empty_df(table.spark, schema)]
    for wave, folder in wave_folders:
        load_new_files(table, PRODUCTS, folder)
        report_dfs.append(count_non_nulls(table.read()).withColumn("wave", lit(wave)))
    return reduce(DataFrame.unionByName, report_dfs)


def get_latest_products(df: DataFrame) -> DataFrame:
    """Return the latest record for each product by `wave`, with its `first_wave` and `last_wave`."""
    return _deduplicate_products(_prepare_product_records(df))


def upsert_products(table: VersionedTable, df: DataFrame) -> TableVersion:
    """Idempotently upsert product records into a table holding the output of `get_latest_products`."""
    return table.upsert(_prepare_product_records(df), _deduplicate_products)


def _prepare_product_records(df: DataFrame) -> DataFrame:
    wave_columns = [col("wave").alias(name) for name in ("first_wave", "last_wave")]
    return df.filter("product_id IS NOT NULL").select(*PRODUCT_COLUMNS, *wave_columns)


def _deduplicate_products(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_wave", *_TIE_BREAKERS)).alias("latest")
    products_df = sightings.groupBy("product_id").agg(
        latest, F.min("first_wave").alias("first_wave")
    )
    return products_df.select("product_id", "first_wave", "latest.*").select(
        sightings.columns
    )
