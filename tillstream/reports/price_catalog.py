"""Price catalog reports on version history and merge outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillstream.operators.bags import bag_difference
from tillstream.operators.keyed import get_latest_per_key
from tillstream.operators.merge import EFFECT, preview_merge
from tillstream.operators.stack import union_with_label
from tillstream.plans.price_catalog import (
    CATALOG_MERGE_CLAUSES,
    CATALOG_KEY,
    BatchResult,
    normalize_catalog_rows,
    merge_batches,
)
from tillstream.plans.products import get_latest_products
from tillstream.reports.archive import Archive
from tillstream.session import create_empty_df, new_scratch_path
from tillstream.tables.export import read_with_row_numbers, write_sorted
from tillstream.tables.versioned import VersionedTable


def catalog_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge all change batches and return the catalog's version history with row counts."""
    catalog, _ = _build_merged_catalog(Archive(spark, archive_dir))
    batch_no = col("notes")["batch_no"].cast("int").alias("batch_no")
    count_cols = ["rows_inserted", "rows_updated", "rows_deleted", "total_rows"]
    return catalog.history().select("version", "operation", batch_no, *count_cols)


def catalog_as_of(spark: SparkSession, archive_dir: str, version: int = 1) -> DataFrame:
    """Merge all change batches and read the catalog as of `version`. Return no rows if it does not exist."""
    catalog, _ = _build_merged_catalog(Archive(spark, archive_dir))
    return (
        catalog.read(version)
        if version < catalog.position()
        else create_empty_df(spark, catalog.schema())
    )


def catalog_version_diff(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the row diff between consecutive versions. An update appears as one removed and one added row."""
    catalog, _ = _build_merged_catalog(Archive(spark, archive_dir))
    snapshots = [catalog.read(version) for version in range(catalog.position())]
    # Version N is the `after` side of diff N and the `before` side of diff N + 1.
    before = union_with_label("version", dict(enumerate(snapshots, start=1))).filter(
        col("version") < len(snapshots)
    )
    after = union_with_label("version", dict(enumerate(snapshots))).filter(
        "version > 0"
    )
    changes = bag_difference(before, after)
    return changes.select(
        col("version").cast("bigint"), "change_type", *catalog.schema().names
    )


def merge_change_outcomes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the merge action applied for each change, or the reason it was not applied."""
    archive = Archive(spark, archive_dir)
    catalog, results = _build_merged_catalog(archive)
    skip_reason = (
        when(col("status").isin("update", "delete"), "unknown_product")
        .when(col("status") == "new", "already_listed")
        .otherwise("unknown_status")
    )

    outcomes = create_empty_df(
        spark, "batch_no int, product_id bigint, status string, outcome string"
    )
    for result in results:
        changes = normalize_catalog_rows(
            archive.table("catalog_changes").filter(col("batch_no") == result.batch_no)
        )
        if result.refusal:
            outcome = lit("refused")
        else:
            changes = preview_merge(
                catalog.read(result.met_version),
                changes,
                CATALOG_KEY,
                CATALOG_MERGE_CLAUSES,
            )
            outcome = coalesce(EFFECT, skip_reason)
        outcomes = outcomes.union(
            changes.select(lit(result.batch_no), "product_id", "status", outcome)
        )
    return outcomes


def catalog_mismatches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the merged catalog against the latest product feed records and return the mismatches.

    Mismatch types are 'not_listed' (active but not in the catalog), 'never_delivered' (listed but not in the
    feed), 'off_sale' (listed but inactive) and 'other_price' (prices differ). A product with multiple catalog
    rows is reported with its minimum and maximum listed price.
    """
    archive = Archive(spark, archive_dir)
    catalog, _ = _build_merged_catalog(archive)
    catalog_prices = (
        catalog.read()
        .filter("product_id IS NOT NULL")
        .groupBy(CATALOG_KEY)
        .agg(
            count("*").alias("listings"),
            F.min("price").alias("listed_from"),
            F.max("price").alias("listed_to"),
        )
    )
    price = col("price")
    mismatch = (
        when(col("listings").isNull(), when(col("active"), "not_listed"))
        .when(col("last_wave").isNull(), "never_delivered")
        .when(~col("active"), "off_sale")
        .when(
            ~(
                price.eqNullSafe(col("listed_from"))
                & price.eqNullSafe(col("listed_to"))
            ),
            "other_price",
        )
    )
    return (
        catalog_prices.join(
            get_latest_products(archive.table("product_feed")), CATALOG_KEY, "full"
        )
        .select(
            "product_id",
            mismatch.alias("mismatch"),
            "listed_from",
            "listed_to",
            price.alias("delivered_price"),
        )
        .filter("mismatch IS NOT NULL")
    )


def catalog_with_categories(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Write the base catalog, then atomically overwrite it, replacing the status column with the latest category."""
    archive = Archive(spark, archive_dir)
    catalog = VersionedTable(
        spark, output or new_scratch_path(spark, "products_catalog")
    )
    catalog.replace(archive.table("catalog_base"))
    product_records = archive.table("product_feed").select(
        "product_id", "wave", "category"
    )
    categories = get_latest_per_key(
        product_records, CATALOG_KEY, ["wave", "category"]
    ).drop("wave")
    catalog.replace(catalog.read().drop("status").join(categories, CATALOG_KEY, "left"))
    return catalog.read()


def catalog_sorted_export(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalog sorted by ascending product ID and read it back with row numbers."""
    output = output or new_scratch_path(spark, "catalog_export")
    write_sorted(Archive(spark, archive_dir).table("catalog_base"), CATALOG_KEY, output)
    return read_with_row_numbers(spark, output)


def _build_merged_catalog(archive: Archive) -> tuple[VersionedTable, list[BatchResult]]:
    catalog = VersionedTable(
        archive.spark, new_scratch_path(archive.spark, "products_catalog")
    )
    catalog.replace(normalize_catalog_rows(archive.table("catalog_base")))
    batches = archive.deliveries("catalog_changes", by="batch_no")
    return catalog, merge_batches(catalog, batches, batches.get)
