"""Product reports on latest state, price changes and the stock value of active products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, when

from tillstream.plans.products import get_latest_products, upsert_products
from tillstream.reports.archive import Archive
from tillstream.session import new_scratch_path
from tillstream.tables.versioned import VersionedTable


def upserted_products(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each wave of the product feed into a table with one row per product."""
    archive = Archive(spark, archive_dir)
    table = VersionedTable(spark, output or new_scratch_path(spark, "products_latest"))
    for records in archive.deliveries("product_feed").values() or [
        archive.table("product_feed")
    ]:
        upsert_products(table, records)
    return table.read()


def stock_value_by_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize active products by category: total, out-of-stock and unpriced counts, and stock value."""
    price = col("price")
    stock = col("stock")
    has_valid_price = _is_valid_price("price")
    return (
        get_latest_products(Archive(spark, archive_dir).table("product_feed"))
        .filter("active")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            count_if(stock <= 0).alias("out_of_stock"),
            (count("*") - count_if(has_valid_price)).alias("unpriced"),
            F.sum(
                when(has_valid_price & (stock > 0), price * stock).otherwise(0.0)
            ).alias("stock_value"),
        )
    )


def product_price_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each product's price changes between waves, with the relative change."""
    records = (
        Archive(spark, archive_dir)
        .table("product_feed")
        .filter("product_id IS NOT NULL")
    )
    # Deduplicate to one row per product and wave. Using the max price matches the latest-record tie-breaker.
    prices = records.groupBy("product_id", "wave").agg(
        F.max("price").alias("new_price")
    )
    previous_row = lag(struct("new_price")).over(
        Window.partitionBy("product_id").orderBy("wave")
    )
    return (
        prices.withColumn("previous", previous_row)
        .filter(
            "previous IS NOT NULL AND previous.new_price IS DISTINCT FROM new_price"
        )
        .select(
            "product_id",
            "wave",
            col("previous.new_price").alias("old_price"),
            "new_price",
        )
        .withColumn(
            "relative_change",
            when(_is_valid_price("old_price"), col("new_price") / col("old_price") - 1),
        )
    )


def _is_valid_price(price_col: str) -> Column:
    """Check that a price is finite and positive. Spark orders NaN above infinity, so the upper bound rejects it."""
    return (col(price_col) > 0) & (col(price_col) < float("inf"))
