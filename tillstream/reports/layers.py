"""Publish archived orders as bronze, silver and gold catalog tables for SQL users."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillstream.operators.quality import enforce_rules
from tillstream.plans.orders import ORDERS_BRONZE, ORDERS_BY_DATE, ORDERS_SILVER
from tillstream.reports.archive import Archive
from tillstream.session import new_scratch_path
from tillstream.tables.catalog import Catalog
from tillstream.warehouse import Dataset, ManualTable, Warehouse


def publish_order_layers(
    spark: SparkSession, archive_dir: str, output: str | None = None, prefix: str = ""
) -> DataFrame:
    """Set up the layers, publish raw, validated and aggregated orders, and return their catalog metadata.

    Set a layer `prefix` when sharing a catalog with a live warehouse, or these tables replace its catalog entries.
    """
    catalog = Catalog(spark, prefix)
    warehouse = Warehouse(
        spark, output or new_scratch_path(spark, "order_layers"), catalog=catalog
    )
    warehouse.set_up()

    def publish_snapshot(template: Dataset, df: DataFrame) -> DataFrame:
        snapshot = ManualTable(
            layer=template.layer,
            name=template.name,
            comment=template.comment,
            protected=template.protected,
        )
        warehouse.table(snapshot).replace(df)
        warehouse.publish(snapshot)
        return spark.table(catalog.name(template.layer, template.name))

    bronze = publish_snapshot(
        ORDERS_BRONZE, Archive(spark, archive_dir).table("order_feed")
    )
    silver = publish_snapshot(
        ORDERS_SILVER, enforce_rules(ORDERS_SILVER.select(bronze), ORDERS_SILVER.rules)
    )
    publish_snapshot(ORDERS_BY_DATE, ORDERS_BY_DATE.query(silver))
    published_tables = {
        (dataset.layer, dataset.name)
        for dataset in (ORDERS_BRONZE, ORDERS_SILVER, ORDERS_BY_DATE)
    }
    registered_tables = [
        table for table in catalog.tables() if table in published_tables
    ]
    return reduce(
        DataFrame.union,
        (describe_table(catalog, *table) for table in registered_tables),
    )


def describe_table(catalog: Catalog, layer: str, name: str) -> DataFrame:
    """Return one row with a table's properties, comment and row count, all read through the catalog."""
    description = catalog.describe(layer, name)
    return catalog.spark.table(catalog.name(layer, name)).select(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        lit(description.properties["quality"]).alias("quality"),
        lit(description.properties["reset_allowed"] == "true").alias("reset_allowed"),
        lit(description.comment).alias("table_comment"),
        count("*").alias("row_count"),
    )
