"""Sales reports on order volume by date, region and customer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    row_number,
    to_date,
)

from tillstream.functions.times import month_start, week_start
from tillstream.operators.series import date_range_subquery, fill_missing_dates
from tillstream.operators.stack import union_with_label
from tillstream.plans.customers import current_customers
from tillstream.plans.orders import ORDERS_BY_DATE, daily_order_counts, get_valid_orders
from tillstream.reports.archive import Archive
from tillstream.session import materialize, new_scratch_path
from tillstream.tables.versioned import VersionedTable

TOP_CUSTOMERS = 10

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use at most 8 KB each.
_SKETCH_PRECISION = 14


def daily_orders_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return daily order counts by region with a 7-day moving average, running total and week-over-week change."""
    daily_counts = daily_order_counts(Archive(spark, archive_dir).orders())
    counts = materialize(
        daily_counts.withColumnRenamed("total_daily_orders", "order_count")
    )
    region_window = Window.partitionBy("store_region").orderBy("order_date")
    return fill_missing_dates(
        counts,
        ["store_region"],
        "order_date",
        date_range_subquery(counts, "order_date"),
    ).withColumns(
        {
            "mean_7d": avg("order_count").over(region_window.rowsBetween(-6, 0)),
            "running_total": F.sum("order_count").over(region_window),
            "change_on_week": col("order_count")
            - lag("order_count", 7).over(region_window),
        }
    )


def restated_daily_counts(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily counts after each wave and return the new or restated counts.

    Each refresh adds the counts of the new rows, as the live `orders_by_date` table does for each batch.
    """
    archive = Archive(spark, archive_dir)
    counts_table = VersionedTable(
        spark, output or new_scratch_path(spark, "orders_by_date")
    )
    group_cols = ORDERS_BY_DATE.grouped_by
    count_col = "total_daily_orders"
    snapshots = {}
    for wave, records in archive.deliveries("order_feed").items():
        ORDERS_BY_DATE.add(counts_table, get_valid_orders(records))
        snapshots[wave] = counts_table.read()

    previous_count = lag(count_col, default=0).over(
        Window.partitionBy(group_cols).orderBy("wave")
    )
    return (
        union_with_label("wave", snapshots or {0: daily_order_counts(archive.orders())})
        .select(
            "wave",
            *group_cols,
            previous_count.alias("orders_before"),
            col(count_col).alias("orders_after")
        )
        .filter("orders_after <> orders_before")
        .withColumn("restated", col("orders_before") > 0)
    )


def top_customers_by_region(
    spark: SparkSession, archive_dir: str, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each region's top customers by order count, with their current names. Break ties by lowest ID."""
    archive = Archive(spark, archive_dir)
    counts = (
        archive.orders()
        .groupBy("store_region", "customer_id")
        .agg(count("*").alias("order_count"))
    )
    rank_window = Window.partitionBy("store_region").orderBy(
        desc("order_count"), "customer_id"
    )
    # Spark applies the rank limit within each task first, so no single task sorts all of a region's customers.
    top_customers = materialize(
        counts.withColumn("rank_no", row_number().over(rank_window)).filter(
            col("rank_no") <= top
        )
    )
    top_customer_changes = archive.customer_changes().join(
        top_customers, "customer_id", "left_semi"
    )
    enriched_df = top_customers.join(
        current_customers(top_customer_changes), "customer_id", "left"
    )
    return enriched_df.select(
        "store_region", "rank_no", "customer_id", "order_count", "name"
    )


def orders_by_customer_location(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count orders and customers by the customer's current city, with state subtotals and a grand total."""
    archive = Archive(spark, archive_dir)
    orders_per_customer = archive.orders().groupBy("customer_id").count()
    level = get(lit(["city", "state", None, "total"]), grouping_id().cast("int"))
    return (
        orders_per_customer.join(
            current_customers(archive.customer_changes()), "customer_id", "left"
        )
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            F.sum("count").alias("order_count"),
            count("*").alias("customer_count"),
        )
        .select("level", "state", "city", "order_count", "customer_count")
    )


def customer_cohort_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first-order week."""
    orders = Archive(spark, archive_dir).orders()
    # Pre-aggregate to at most one row per customer and week, regardless of order volume.
    weekly_activity = orders.groupBy(
        "customer_id", week_start("order_timestamp").alias("week")
    ).count()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every customer is active in their cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        weekly_activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "order_count",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def approx_active_customers(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct active customers by month, region, both and overall from stored daily HyperLogLog sketches."""
    orders = Archive(spark, archive_dir).orders()
    daily_sketches = VersionedTable(
        spark, output or new_scratch_path(spark, "daily_buyers")
    )
    daily_sketches.replace(
        orders.groupBy(
            to_date("order_timestamp").alias("order_date"), "store_region"
        ).agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("buyers"),
        )
    )
    level = get(
        lit(["month_region", "month", "region", "total"]), grouping_id().cast("int")
    )
    return (
        daily_sketches.read()
        .withColumn("order_month", month_start("order_date"))
        .cube("order_month", "store_region")
        .agg(
            level.alias("level"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
        .select(
            "level", "order_month", "store_region", "order_count", "customers_estimate"
        )
    )
