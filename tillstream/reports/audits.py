"""Audits for rows that are dropped, duplicated or delayed between source systems and reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    trim,
    when,
)

from tillstream.functions.times import (
    epoch_to_timestamp,
    parse_time,
    week_start,
    whole_days_between,
)
from tillstream.operators.keyed import add_up
from tillstream.operators.quality import passes_drop_rules
from tillstream.operators.series import date_range_subquery, fill_missing_dates
from tillstream.operators.sketches import find_heavy_hitters
from tillstream.operators.stack import union_with_label
from tillstream.plans.orders import ORDER_RULES, parse_orders, get_valid_orders
from tillstream.reports.archive import DELIVERY_COLUMNS, RAW_TABLES, Archive
from tillstream.session import materialize

HOT_KEY_SHARE = 0.01

# Feeds with weekly deliveries, mapped to their archive tables.
WEEKLY_FEEDS = {
    "orders": "order_feed",
    "status": "status_feed",
    "customers": "customer_feed",
    "employees": "employee_feed",
}
CHAIN_FEEDS = {raw_table.feed.name: name for name, raw_table in RAW_TABLES.items()}
FRANCHISE_FEEDS = {
    "customers": "franchise_customer_feed",
    "employees": "franchise_employee_feed",
}

# A week's volume is anomalous if it differs from the median of the preceding baseline weeks by more than this factor.
_VOLUME_ANOMALY_FACTOR = 2
_BASELINE_WEEKS = 4


def file_lineage_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rows read, kept, dropped and resent per order file, with the time range of the kept rows."""
    orders = parse_orders(Archive(spark, archive_dir).table("order_feed"))
    file_keys = ["wave", "landing_file"]
    totals = (
        orders.withColumn(
            "kept_at", when(passes_drop_rules(ORDER_RULES), col("order_timestamp"))
        )
        .groupBy(file_keys)
        .agg(
            count("*").alias("rows_read"),
            count("kept_at").alias("rows_kept"),
            (count("*") - count("kept_at")).alias("rows_dropped"),
            F.min("kept_at").alias("first_order_at"),
            F.max("kept_at").alias("last_order_at"),
            count("order_id").alias("with_id"),
        )
    )
    # Count first arrivals rather than resent rows: joining on both ID and time avoids skew from hot keys.
    arrivals = orders.groupBy("order_id", "landed_at", *file_keys).count()
    first_seen = orders.groupBy("order_id").agg(F.min("landed_at").alias("landed_at"))
    first_counts = (
        arrivals.join(first_seen, ["order_id", "landed_at"])
        .groupBy(file_keys)
        .agg(F.sum("count").alias("firsts"))
    )
    resent_rows = col("with_id") - coalesce("firsts", lit(0))
    return (
        totals.join(first_counts, file_keys, "left")
        .withColumn("resent_rows", resent_rows)
        .drop("with_id", "firsts")
    )


def orphan_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find unmatched join keys: events without an order, orders without events, orders without a customer."""
    archive = Archive(spark, archive_dir)
    orders = archive.orders()
    order_id_counts = _count_key_occurrences(
        "order_id", orders, archive.table("status_feed")
    )
    customer_id_counts = _count_key_occurrences(
        "customer_id", orders, archive.table("customer_feed")
    )

    def build_finding(kind: str, source_column: str, reference_column: str) -> Column:
        is_orphan = (col(source_column) > 0) & (
            (col(reference_column) == 0) | col("orphan_id").isNull()
        )
        return when(
            is_orphan,
            struct(
                lit(kind).alias("kind"),
                "orphan_id",
                col(source_column).alias("row_count"),
            ),
        )

    def explode_findings(counts: DataFrame, *findings: Column) -> DataFrame:
        return counts.select(inline(array_compact(array(*findings))))

    return explode_findings(
        order_id_counts,
        build_finding("event_without_order", "in_other", "in_orders"),
        build_finding("order_without_event", "in_orders", "in_other"),
    ).union(
        explode_findings(
            customer_id_counts,
            build_finding("order_without_customer", "in_orders", "in_other"),
        )
    )


def duplicate_orders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate orders, whether exact or conflicting, and count the extra rows they add through join fan-out."""
    archive = Archive(spark, archive_dir)
    variant = struct(
        "order_timestamp", "customer_id", "store_region", "notifications"
    ).alias("variant")
    duplicates = (
        get_valid_orders(archive.table("order_feed"))
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(variant).alias("variants"),
            count_distinct("wave").alias("waves"),
        )
        .filter("copies > 1")
    )
    event_counts = (
        archive.table("status_feed").groupBy("order_id").agg(count("*").alias("events"))
    )
    extra_rows = (col("copies") - 1) * coalesce("events", lit(0))
    return (
        duplicates.join(event_counts, "order_id", "left")
        .withColumn("extra_joined_rows", extra_rows)
        .drop("events")
    )


def feed_lateness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a per-feed histogram of whole days from event time to landing, with the cumulative share landed."""
    archive = Archive(spark, archive_dir)

    def compute_delays(table: str, event_time: Column) -> DataFrame:
        return archive.table(table).select(
            whole_days_between(event_time, "landed_at").alias("delay_days")
        )

    delays_by_feed = {
        "orders": compute_delays("order_feed", parse_time("order_timestamp")),
        "status": compute_delays("status_feed", parse_time("status_timestamp")),
        "customers": compute_delays(
            "customer_feed", epoch_to_timestamp(col("change_epoch"))
        ),
    }
    histogram = (
        union_with_label("feed", delays_by_feed)
        .groupBy("feed", "delay_days")
        .agg(count("*").alias("row_count"))
    )
    is_delay_known = col("delay_days").isNotNull()
    feed_window = Window.partitionBy("feed", is_delay_known)
    cumulative_share = F.sum("row_count").over(
        feed_window.orderBy("delay_days")
    ) / F.sum("row_count").over(feed_window)
    return histogram.withColumn("share_landed", when(is_delay_known, cumulative_share))


def delivery_volumes(
    spark: SparkSession, archive_dir: str, feeds: Mapping[str, str] = WEEKLY_FEEDS
) -> DataFrame:
    """Count files and rows per feed and week, with a `verdict` comparing the row count to a rolling median.

    Quality rules only check rows that arrive. This flags deliveries that are 'missing', 'short' or a 'surge'.
    """
    archive = Archive(spark, archive_dir)
    arrivals = union_with_label(
        "feed",
        {
            feed: archive.table(name).select(*DELIVERY_COLUMNS)
            for feed, name in feeds.items()
        },
    )
    volumes = materialize(
        arrivals.groupBy("feed", week_start("landed_at").alias("week_start")).agg(
            count_distinct("wave", "landing_file").alias("files"),
            count("*").alias("row_count"),
        )
    )
    all_weeks = fill_missing_dates(
        volumes,
        ["feed"],
        "week_start",
        date_range_subquery(volumes, "week_start", step=7),
    )

    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("week_start")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    verdict = (
        when(row_count == 0, "missing")
        .when(row_count * _VOLUME_ANOMALY_FACTOR < baseline, "short")
        .when(row_count > baseline * _VOLUME_ANOMALY_FACTOR, "surge")
        .otherwise("usual")
    )
    return all_weeks.withColumn(
        "usual_rows", percentile(row_count, 0.5).over(baseline_window)
    ).withColumn("verdict", verdict)


def repeated_deliveries(
    spark: SparkSession, archive_dir: str, feeds: Mapping[str, str] = CHAIN_FEEDS
) -> DataFrame:
    """Count the rows in each landed file that are exact duplicates of a previously received record.

    Ingestion tracks files by path, so a file resent under a new name is loaded again. It appears
    here with a `repeated_share` of 1.
    """
    archive = Archive(spark, archive_dir)
    file_keys = ["wave", "landing_file"]

    def build_count_deltas(df: DataFrame) -> DataFrame:
        by_payload = df.groupBy(df.drop(*DELIVERY_COLUMNS).columns)
        first_arrivals = by_payload.agg(
            F.min(struct("landed_at", *file_keys)).alias("earliest")
        ).select("earliest.*")
        # Count every row as a duplicate, then subtract one for each record's first arrival.
        increments = df.select(
            *file_keys, lit(1).alias("row_count"), lit(1).alias("repeated_rows")
        )
        return increments.union(first_arrivals.select(*file_keys, lit(0), lit(-1)))

    deltas = union_with_label(
        "feed",
        {feed: build_count_deltas(archive.table(name)) for feed, name in feeds.items()},
    )
    return add_up(deltas, ["feed", *file_keys]).withColumn(
        "repeated_share", col("repeated_rows") / col("row_count")
    )


def franchise_delivery_volumes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report weekly franchise feed volumes, flagging missing or short uploads and backlog surges."""
    return delivery_volumes(spark, archive_dir, FRANCHISE_FEEDS)


def franchise_repeated_deliveries(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the share of duplicate rows in each franchise file to identify resent files."""
    return repeated_deliveries(spark, archive_dir, FRANCHISE_FEEDS)


def hot_ids(
    spark: SparkSession, archive_dir: str, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find hot keys with at least `min_share` of a feed's rows, using sketches rather than full counts."""
    archive = Archive(spark, archive_dir)
    ids = {
        "orders": archive.table("order_feed").selectExpr("customer_id AS hot_id"),
        "status": archive.table("status_feed").selectExpr("order_id AS hot_id"),
        "customers": archive.table("customer_feed").selectExpr("customer_id AS hot_id"),
    }
    return find_heavy_hitters(
        union_with_label("feed", ids), ["feed"], "hot_id", min_share
    ).withColumnRenamed("total_rows", "feed_rows")


def region_spellings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find region names that differ from a more common spelling only in case, accents or surrounding spaces.

    Reports match regions exactly, so each variant causes its region's orders to be undercounted.
    """
    orders = Archive(spark, archive_dir).orders().filter("store_region IS NOT NULL")
    spellings = orders.groupBy("store_region").agg(count("*").alias("order_count"))
    normalized = spellings.withColumn(
        "folded", collate(trim("store_region"), "UNICODE_CI_AI")
    )
    most_common = F.min(struct(-col("order_count"), "store_region"))["store_region"]
    canonical_spellings = normalized.groupBy("folded").agg(
        most_common.alias("usual_spelling")
    )
    variants = normalized.join(canonical_spellings, "folded").filter(
        "store_region <> usual_spelling"
    )
    return variants.select("store_region", "usual_spelling", "order_count")


def _count_key_occurrences(key: str, orders: DataFrame, other: DataFrame) -> DataFrame:
    """Count rows per key in each input. Unlike a join, a union lets partial aggregation reduce hot keys early."""
    combined = union_with_label(
        "side", {"orders": orders.select(key), "other": other.select(key)}
    )
    counts = [
        count_if(col("side") == side).alias(f"in_{side}")
        for side in ("orders", "other")
    ]
    return combined.groupBy(col(key).alias("orphan_id")).agg(*counts)
