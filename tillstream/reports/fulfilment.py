"""Fulfilment reports on order status transitions, delivery times and lifecycle violations."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    percentile_approx,
    to_date,
    when,
)

from tillstream.functions.times import hours_between, month_start, week_start
from tillstream.operators.quantiles import exact_percentiles
from tillstream.operators.series import date_range_subquery, fill_missing_dates
from tillstream.operators.timeline import with_next_row
from tillstream.plans import status
from tillstream.plans.regions import region_folder, summarize_regions
from tillstream.plans.status import FINAL_STATUSES, STATUSES, has_status, status_column
from tillstream.reports.archive import Archive
from tillstream.session import materialize, new_scratch_path
from tillstream.tables.versioned import PARTITION_COLUMN, VersionedTable

PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99}

# Maps each status to the status that must directly precede it.
PREREQUISITES = {
    status.PREPARING: status.PLACED,
    status.ON_THE_WAY: status.PREPARING,
    status.DELIVERED: status.ON_THE_WAY,
    status.CANCELED: status.PREPARING,
}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def region_summary(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Write tracked, delivered and canceled order counts to a table partitioned by region."""
    archive = Archive(spark, archive_dir)
    summary = VersionedTable(spark, output or new_scratch_path(spark, "region_summary"))
    summary.replace(
        summarize_regions(archive.orders(), archive.events()),
        partition_by=region_folder(),
    )
    return summary.read().drop(PARTITION_COLUMN)


def order_milestones(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the earliest timestamp of each status for every order ID with events."""
    events = Archive(spark, archive_dir).events().filter("order_id IS NOT NULL")
    event_time = col("order_status_timestamp")
    return events.groupBy("order_id").agg(
        *(
            F.min(when(has_status(name), event_time)).alias(f"{status_column(name)}_at")
            for name in STATUSES
        ),
        count("*").alias("event_count"),
        count_if(status.VALID_ORDER_STATUS.broken).alias("unknown_events"),
    )


def status_transitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the frequency and duration in hours of each status transition."""
    steps = status.get_lifecycle_steps(Archive(spark, archive_dir).events()).distinct()
    transitions = with_next_row(
        steps, ["order_id"], ["time", "step"], ["time", "step"]
    ).filter("next IS NOT NULL")
    duration_hours = hours_between("time", "next.time")
    summary = transitions.groupBy(
        col("step").alias("from_status"), col("next.step").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg(duration_hours).alias("mean_hours"),
        F.max(duration_hours).alias("max_hours"),
    )
    return summary.withColumns(
        {name: status.status_for_step(name) for name in ("from_status", "to_status")}
    )


def order_lifecycle_faults(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find orders with skipped or out-of-order steps, both final statuses, or activity after a final status."""
    steps = status.get_lifecycle_steps(Archive(spark, archive_dir).events())
    events = steps.withColumn("order_status", status.status_for_step("step"))
    event_time = col("time")
    orders = events.groupBy("order_id").agg(
        *(
            F.min(when(has_status(name), event_time)).alias(status_column(name))
            for name in STATUSES
        ),
        F.max(when(~has_status(*FINAL_STATUSES), event_time)).alias("last_activity"),
    )

    first_ts = {name: col(status_column(name)) for name in STATUSES}
    ts_pairs = [
        (first_ts[name], first_ts[prereq]) for name, prereq in PREREQUISITES.items()
    ]
    delivered_ts = first_ts[status.DELIVERED]
    canceled_ts = first_ts[status.CANCELED]
    fault_checks = {
        "skipped_step": reduce(
            operator.or_,
            (ts.isNotNull() & prereq_ts.isNull() for ts, prereq_ts in ts_pairs),
        ),
        "out_of_order": reduce(
            operator.or_, (ts < prereq_ts for ts, prereq_ts in ts_pairs)
        ),
        "both_outcomes": delivered_ts.isNotNull() & canceled_ts.isNotNull(),
        "after_end": col("last_activity") > least(delivered_ts, canceled_ts),
    }
    fault_col = explode(
        array(*(when(condition, fault) for fault, condition in fault_checks.items()))
    )
    return orders.select("order_id", fault_col.alias("fault")).filter(
        "fault IS NOT NULL"
    )


def delivery_time_by_region(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of order-to-delivery hours by month and region."""
    deliveries = _get_delivered_orders(Archive(spark, archive_dir)).withColumn(
        "order_month", month_start("order_timestamp")
    )
    summary = exact_percentiles(
        deliveries, ["order_month", "store_region"], "delivery_hours", PERCENTILES
    )
    return summary.withColumnsRenamed({"count": "deliveries", "mean": "mean_hours"})


def approx_delivery_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute approximate all-time percentiles of order-to-delivery hours by region."""
    probabilities = [percent / 100 for percent in PERCENTILES.values()]
    estimates = percentile_approx("delivery_hours", probabilities, _PERCENTILE_ACCURACY)
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    by_region = _get_delivered_orders(Archive(spark, archive_dir)).groupBy(
        "store_region"
    )
    return by_region.agg(count("*").alias("deliveries"), *percentile_cols)


def weekly_order_funnel(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the number of orders that reached each status and the cancellation rate, by week and region."""
    archive = Archive(spark, archive_dir)
    status_counts = [
        count_if(name).alias(name) for name in map(status_column, STATUSES)
    ]
    return (
        status.with_status_flags(archive.orders(), archive.events(), *STATUSES)
        .groupBy(week_start("order_timestamp").alias("week_start"), "store_region")
        .agg(count("*").alias("order_count"), *status_counts)
        .withColumn("cancel_rate", col("canceled") / col("order_count"))
    )


def open_orders_by_day(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return daily opened and closed order counts and the end-of-day backlog for each region."""
    archive = Archive(spark, archive_dir)
    orders = status.with_first_event_time(
        archive.orders(), archive.events(), "closed_at", *FINAL_STATUSES
    )
    opened_date = to_date("order_timestamp")
    closed_date = when(
        col("closed_at").isNotNull(), greatest(to_date("closed_at"), opened_date)
    )
    order_dates = orders.select(
        "store_region", opened_date.alias("opened"), closed_date.alias("closed")
    )
    counts = materialize(
        order_dates.unpivot(
            "store_region", ["opened", "closed"], "movement", "report_date"
        )
        .groupBy("report_date", "store_region")
        .agg(
            *(
                count_if(col("movement") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
    )
    date_range = date_range_subquery(counts.filter("opened > 0"), "report_date")
    backlog = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("store_region").orderBy("report_date")
    )
    return fill_missing_dates(
        counts, ["store_region"], "report_date", date_range
    ).withColumn("still_open", backlog)


def _get_delivered_orders(archive: Archive) -> DataFrame:
    return status.with_delivery_hours(archive.orders(), archive.events()).filter(
        "delivery_hours IS NOT NULL"
    )
