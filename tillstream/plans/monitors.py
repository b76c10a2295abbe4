"""Incrementally updated tables for operational monitoring.

Monitors stream from the raw tables, so delays or failures in the silver tables do not block them. Data can
arrive weeks late; every monitor updates its historical results with late rows instead of dropping them.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, lit, struct, when, window

from tillstream.operators.cdc import latest_state, mark_deletes
from tillstream.operators.keyed import add_up
from tillstream.operators.skew import salted_join
from tillstream.plans.customers import (
    CUSTOMER_CHANGES,
    CUSTOMERS_BRONZE_RAW,
    clean_changes,
)
from tillstream.plans.orders import ORDERS_BRONZE, get_valid_orders
from tillstream.plans.status import (
    EVENT_COLUMNS,
    FINAL_STATUSES,
    STATUS_BRONZE,
    events_with_orders,
    has_status,
    get_lifecycle_steps,
    status_for_step,
    parse_events,
)
from tillstream.session import materialize, scratch
from tillstream.streaming.joins import append_stream_join
from tillstream.streaming.keyed import append_new_keys, upsert_stream
from tillstream.streaming.runs import Batch, run_available_now, write_stream_to_table
from tillstream.tables.versioned import VersionedTable
from tillstream.warehouse import MaintainedTable, MaterializedView

MATCH_HOURS = 168
DEADLINE_HOURS = 72


def count_hourly_orders(
    table: VersionedTable, order_records: DataFrame
) -> Iterator[Batch]:
    """Count total orders and orders with notifications enabled, by hour and region."""
    keys = ["hour_start", "store_region"]
    counts_df = get_valid_orders(order_records).select(
        date_trunc("hour", "order_timestamp").alias("hour_start"),
        "store_region",
        lit(1).alias("order_count"),
        _indicator(col("notifications") == "Y").alias("notified_orders"),
    )
    return upsert_stream(table, counts_df, partial(add_up, keys=keys))


def watch_cancellations(
    table: VersionedTable, status_records: DataFrame
) -> Iterator[Batch]:
    """Track the cancellation rate among final-status events in 24-hour windows that slide every 6 hours."""
    keys = ["window_start", "window_end"]

    def aggregate_windows(df: DataFrame) -> DataFrame:
        cancellation_rate = col("canceled") / (col("delivered") + col("canceled"))
        return add_up(df.drop("cancel_share"), keys).withColumn(
            "cancel_share", cancellation_rate
        )

    counts_df = parse_events(status_records.filter(has_status(*FINAL_STATUSES))).select(
        window("order_status_timestamp", "24 hours", "6 hours"),
        *(_indicator(has_status(status)).alias(status) for status in FINAL_STATUSES),
    )
    flattened_df = counts_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *FINAL_STATUSES
    )
    return upsert_stream(table, flattened_df, aggregate_windows)


def pass_on_distinct_events(
    table: VersionedTable, status_records: DataFrame
) -> Iterator[Batch]:
    """Append deduplicated events. Timestamps are compared after parsing, so their format does not matter."""
    events_df = parse_events(status_records).select(*EVENT_COLUMNS)
    return write_stream_to_table(
        events_df,
        table,
        lambda batch_df, metadata: append_new_keys(
            table, batch_df, EVENT_COLUMNS, metadata
        ),
    )


def match_first_week(
    table: VersionedTable, order_records: DataFrame, status_records: DataFrame
) -> Iterator[Batch]:
    """Join each order to the events in its first week and append the matches, regardless of arrival order."""

    def join_first_week_events(orders_df: DataFrame, events_df: DataFrame) -> DataFrame:
        week_end = col("order_timestamp") + expr(f"INTERVAL {MATCH_HOURS} HOURS")
        in_first_week = col("order_status_timestamp").between(
            col("order_timestamp"), week_end
        )
        return events_with_orders(orders_df, events_df, stored=True).filter(
            in_first_week
        )

    orders_df = get_valid_orders(order_records).select(
        "order_id", "order_timestamp", "store_region"
    )
    events_df = parse_events(status_records).select(*EVENT_COLUMNS)
    return append_stream_join(
        table, orders_df, events_df, join_first_week_events, ["order_id"]
    )


def track_latest_status(
    table: VersionedTable, status_records: DataFrame
) -> Iterator[Batch]:
    """Upsert each order's latest status by event time. Ties go to the later lifecycle step."""

    def aggregate_latest_status(df: DataFrame) -> DataFrame:
        latest = F.max(struct("order_status_timestamp", "step"))
        orders_df = df.groupBy("order_id").agg(
            latest.alias("latest"), F.sum("event_count").alias("event_count")
        )
        status_df = orders_df.select(
            "order_id",
            status_for_step("latest.step").alias("order_status"),
            "latest.*",
            "event_count",
        )
        return status_df.withColumn("is_open", ~has_status(*FINAL_STATUSES))

    steps_df = get_lifecycle_steps(parse_events(status_records)).withColumnRenamed(
        "time", "order_status_timestamp"
    )
    return upsert_stream(
        table, steps_df.withColumn("event_count", lit(1)), aggregate_latest_status
    )


def track_order_spans(
    table: VersionedTable, order_records: DataFrame, status_records: DataFrame
) -> Iterator[Batch]:
    """Track the earliest order time, earliest close time and latest event time for each order ID."""

    def aggregate_spans(df: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(name).alias(name) for name in ("order_timestamp", "closed_at")
        ]
        return df.groupBy("order_id").agg(
            *min_timestamps, F.max("last_event_at").alias("last_event_at")
        )

    event_time = col("order_status_timestamp")
    events_df = parse_events(status_records).select(
        "order_id",
        when(has_status(*FINAL_STATUSES), event_time).alias("closed_at"),
        event_time.alias("last_event_at"),
    )
    orders_df = get_valid_orders(order_records).select("order_id", "order_timestamp")
    return upsert_stream(
        table,
        orders_df.unionByName(events_df, allowMissingColumns=True),
        aggregate_spans,
    )


def standing_alerts(spans: DataFrame) -> DataFrame:
    """Return orders not closed by their deadline, as of the latest event time across all orders."""
    max_event_time = spans.agg(F.max("last_event_at")).scalar()
    deadline = col("order_timestamp") + expr(f"INTERVAL {DEADLINE_HOURS} HOURS")
    is_open_or_late = col("closed_at").isNull() | (col("closed_at") > deadline)
    overdue_df = spans.filter(
        col("order_id").isNotNull() & (deadline <= max_event_time) & is_open_or_late
    )
    return overdue_df.select(
        "order_id", "order_timestamp", deadline.alias("deadline"), "closed_at"
    )


def with_recipients(
    final_events_df: DataFrame, order_records: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Enrich distinct final-status events with the `customer_id` and current `email` of each opted-in customer.

    `is_waiting` is true if the order or its opted-in customer has not arrived yet. Deleted customers have a null email.
    """
    opted_in_customer_id = when(col("notifications") == "Y", col("customer_id")).alias(
        "customer_id"
    )
    orders_df = get_valid_orders(order_records).select(
        "order_id", opted_in_customer_id, lit(True).alias("has_order")
    )
    matched_orders_df = orders_df.join(
        final_events_df, "order_id", "left_semi"
    ).distinct()
    enriched_events_df = materialize(
        final_events_df.join(matched_orders_df, "order_id", "left")
    )

    changes_df = clean_changes(customer_records).join(
        enriched_events_df, "customer_id", "left_semi"
    )
    customers_df = latest_state(
        mark_deletes(changes_df, CUSTOMER_CHANGES), CUSTOMER_CHANGES
    )
    emails_df = customers_df.select(
        "customer_id", "email", lit(True).alias("has_customer")
    )
    is_waiting = "has_order IS NULL OR (customer_id IS NOT NULL AND has_customer IS NULL) AS is_waiting"
    joined_df = salted_join(enriched_events_df, emails_df, ["customer_id"], "left")
    return joined_df.selectExpr(
        "order_id", "customer_id", "order_status", "email", is_waiting
    )


def queue_notifications(
    table: VersionedTable,
    status_records: DataFrame,
    order_records: DataFrame,
    customer_records: DataFrame,
) -> Iterator[Batch]:
    """Enqueue one notification per order, opted-in customer and final status, skipping any already queued.

    Events that arrive before their order or customer are buffered in a pending table and retried on every refresh.
    Messages are enqueued before their events leave that table, so replaying a batch cannot lose or duplicate one.
    """
    pending_table = VersionedTable(table.spark, f"{table.folder}/waiting")

    def enqueue_batch(events_df: DataFrame) -> Batch:
        with scratch(table.spark):
            candidates_df = materialize(
                (
                    events_df.union(pending_table.read())
                    if pending_table.position()
                    else events_df
                ).distinct()
            )
            enriched_df = materialize(
                with_recipients(candidates_df, order_records, customer_records)
            )
            messages_df = enriched_df.filter("email IS NOT NULL").drop("is_waiting")
            version = append_new_keys(
                table, messages_df, ["order_id", "customer_id", "order_status"]
            )
            pending_table.replace(
                enriched_df.filter("is_waiting").select(events_df.columns).distinct()
            )
        return Batch.of(version)

    final_events_df = (
        status_records.filter(has_status(*FINAL_STATUSES))
        .select("order_id", "order_status")
        .dropna()
    )
    batch_results = {}
    writer = final_events_df.writeStream.foreachBatch(
        lambda events_df, batch_id: batch_results.update(
            {batch_id: enqueue_batch(events_df)}
        )
    )
    for batch in run_available_now(table.spark, writer, table.checkpoint):
        yield replace(batch, rows_added=batch_results[batch.batch_id].rows_added)
    if (
        not batch_results
        and pending_table.row_count()
        and (retry_batch := enqueue_batch(pending_table.read())).rows_added
    ):
        yield retry_batch


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


HOURLY_ORDERS = MaintainedTable(
    layer="gold",
    name="hourly_orders",
    comment="Orders counted by hour and region",
    streams=[ORDERS_BRONZE],
    maintain=count_hourly_orders,
)

CANCELLATION_WINDOWS = MaintainedTable(
    layer="gold",
    name="cancellation_windows",
    comment="Deliveries and cancellations in sliding 24-hour windows",
    streams=[STATUS_BRONZE],
    maintain=watch_cancellations,
)

DISTINCT_EVENTS = MaintainedTable(
    layer="silver",
    name="distinct_events",
    comment="Each status event once",
    streams=[STATUS_BRONZE],
    maintain=pass_on_distinct_events,
)

FIRST_WEEK_EVENTS = MaintainedTable(
    layer="gold",
    name="first_week_events",
    comment="Each order with the events of its first week",
    streams=[ORDERS_BRONZE, STATUS_BRONZE],
    maintain=match_first_week,
)

LATEST_STATUS = MaintainedTable(
    layer="gold",
    name="latest_status",
    comment="Each order's latest status",
    streams=[STATUS_BRONZE],
    maintain=track_latest_status,
)

ORDER_SPANS = MaintainedTable(
    layer="silver",
    name="order_spans",
    comment="When each order was placed, closed and last heard of",
    streams=[ORDERS_BRONZE, STATUS_BRONZE],
    maintain=track_order_spans,
)

OVERDUE_ORDERS = MaterializedView(
    layer="gold",
    name="overdue_orders",
    comment="Alerts for orders that were neither delivered nor canceled in time",
    inputs=[ORDER_SPANS],
    query=standing_alerts,
)

NOTIFICATION_OUTBOX = MaintainedTable(
    layer="gold",
    name="notification_outbox",
    comment="Messages about finished orders, for a mailer to send",
    streams=[STATUS_BRONZE],
    lookups=[ORDERS_BRONZE, CUSTOMERS_BRONZE_RAW],
    maintain=queue_notifications,
)
