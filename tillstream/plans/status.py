"""Status event pipeline: from landed JSON files to gold tables that join each event to its order."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, col, elt, lit, when

from tillstream.functions.times import hours_between, parse_time, whole_days_between
from tillstream.operators.quality import Action, Rule
from tillstream.operators.skew import salted_join
from tillstream.plans.feeds import STATUS
from tillstream.plans.orders import ORDERS_SILVER
from tillstream.warehouse import JoinedView, RawTable, ValidatedTable

# Order statuses in lifecycle order. The last two are terminal.
STATUSES = ("placed", "preparing", "on the way", "delivered", "canceled")
PLACED, PREPARING, ON_THE_WAY, DELIVERED, CANCELED = STATUSES
FINAL_STATUSES = (DELIVERED, CANCELED)

EVENT_COLUMNS = ("order_id", "order_status", "order_status_timestamp")

VALID_ORDER_STATUS = Rule(
    "valid_order_status", f"order_status IN {STATUSES}", Action.WARN
)
STATUS_RULES = (VALID_ORDER_STATUS,)


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse `status_timestamp` into `order_status_timestamp` and drop the raw column."""
    return raw_events.withColumn(
        "order_status_timestamp", parse_time("status_timestamp")
    ).drop("status_timestamp")


def has_status(*statuses: str) -> Column:
    """Return a predicate for events whose status exactly matches one of `statuses`."""
    return col("order_status").isin(*statuses)


def status_column(status: str) -> str:
    """Convert a status to a column name."""
    return status.replace(" ", "_")


def get_lifecycle_steps(events: DataFrame) -> DataFrame:
    """Return events with an order ID, a `time` and a known status, encoded as a 1-based `step`."""
    step = array_position(lit(list(STATUSES)), col("order_status")).cast("int")
    known_events = events.filter(has_status(*STATUSES))
    return known_events.select(
        "order_id", col("order_status_timestamp").alias("time"), step.alias("step")
    ).dropna()


def status_for_step(step: Column | str) -> Column:
    """Map a `step` from `get_lifecycle_steps` back to its status."""
    return elt(step, *map(lit, STATUSES))


def with_status_flags(
    orders: DataFrame, events: DataFrame, *statuses: str
) -> DataFrame:
    """Add a boolean column per status, true if the order has such an event, even with a null timestamp."""
    flags = [
        bool_or(has_status(status)).alias(status_column(status)) for status in statuses
    ]
    order_flags = events.filter(has_status(*statuses)).groupBy("order_id").agg(*flags)
    return salted_join(orders, order_flags, ["order_id"], "left").fillna(
        False, list(map(status_column, statuses))
    )


def with_first_event_time(
    orders: DataFrame, events: DataFrame, column: str, *statuses: str
) -> DataFrame:
    """Add `column` with each order's earliest non-null event timestamp for any of `statuses`."""
    first_times = (
        events.filter(has_status(*statuses))
        .groupBy("order_id")
        .agg(F.min("order_status_timestamp").alias(column))
    )
    return salted_join(orders, first_times, ["order_id"], "left")


def with_delivery_hours(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add `delivery_hours` from order to first delivery; null if undelivered or the duration is negative."""
    hours = hours_between("order_timestamp", "delivered_at")
    with_delivered_at = with_first_event_time(orders, events, "delivered_at", DELIVERED)
    return with_delivered_at.withColumn("delivery_hours", when(hours >= 0, hours)).drop(
        "delivered_at"
    )


def events_with_orders(
    orders: DataFrame, events: DataFrame, stored: bool = False
) -> DataFrame:
    """Inner join events to orders on `order_id`, returning one row per matching pair.

    Set `stored` when both inputs are read from files with no intervening shuffle, which avoids a sort.
    """
    order_columns = ["order_id", "order_timestamp", "store_region"]
    pairs = salted_join(
        events.select(*EVENT_COLUMNS),
        orders.select(order_columns),
        ["order_id"],
        stored=stored,
    )
    return pairs.select(*order_columns, "order_status", "order_status_timestamp")


def days_until(pairs: DataFrame, status: str, column: str) -> DataFrame:
    """Filter order-event pairs to `status` and add `column` with the whole days from order to event."""
    return pairs.filter(has_status(status)).withColumn(
        column, whole_days_between("order_timestamp", "order_status_timestamp")
    )


STATUS_BRONZE = RawTable(
    layer="bronze",
    name="status_bronze",
    comment="Every status event as it was sent",
    feed=STATUS,
    protected=True,
)

STATUS_SILVER = ValidatedTable(
    layer="silver",
    name="status_silver",
    comment="All status events, with their time parsed",
    source=STATUS_BRONZE,
    select=lambda df: parse_events(df).select(*EVENT_COLUMNS),
    rules=STATUS_RULES,
)

FULL_ORDER_INFO = JoinedView(
    layer="gold",
    name="full_order_info",
    comment="Each status event together with its order",
    inputs=[ORDERS_SILVER, STATUS_SILVER],
    query=partial(events_with_orders, stored=True),
    joined_on=["order_id"],
)

CANCELLED_ORDERS = ValidatedTable(
    layer="gold",
    name="cancelled_orders",
    comment="Cancellations, with the whole days since the order",
    source=FULL_ORDER_INFO,
    select=partial(days_until, status=CANCELED, column="days_to_cancel"),
)

DELIVERED_ORDERS = ValidatedTable(
    layer="gold",
    name="delivered_orders",
    comment="Deliveries, with the whole days since the order",
    source=FULL_ORDER_INFO,
    select=partial(days_until, status=DELIVERED, column="days_to_delivery"),
)
