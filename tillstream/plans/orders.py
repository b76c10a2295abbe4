"""Order pipeline: ingest JSON files, validate the records, and aggregate daily counts by region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, to_date

from tillstream.functions.times import parse_time
from tillstream.operators.quality import Action, Rule, passes_drop_rules
from tillstream.plans.feeds import ORDERS
from tillstream.warehouse import RawTable, SummedView, ValidatedTable, quarantine_table

ORDER_COLUMNS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "store_region",
    "notifications",
)

VALID_NOTIFICATIONS = Rule(
    "valid_notifications", "notifications IN ('Y', 'N')", Action.WARN
)
# The reporting period begins at the start of 2026; the lower bound is exclusive.
VALID_DATE = Rule(
    "valid_date", "order_timestamp > TIMESTAMP '2026-01-01 00:00:00Z'", Action.DROP
)
VALID_ID = Rule("valid_id", "customer_id IS NOT NULL", Action.FAIL)
ORDER_RULES = (VALID_NOTIFICATIONS, VALID_DATE, VALID_ID)


def parse_orders(df: DataFrame) -> DataFrame:
    """Parse `order_timestamp` into the timestamp type that the quality rules expect."""
    return df.withColumn("order_timestamp", parse_time("order_timestamp"))


def get_valid_orders(df: DataFrame) -> DataFrame:
    """Return parsed orders that pass the drop rules. Duplicates are retained."""
    return parse_orders(df).filter(passes_drop_rules(ORDER_RULES))


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Count orders by UTC date and region. Null regions form their own group."""
    grouped_orders = orders.groupBy(
        to_date("order_timestamp").alias("order_date"), "store_region"
    )
    return grouped_orders.agg(count("*").alias("total_daily_orders"))


ORDERS_BRONZE = RawTable(
    layer="bronze",
    name="orders_bronze",
    comment="Every order as it was sent",
    feed=ORDERS,
    protected=True,
)

ORDERS_QUARANTINE = quarantine_table("orders_quarantine", ORDERS_BRONZE, ORDER_RULES)

ORDERS_SILVER = ValidatedTable(
    layer="silver",
    name="orders_silver",
    comment="Orders with a readable time in the reporting period",
    source=ORDERS_BRONZE,
    select=lambda df: parse_orders(df).select(*ORDER_COLUMNS),
    rules=ORDER_RULES,
    quarantine=ORDERS_QUARANTINE,
)

ORDERS_BY_DATE = SummedView(
    layer="gold",
    name="orders_by_date",
    comment="Orders counted by day and region",
    inputs=[ORDERS_SILVER],
    query=daily_order_counts,
    grouped_by=["order_date", "store_region"],
)
