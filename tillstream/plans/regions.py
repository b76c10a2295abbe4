"""Regional order summary, partitioned by region so that each team reads only its own partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)

from tillstream.operators.skew import salted_join
from tillstream.plans.orders import ORDERS_SILVER
from tillstream.plans.status import FINAL_STATUSES, STATUS_SILVER, has_status
from tillstream.tables.versioned import PARTITION_COLUMN
from tillstream.warehouse import MaterializedView


def summarize_regions(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count each region's distinct orders with at least one event, and how many were delivered and canceled."""
    status_flags = [
        bool_or(has_status(status)).eqNullSafe(True).alias(status)
        for status in FINAL_STATUSES
    ]
    outcomes_df = events.groupBy("order_id").agg(*status_flags)
    joined_df = salted_join(
        orders.select("order_id", "store_region"), outcomes_df, ["order_id"], "left"
    )
    return (
        joined_df.filter("delivered IS NOT NULL")
        .distinct()
        .groupBy("store_region")
        .agg(
            count("*").alias("order_count"),
            *(count_if(status).alias(status) for status in FINAL_STATUSES)
        )
    )


def region_folder(region: Column | str = "store_region") -> Column:
    """Build a partition value from the sanitized region name and a hash of the original name.

    The hash prevents collisions. Without it, null and the empty string would share a partition directory,
    as would names that differ only in case or Unicode normalization on some file systems.
    """
    sanitized_name = substring(regexp_replace(region, "[^A-Za-z0-9]+", "-"), 1, 40)
    return concat_ws("_", sanitized_name, F.hex(xxhash64(region)))


def read_region_summary(summary_df: DataFrame, region: str | None) -> DataFrame:
    """Read one region's summary row, using partition pruning to skip the other regions' files."""
    region_name = lit(region).cast("string")
    return summary_df.filter(
        (col(PARTITION_COLUMN) == region_folder(region_name))
        & region_name.eqNullSafe(col("store_region"))
    )


REGION_SUMMARY = MaterializedView(
    layer="gold",
    name="region_summary",
    comment="Orders and their outcomes, one folder for each region",
    inputs=[ORDERS_SILVER, STATUS_SILVER],
    query=summarize_regions,
    partition_by=region_folder,
)
