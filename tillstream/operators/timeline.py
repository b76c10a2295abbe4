"""Skew-resistant lead and as-of join operators over each key's time-ordered rows.

A plain window would sort all rows of a hot key in a single task. These operators bucket time into
periods, partition by key and period, and send only the period boundary rows through a per-key task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillstream.functions.times import period_number
from tillstream.operators.skew import Salting, validate_join_key_types


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `next`, a struct of `columns` from the key's next row, or null for its last row.

    The first `order_by` column must be a non-null timestamp. Rows must be unique on `keys` and `order_by`.
    """
    payload = struct(*columns)
    period_window = Window.partitionBy(*keys, "_period").orderBy(*order_by)
    with_lead_df = df.withColumn(
        "_period", period_number(col(order_by[0]), hours=1)
    ).withColumns(
        {
            "next": lead(payload).over(period_window),
            "_first": row_number().over(period_window) == 1,
        }
    )
    # The first and last rows of all a key's periods share one window partition; interior rows stay in their period.
    is_interior = ~col("_first") & col("next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_period"))
    ).orderBy(*order_by)
    filled_df = with_lead_df.withColumn(
        "next", coalesce("next", lead(payload).over(boundary_window))
    )
    return filled_df.drop("_period", "_first")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Add a `version` struct to each event, holding its key's latest version at or before the event time.

    Each event produces exactly one row, with a null `version` if none matches. Versions must be unique
    on key and time. The two sides are unioned and sorted rather than joined, which avoids join fan-out.
    """
    validate_join_key_types(events, versions, keys)
    payload_columns = [
        name for name in versions.columns if name not in (*keys, version_time)
    ]
    partition_columns = [*keys, "_period"]
    timed_events = events.withColumn("_time", col(event_time))
    timed_versions = versions.dropna(subset=[*keys, version_time]).select(
        *keys,
        col(version_time).alias("_time"),
        struct(version_time, *payload_columns).alias("version")
    )
    period = period_number(col("_time"), hours=24)
    timed_events = timed_events.withColumn("_period", period)
    timed_versions = timed_versions.withColumn("_period", period)
    timed_versions = timed_versions.unionByName(
        _get_period_start_versions(timed_events, timed_versions, keys)
    )

    salting = Salting.measure(timed_events, partition_columns)
    combined_df = salting.spread(timed_events, "_salt").withColumn(
        "_is_event", lit(True)
    )
    combined_df = combined_df.unionByName(
        salting.replicate(timed_versions, "_salt"), allowMissingColumns=True
    )
    forward_fill_window = (
        Window.partitionBy(*partition_columns, "_salt")
        .orderBy("_time", asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = combined_df.withColumn(
        "version", last("version", ignorenulls=True).over(forward_fill_window)
    )
    return filled_df.filter("_is_event").select(*events.columns, "version")


def _get_period_start_versions(
    events: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the version in effect at the start of the period, for each key and period that has events."""
    partition_columns = [*keys, "_period"]
    periods_df = (
        events.select(*partition_columns, lit(True).alias("_asked"))
        .unionByName(
            versions.select(*partition_columns, "version"), allowMissingColumns=True
        )
        .groupBy(*partition_columns)
        .agg(F.max("_asked").alias("_asked"), F.max("version").alias("version"))
    )
    prior_periods_window = (
        Window.partitionBy(*keys)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = periods_df.withColumn(
        "version", last("version", ignorenulls=True).over(prior_periods_window)
    )
    start_versions = filled_df.filter(col("_asked") & col("version").isNotNull())
    return start_versions.select(
        *partition_columns, lit(None).alias("_time"), "version"
    )
