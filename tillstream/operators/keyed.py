"""Reductions to one row per key. These use aggregates, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Nulls sort first, and the remaining columns break ties."""
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    latest_df = rows.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_row"))
    return latest_df.select(*keys, "_row.*").select(rows.columns)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column. Used to merge partial counts."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )
