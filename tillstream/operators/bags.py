"""Null-safe comparison of two tables as bags (multisets) of rows, where duplicates count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillstream.operators.stack import union_with_label

_COPIES_PER_BLOCK = 10_000


def bag_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per unmatched occurrence on either side, with `change_type` 'added' or 'removed'.

    Heavily duplicated rows are exploded in blocks that are rebalanced across tasks to avoid skew.
    """
    count_diff = col("_after") - col("_before")
    blocks = (
        _count_row_copies(before, after)
        .filter(count_diff != 0)
        .select(
            when(count_diff > 0, "added").otherwise("removed").alias("change_type"),
            *after.columns,
            explode(sequence(F.abs(count_diff), lit(1), lit(-_COPIES_PER_BLOCK))).alias(
                "_left"
            ),
        )
    )
    copies = explode(sequence(lit(1), least("_left", lit(_COPIES_PER_BLOCK))))
    return blocks.hint("rebalance").withColumn("_copy", copies).drop("_left", "_copy")


def count_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a single row of counts: `stored_rows`, `missing_rows` and `surplus_rows`."""
    count_diff = col("_after") - col("_before")
    metrics = {
        "stored_rows": col("_before"),
        "missing_rows": count_diff,
        "surplus_rows": -count_diff,
    }
    totals = [
        coalesce(F.sum(when(count > 0, count)), lit(0)).alias(name)
        for name, count in metrics.items()
    ]
    return _count_row_copies(stored, expected).agg(*totals)


def _count_row_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its `_before` and `_after` counts. One aggregation covers both diff directions."""
    sides = {"_before": before, "_after": after}
    counts = [count_if(col("_side") == side).alias(side) for side in sides]
    return union_with_label("_side", sides).groupBy(*after.columns).agg(*counts)
