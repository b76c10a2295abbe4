"""Heavy-hitter detection with fixed-size sketches, which avoids shuffling the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

# Per-task sketches are first merged into this many buckets, so that no single task receives them all.
_MERGE_BUCKETS = 128


def find_heavy_hitters(
    df: DataFrame, group_by: Sequence[str], column: str, share: float
) -> DataFrame:
    """Find values that make up at least `share` of a group's non-null rows, with `rows_estimate` and `total_rows`.

    Every value that reaches `share` is reported, and none below half of it. A sketch that tracks n values
    has a count error under 3.5 / n of all rows, and n is chosen to keep that below a fifth of `share`.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        df.filter(col(column).isNotNull())
        .withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*group_by, "_lane")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                "_sketch"
            ),
            count("*").alias("_rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy(*group_by).agg(
        expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias("_sketch"),
        F.sum("_rows").alias("total_rows"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(_sketch, {top_k})")).alias(
        column, "rows_estimate"
    )
    estimates = merged_sketches.select(*group_by, frequent_items, "total_rows")
    return estimates.filter(col("rows_estimate") >= 0.75 * share * col("total_rows"))
