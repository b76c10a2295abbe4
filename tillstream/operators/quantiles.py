"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's `count` and `mean` of non-null values, plus one column per named percentile.

    Percentiles use the nearest-rank method, without interpolation. A histogram with logarithmic
    buckets identifies the bucket that contains each rank, and only that bucket's distinct
    values, which lie within about 0.1% of each other, are sorted.
    """
    value = col("_value")
    value_counts = (
        df.select(struct(*group_by).alias("_group"), col(value_column).alias("_value"))
        .filter(value.isNotNull())
        .groupBy("_group", "_value")
        .agg(count("*").alias("_copies"))
        .withColumn("_bucket", floor(signum(value) * log1p(F.abs(value)) * 1000))
    )

    bucket_window = Window.partitionBy("_group", "_bucket", "_name").orderBy("_value")
    candidates = value_counts.join(
        _locate_percentiles(value_counts, percentiles), ["_group", "_bucket"]
    )
    at_or_above_rank_df = candidates.withColumn(
        "_upto", F.sum("_copies").over(bucket_window)
    ).filter("_upto >= _offset")
    percentile_aggs = [
        F.min(when(col("_name") == name, value)).alias(name) for name in percentiles
    ]
    summary = at_or_above_rank_df.groupBy("_group").agg(
        F.max("count").alias("count"), F.max("mean").alias("mean"), *percentile_aggs
    )
    return summary.select("_group.*", "count", "mean", *percentiles)


def _locate_percentiles(
    value_counts: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the bucket, and the offset within that bucket, for each group and percentile."""
    buckets = value_counts.groupBy("_group", "_bucket").agg(
        F.sum("_copies").alias("_size"),
        F.sum(col("_value") * col("_copies")).alias("_sum"),
    )
    group_window = Window.partitionBy("_group")
    percentile_structs = [
        struct(lit(name).alias("_name"), lit(p).alias("_percent"))
        for name, p in percentiles.items()
    ]
    histogram = buckets.withColumns(
        {
            "count": F.sum("_size").over(group_window),
            "mean": F.sum("_sum").over(group_window)
            / F.sum("_size").over(group_window),
            "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
            - col("_size"),
        }
    )
    return (
        histogram.select("*", inline(array(*percentile_structs)))
        .withColumn("_offset", expr("(count * _percent + 99) DIV 100 - _before"))
        .filter("_offset BETWEEN 1 AND _size")
        .select("_group", "_bucket", "_name", "_offset", "count", "mean")
    )
