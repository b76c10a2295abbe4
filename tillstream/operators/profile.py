"""Column profiling, used to write data quality rules and monitor schema evolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillstream.functions.text import quoted


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per `column_name`, with its `data_type`, `total_rows` and non-null count `filled_rows`."""
    column_stats = [
        struct(lit(name), lit(data_type), F.count("*"), F.count(col(quoted(name))))
        for name, data_type in df.dtypes
    ]
    stats_schema = "array<struct<column_name string, data_type string, total_rows bigint, filled_rows bigint>>"
    return df.agg(array(*column_stats).cast(stats_schema).alias("columns")).select(
        inline("columns")
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each string column, using one scan and one shuffle of its distinct values.

    If several values tie for most frequent, `top_value` is the smallest.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count row per column so that every column appears in the result even if the table is empty.
    column_names = explode(lit(list(columns)))
    unpivoted_df = unpivoted_df.union(
        df.sparkSession.range(1, numPartitions=1).select(
            column_names, lit(None), lit(0)
        )
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        F.sum("rows").alias("rows")
    )

    value, count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_rows"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_rows"),
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rank"], lit(0)).alias("top_rows"),
    )
