"""Globally sorted Parquet exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillstream.session import get_shuffle_partitions

# Spark pads part file numbers to five digits, so lexicographic and numeric order only agree up to this many files.
_MAX_FILES = 100_000


def write_sorted(df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write Parquet files whose rows are in ascending order when read in file name order."""
    num_files = min(get_shuffle_partitions(df.sparkSession), _MAX_FILES)
    sorted_df = df.repartitionByRange(num_files, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)


def read_with_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read a `write_sorted` export and add `row_no`, a global 1-based row number.

    The row number is the row's index within its file plus the row count of all preceding files. Only per-file
    counts are shuffled and broadcast, and `write_sorted` caps the number of files.
    """
    export_df = spark.read.parquet(path)
    indexed_df = export_df.withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    row_counts_df = indexed_df.groupBy("_file").agg(count("*").alias("_size"))
    row_offset = F.sum("_size").over(Window.orderBy("_file")) - col("_size")
    with_offsets_df = indexed_df.join(
        broadcast(row_counts_df.select("_file", row_offset.alias("_before"))), "_file"
    )
    return with_offsets_df.select(
        (col("_before") + col("_index") + 1).alias("row_no"), *export_df.columns
    )
