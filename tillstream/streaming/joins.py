"""A stream-stream inner join with no limit on how late a matching row can arrive.

Spark's built-in stream-stream join would keep every row in the state store and send all rows of a hot key to one task.
This implementation buffers rows in Parquet and runs each micro-batch as a regular join that can be salted.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    size,
)
from pyspark.sql.types import StructType

from tillstream.operators.skew import validate_join_key_types
from tillstream.session import create_empty_df, side_by_side
from tillstream.sources.files import Feed, url_to_path, paginate, read_files
from tillstream.streaming.runs import Batch, write_stream_to_table, is_batch_committed
from tillstream.tables.versioned import CommitMetadata, VersionedTable

# Join keys present on both sides are broadcast as lists of hashes, at four bytes per key.
MOST_COMMON_KEYS = 8_000_000
_HASH_BUCKETS = 1 << 16

_FILE_COLUMN = "_seen_file"


def append_stream_join(
    table: VersionedTable,
    left: DataFrame,
    right: DataFrame,
    join_func: Callable[[DataFrame, DataFrame], DataFrame],
    keys: Sequence[str] = (),
    in_place: bool = False,
) -> Iterator[Batch]:
    """Append each row of the inner join `join_func(left, right)` in the batch where its later input row arrives.

    `join_func` receives both sides directly from stored files. Pass the equi-join `keys` to avoid shuffling buffered
    rows that have no match in the batch. Set `in_place` to buffer file paths instead of copying rows. This requires
    both streams to be unmodified reads of Parquet files that will not be deleted.
    """
    validate_join_key_types(left, right, keys)
    buffer_table = VersionedTable(table.spark, f"{table.folder}/seen")

    def tag_side(stream_df: DataFrame, is_left: bool) -> DataFrame:
        df = (
            stream_df.select(col("_metadata.file_path").alias(_FILE_COLUMN))
            if in_place
            else stream_df
        )
        return df.withColumn("_is_left", lit(is_left))

    def split_sides(buffer_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _read_buffered_rows(
            buffer_df.filter("_is_left"), left.schema
        ), _read_buffered_rows(buffer_df.filter("NOT _is_left"), right.schema)

    def write_batch(batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        if not is_batch_committed(buffer_table, commit_metadata["batch_id"]):
            buffer_table.append(
                batch_df.distinct() if in_place else batch_df, commit_metadata
            )
        (old_left, old_right), (new_left, new_right) = map(
            split_sides, buffer_table.read_last_append()
        )
        with ExitStack() as cached:
            join_inputs = [(new_left, new_right)]
            if buffer_table.position() > 1:
                prefilter = partial(_filter_to_common_keys, keys=keys, cached=cached)
                (old_left, _), late_left_inputs = side_by_side(
                    table.spark,
                    prefilter,
                    [(old_left, new_right), (new_left, old_right)],
                )
                join_inputs = [(old_left.union(new_left), new_right), late_left_inputs]
            # Build the joins concurrently, since a salted join eagerly samples its inputs.
            table.append(
                reduce(
                    DataFrame.union, side_by_side(table.spark, join_func, join_inputs)
                ),
                commit_metadata,
            )

    return write_stream_to_table(
        tag_side(left, True).unionByName(
            tag_side(right, False), allowMissingColumns=True
        ),
        table,
        write_batch,
    )


def _read_buffered_rows(buffer_df: DataFrame, schema: StructType) -> DataFrame:
    """Read one side's buffered rows, stored as copies or as source file paths. A table may contain both."""
    if _FILE_COLUMN not in buffer_df.columns:
        return buffer_df.select(schema.names)
    spark = buffer_df.sparkSession
    feed = Feed(name="seen", format="parquet", schema=schema.toDDL())
    has_copies = set(schema.names) <= set(buffer_df.columns)
    copied_df = (
        buffer_df.filter(col(_FILE_COLUMN).isNull()).select(schema.names)
        if has_copies
        else create_empty_df(spark, schema)
    )
    files_df = buffer_df.select(url_to_path(col(_FILE_COLUMN)).alias("path")).dropna()
    page_dfs = (
        read_files(spark, feed, [file.path for file in page])
        for page in paginate(files_df)
    )
    return reduce(DataFrame.union, page_dfs, copied_df)


def _filter_to_common_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cached: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Filter out most rows whose join key is missing from the other side, without changing the inner join result.

    Only distinct keys are shuffled. Hashes of the common keys stay cached until `cached` is closed. If there are
    too many to broadcast, both sides are returned unfiltered.
    """
    if not keys:
        return left, right
    tagged_keys_df = left.select(*keys, lit(1).alias("_side")).union(
        right.select(*keys, lit(2))
    )
    common_keys_df = (
        tagged_keys_df.groupBy(*keys)
        .agg(bit_or("_side").alias("_sides"))
        .filter("_sides = 3")
    )
    key_hash = F.hash(*keys)
    bucket_id = pmod(key_hash, lit(_HASH_BUCKETS))
    buckets_df = (
        common_keys_df.groupBy(bucket_id.alias("_list"))
        .agg(collect_list(key_hash).alias("_hashes"))
        .persist()
    )
    cached.callback(buckets_df.unpersist)
    if (buckets_df.agg(F.sum(size("_hashes"))).first()[0] or 0) > MOST_COMMON_KEYS:
        return left, right
    join_condition = (bucket_id == col("_list")) & array_contains("_hashes", key_hash)
    return tuple(
        df.join(broadcast(buckets_df), join_condition, "left_semi")
        for df in (left, right)
    )
