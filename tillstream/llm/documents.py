"""Shared helpers for document operators: word tokenization, row keys and materialization of intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tillstream.session import materialize, get_shuffle_partitions

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# The data type of `row_key`.
ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the `text` column cast to binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def word_count() -> Column:
    """Count the words in the `text` column."""
    return regexp_count(text(), lit(WORD)).cast("bigint")


def row_key() -> Column:
    """Build a compact `key` column that lets operators identify rows without shuffling their text.

    The key is never null, and rows share a key only if they are equal in every column.
    """
    content_hash = xxhash64("text", to_json(struct("*").dropFields("text")))
    # Cast to the exact type the key has when read from Parquet, so that joins can reuse an existing shuffle on it.
    return (
        struct(doc_id(), content_hash.alias("content")).cast(ROW_KEY_TYPE).alias("key")
    )


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return each row's `key`, with the original columns nested in a `row` struct to avoid name collisions."""
    return docs_df.select(row_key(), struct("*").alias("row"))


def fetch_rows(keys_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join `keys_df` to the deduplicated `docs_df` on `key`, adding each matching document as a `row` struct."""
    return to_keyed_rows(docs_df).dropDuplicates(["key"]).join(keys_df, "key")


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace any fields of the same name."""
    return df.select(
        col("row").dropFields(*extra_cols).alias("row"), *extra_cols
    ).select("row.*", *extra_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each element in a higher-order function that references it.
    """
    return transform(array(value), lambda x: body(x))[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_shuffled_offset(
    df: DataFrame, group_col: str, amount: Column, seed: int
) -> DataFrame:
    """Order each group by a seeded hash of `key` and add `offset`, the cumulative `amount` of all preceding rows.

    Rows are bucketed by the leading bits of the hash, so a group of any size is summed in parallel and only the
    bucket totals pass through a single task. The number of buckets does not affect the result.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "key")
    df = df.withColumns(
        {
            "_amount": amount,
            "_order": sort_key,
            "_stretch": shiftright(sort_key, 64 - bucket_bits),
        }
    )

    def sum_preceding(partition_by: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_amount").over(window), lit(0))

    bucket_cols = [group_col, "_stretch"]
    bucket_totals_df = df.groupBy(*bucket_cols).agg(F.sum("_amount").alias("_amount"))
    bucket_starts_df = bucket_totals_df.select(
        *bucket_cols, sum_preceding([group_col], "_stretch").alias("_start")
    )
    offsets_df = df.join(bucket_starts_df, bucket_cols).withColumn(
        "offset", col("_start") + sum_preceding(bucket_cols, "_order", "key")
    )
    return offsets_df.drop("_amount", "_order", "_stretch", "_start")
