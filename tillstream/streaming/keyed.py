"""Keyed table updates from a stream that accepts arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would hold a second copy of the
whole table. The target table therefore serves as the state.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillstream.functions.times import period_number
from tillstream.operators.cdc import (
    END_AT,
    START_AT,
    ChangeSpec,
    full_history,
    latest_state,
)
from tillstream.session import create_empty_df
from tillstream.streaming.runs import Batch, write_stream_to_table
from tillstream.tables.versioned import (
    PARTITION_COLUMN,
    CommitMetadata,
    TableVersion,
    VersionedTable,
)

Transform = Callable[[DataFrame], DataFrame]

# History tables are partitioned by the 30-day period in which each version ended. Open versions go in the last partition.
OPEN_VERSIONS_PERIOD = 2**63 - 1
_PERIOD_HOURS = 30 * 24


def upsert_stream(
    table: VersionedTable, stream_df: DataFrame, combine: Transform
) -> Iterator[Batch]:
    """Upsert each micro-batch; see `VersionedTable.upsert`. An empty stream still initializes the table schema."""
    yield from write_stream_to_table(
        stream_df, table, lambda batch_df, notes: table.upsert(batch_df, combine, notes)
    )
    if not table.position():
        table.upsert(create_empty_df(table.spark, stream_df.schema), combine)


def update_state(
    table: VersionedTable,
    marked: DataFrame,
    spec: ChangeSpec,
    notes: CommitMetadata = None,
) -> TableVersion:
    """Apply a batch of marked CDC records to a table holding the latest state per key (SCD Type 1)."""
    return table.upsert(marked, partial(latest_state, spec=spec), notes)


def update_history(
    table: VersionedTable,
    marked: DataFrame,
    spec: ChangeSpec,
    notes: CommitMetadata = None,
) -> TableVersion:
    """Apply a batch of marked CDC records to a history table (SCD Type 2).

    A change only affects versions that end after it. Open versions are rewritten, newly closed versions are appended
    to their partitions, and closed partitions are rewritten only as far back as the earliest late-arriving change.
    """
    start_partition = OPEN_VERSIONS_PERIOD
    if table.row_count():
        stored = table.read()
        earliest_changes_df = marked.groupBy(*spec.keys).agg(
            F.min(spec.sequence_by).alias("_earliest")
        )
        open_versions_df = stored.filter(
            col(PARTITION_COLUMN) == OPEN_VERSIONS_PERIOD
        ).join(earliest_changes_df, list(spec.keys))
        (start_partition,) = (
            open_versions_df.filter(col("_earliest") < col(START_AT))
            .agg(_end_period(F.min("_earliest")))
            .first()
        )
        marked = (
            stored.filter(col(PARTITION_COLUMN) >= start_partition)
            .drop(PARTITION_COLUMN)
            .unionByName(marked, allowMissingColumns=True)
        )
    return table.rewrite_from(
        start_partition,
        full_history(marked, spec).withColumn(
            PARTITION_COLUMN, _end_period(col(END_AT))
        ),
        notes,
    )


def append_new_keys(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    notes: CommitMetadata = None,
) -> TableVersion:
    """Append one row for each key not already in the table. Key comparison is null-safe."""
    return table.append(
        _deduplicate_new_rows(
            df, table.read() if table.position() else df.limit(0), keys
        ),
        notes,
    )


def _end_period(end_at: Column) -> Column:
    return coalesce(period_number(end_at, _PERIOD_HOURS), lit(OPEN_VERSIONS_PERIOD))


def _deduplicate_new_rows(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key absent from `stored`. A single shuffle removes both duplicates and existing keys."""
    combined_df = df.withColumn("_seen", lit(False)).unionByName(
        stored.select(*keys, lit(True).alias("_seen")), allowMissingColumns=True
    )
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [
        F.max(struct(*value_columns))[name].alias(name) for name in value_columns
    ]
    return (
        combined_df.groupBy(*keys)
        .agg(F.max("_seen").alias("_seen"), *agg_exprs)
        .filter("NOT _seen")
        .select(df.columns)
    )
