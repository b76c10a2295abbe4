"""Run streaming queries with the `availableNow` trigger and report metrics as each micro-batch commits."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillstream.operators.quality import (
    Rule,
    enforce_rules,
    naming_broken_rule,
    violation_counts,
)
from tillstream.session import create_empty_df
from tillstream.sources.files import url_to_path
from tillstream.streaming.progress import run_with_progress
from tillstream.tables.filesystem import FileSystem
from tillstream.tables.schemas import SchemaConflict
from tillstream.tables.versioned import CommitMetadata, TableVersion, VersionedTable

BatchWriter = Callable[[DataFrame, CommitMetadata], object]


@dataclass(frozen=True, kw_only=True)
class Batch:
    """Metrics for one committed batch. Metrics that do not apply to the target table are None."""

    batch_id: int
    rows_read: int | None = None
    rows_added: int | None = None
    violations: dict[str, int] = field(default_factory=dict)
    duration_ms: int | None = None

    @classmethod
    def of(cls, version: TableVersion) -> "Batch":
        """Build batch metrics from a committed table version."""
        return cls(
            batch_id=version.number,
            rows_added=version.rows_inserted - version.rows_deleted,
        )


def observe_output_count(stream_df: DataFrame) -> DataFrame:
    """Record the row count at this point in the query as each batch's `rows_added` metric."""
    return stream_df.observe("rows_added", count("*").alias("rows"))


def validated(stream_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations per rule across all rows, then enforce the rules, without an extra pass over the data."""
    return (
        enforce_rules(stream_df.observe("violations", *violation_counts(rules)), rules)
        if rules
        else stream_df
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> Iterator[Batch]:
    """Process all new input since the checkpoint, then stop. The query starts only when the result is iterated.

    Each batch is yielded after it commits, so a failure is raised only after all earlier batches have been yielded.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    with naming_broken_rule():
        yield from (
            _parse_batch_progress(progress)
            for progress in run_with_progress(spark, writer)
            if "addBatch" in progress["durationMs"]
        )


def write_stream_to_table(
    stream_df: DataFrame, table: VersionedTable, write_batch: BatchWriter
) -> Iterator[Batch]:
    """Write each micro-batch with `write_batch`, which must commit one table version with the metadata it receives.

    The commit metadata holds the batch ID. After a crash Spark replays the last batch, which is skipped if
    it is already committed to the table. This gives exactly-once semantics.
    """
    rows_added_by_batch, schema_errors = {}, []

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        count_before = table.row_count()
        if not is_batch_committed(table, batch_id):
            try:
                write_batch(batch_df, {"batch_id": batch_id})
            except SchemaConflict as schema_error:
                schema_errors.append(schema_error)
                raise
        rows_added_by_batch[batch_id] = table.row_count() - count_before

    try:
        for batch in run_available_now(
            table.spark,
            stream_df.writeStream.foreachBatch(write_batch_idempotently),
            table.checkpoint,
        ):
            # Omit `rows_read`: Spark counts the input rows again for every pass that `write_batch` makes over them.
            yield Batch(
                batch_id=batch.batch_id,
                rows_added=rows_added_by_batch.pop(batch.batch_id),
                duration_ms=batch.duration_ms,
            )
    except StreamingQueryException as error:
        if schema_errors:
            raise schema_errors[0] from error
        raise


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch, or a later one, has already been committed to the table."""
    return table.latest_note("batch_id", -1) >= batch_id


def count_logged_batches(spark: SparkSession, log_dir: str) -> int:
    """Return the number of batches in a Spark metadata log, such as a checkpoint's commit log."""
    file_names = FileSystem(spark, log_dir).names_in(log_dir)
    return (
        max((int(name.removesuffix(".compact")) for name in file_names), default=-1) + 1
    )


def list_processed_files(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return the `path` and `batch_id` of every file processed by a committed batch of a file stream."""
    num_committed = count_logged_batches(spark, f"{checkpoint_dir}/commits")
    if not num_committed:
        return create_empty_df(spark, "path string, batch_id bigint")
    source_log_df = spark.read.schema("path string, batchId bigint").json(
        f"{checkpoint_dir}/sources/0"
    )
    committed_df = source_log_df.filter(col("batchId") < num_committed)
    # Deduplicate because each log compaction repeats earlier entries.
    return committed_df.select(
        url_to_path(col("path")).alias("path"), col("batchId").alias("batch_id")
    ).distinct()


def _parse_batch_progress(progress: dict) -> Batch:
    observed_metrics = progress.get("observedMetrics", {})
    return Batch(
        batch_id=progress["batchId"],
        rows_read=progress["numInputRows"],
        rows_added=observed_metrics.get("rows_added", {}).get("rows"),
        violations=observed_metrics.get("violations", {}),
        duration_ms=progress["durationMs"]["triggerExecution"],
    )
