"""An append-only Parquet table written by one stream and readable by downstream streams.

Spark's file sink records the files of each committed batch in a metadata log, which readers use. Rows from
failed batches are therefore never visible, and a batch replayed after a crash is not written twice.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.session import create_empty_df, get_compression_codec
from tillstream.sources.files import Feed, stream_files
from tillstream.streaming.runs import (
    Batch,
    observe_output_count,
    run_available_now,
    count_logged_batches,
    list_processed_files,
)
from tillstream.tables.filesystem import FileSystem
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import merge_schemas


class AppendTable:
    """An append-only table stored in `folder`, along with its schema and its writer's checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self._files = FileSystem(spark, folder)
        self._schemas = Journal(spark, f"{folder}/schemas")
        self._totals = Journal(spark, f"{folder}/totals")

    def location(self) -> str:
        """Return the folder containing the table's data files."""
        return f"{self.folder}/data"

    def schema(self) -> StructType:
        """Return the table schema, which is empty before the first run."""
        schema_json = self._schemas.latest()
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def position(self) -> int:
        """Return the number of batches committed to the checkpoint."""
        return count_logged_batches(self.spark, f"{self.checkpoint}/commits")

    def row_count(self) -> int:
        """Return the row count from a running total, falling back to a full count if a crash left it stale."""
        total = self._totals.latest() or {"batches": 0, "rows": 0}
        return (
            total["rows"]
            if total["batches"] == self._stored_batches()
            else self.read().count()
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if not self._files.exists(self.location()):
            return create_empty_df(self.spark, self.schema())
        return self.spark.read.schema(self.schema()).parquet(self.location())

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream, in append order."""
        feed = Feed(name=self.folder, format="parquet", schema=self.schema().toDDL())
        return stream_files(self.spark, feed, self.location(), batch_bytes)

    def append(self, stream_df: DataFrame) -> Iterator[Batch]:
        """Append the stream's new rows since the last run, then stop. New columns are merged into the schema."""
        current_schema = self.schema()
        merged_schema = merge_schemas(current_schema, stream_df.schema.toNullable())
        if merged_schema != current_schema:
            self._schemas.write(len(self._schemas), merged_schema.jsonValue())

        batch_count = self._stored_batches()
        row_count = self.row_count()
        options = {
            "path": self.location(),
            "compression": get_compression_codec(self.spark),
        }
        writer = (
            observe_output_count(stream_df)
            .writeStream.format("parquet")
            .options(**options)
        )
        for batch in run_available_now(self.spark, writer, self.checkpoint):
            if batch.batch_id == batch_count:
                batch_count = batch_count + 1
                row_count = row_count + (batch.rows_added or 0)
            self._totals.write(
                len(self._totals), {"batches": batch_count, "rows": row_count}
            )
            yield batch

    def loaded_files(self) -> DataFrame:
        """Return the `path` and `batch_id` of every input file processed by a committed batch."""
        return list_processed_files(self.spark, self.checkpoint)

    def _stored_batches(self) -> int:
        return count_logged_batches(self.spark, f"{self.location()}/_spark_metadata")
