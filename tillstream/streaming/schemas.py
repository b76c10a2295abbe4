"""Schema inference and evolution for streaming sources with no declared schema."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    map_filter,
    map_keys,
    nullif,
    sort_array,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tillstream.functions.json_text import parse_json_fields
from tillstream.functions.text import ascii_lower
from tillstream.sources.json_lines import infer_json_schema
from tillstream.sources.rescue import RESCUED_DATA
from tillstream.streaming.runs import Batch, write_stream_to_table, is_batch_committed
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import resolve_column_name_collisions
from tillstream.tables.versioned import CommitMetadata, VersionedTable

# Beyond this limit, field names are likely data values. The most frequent become columns and the rest go to rescued data.
MAX_COLUMNS = 500


def load_or_infer(
    spark: SparkSession, schema_dir: str, infer_schema: Callable[[], Any]
) -> Any:
    """Load the schema saved in `schema_dir`, or call `infer_schema` and save the result if it is non-empty."""
    journal = Journal(spark, schema_dir)
    if entry := journal.latest():
        return entry["schema"]
    if schema := infer_schema():
        journal.write(0, {"schema": schema})
    return schema


def infer_json_kinds(lines: DataFrame, text: str) -> dict[str, str]:
    """Map the `MAX_COLUMNS` most populated top-level fields in a batch of JSON lines to their inferred types."""
    fields = (
        infer_json_schema(lines, text)
        .orderBy(desc("filled_rows"), "field_name")
        .take(MAX_COLUMNS)
    )
    return dict(sorted((field.field_name, field.data_type) for field in fields))


def append_evolving(
    table: VersionedTable, lines: DataFrame, text: str, arrival: str
) -> Iterator[Batch]:
    """Append a stream of JSON lines with schema evolution, adding a string column for each new field.

    Field names are ASCII-lowercased and the stream's other columns are preserved. Each new column's metadata
    records the minimum `arrival` value at which it appeared. Lines that are not JSON objects go to
    `get_dead_letter_table(table)`. Fields beyond the `MAX_COLUMNS` limit are stored in `RESCUED_DATA`.
    """
    dead_letter_table = get_dead_letter_table(table)
    lineage_columns = [name for name in lines.columns if name != text]

    def write_batch(batch_df: DataFrame, notes: CommitMetadata) -> None:
        parsed_df = batch_df.withColumn(
            "_fields", parse_json_fields(col(text)).cast("map<string,string>")
        ).persist()
        try:
            if not is_batch_committed(dead_letter_table, notes["batch_id"]):
                dead_letter_table.append(
                    parsed_df.filter("_fields IS NULL").drop("_fields"), notes
                )
            valid_df = parsed_df.filter("_fields IS NOT NULL")
            table.append(
                _flatten_json_fields(
                    valid_df, table.latest().schema, lineage_columns, arrival
                ),
                notes,
            )
        finally:
            parsed_df.unpersist()

    return write_stream_to_table(lines, table, write_batch)


def get_dead_letter_table(table: VersionedTable) -> VersionedTable:
    """Return the dead-letter table holding the lines rejected by `append_evolving`."""
    return VersionedTable(table.spark, f"{table.folder}/set_aside")


def get_evolved_columns(schema: StructType) -> list[StructField]:
    """Return the columns added by `append_evolving`. Their metadata holds the source `field` name and `first_seen`."""
    return [column for column in schema if "field" in column.metadata]


def _flatten_json_fields(
    df: DataFrame, stored: StructType, lineage_columns: Sequence[str], arrival: str
) -> DataFrame:
    field_to_column = {
        column.metadata["field"]: column.name for column in get_evolved_columns(stored)
    }
    field_names_df = df.select(arrival, explode(map_keys("_fields")).alias("spelling"))
    ranked_fields = (
        field_names_df.groupBy(ascii_lower("spelling").alias("field_name"))
        .agg(
            sort_array(collect_set("spelling")).alias("spellings"),
            F.min(arrival).alias("first_seen"),
            count("*").alias("lines"),
        )
        .orderBy(~col("field_name").isin(*field_to_column), desc("lines"), "field_name")
        .take(MAX_COLUMNS + 1)
    )
    new_field_names = [
        field.field_name
        for field in ranked_fields
        if field.field_name not in field_to_column
    ]
    field_to_column |= resolve_column_name_collisions(
        new_field_names[: MAX_COLUMNS - len(field_to_column)],
        [*lineage_columns, *stored.names, RESCUED_DATA],
    )
    selected_fields = sorted(
        field for field in ranked_fields if field.field_name in field_to_column
    )
    select_exprs = [
        coalesce(*(col("_fields")[raw_name] for raw_name in field.spellings)).alias(
            field_to_column[field.field_name],
            metadata={"field": field.field_name, "first_seen": field.first_seen},
        )
        for field in selected_fields
    ]
    if len(selected_fields) < len(ranked_fields):
        rescued_fields = map_filter(
            "_fields", lambda name, _: ~ascii_lower(name).isin(*field_to_column)
        )
        select_exprs.append(
            nullif(to_json(rescued_fields), lit("{}")).alias(RESCUED_DATA)
        )
    return df.select(*lineage_columns, *select_exprs)
