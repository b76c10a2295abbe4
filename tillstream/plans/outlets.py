"""Outlet order and status pipelines for files with schema drift and truncated lines."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    json_object_keys,
    lit,
    size,
)
from pyspark.sql.types import StructType

from tillstream.functions.text import quoted
from tillstream.operators.profile import count_non_nulls
from tillstream.operators.quality import RuleViolation, violates_fail_rule
from tillstream.plans.feeds import ORDERS, get_field_types
from tillstream.plans.orders import ORDER_COLUMNS, ORDER_RULES, parse_orders
from tillstream.session import create_small_df
from tillstream.sources.files import Feed
from tillstream.sources.json_lines import parse_json_lines
from tillstream.sources.rescue import IS_CORRUPT, RESCUED_DATA
from tillstream.streaming.schemas import append_evolving, get_evolved_columns
from tillstream.warehouse import (
    Dataset,
    MaintainedTable,
    RawTable,
    RescuingTable,
    ValidatedTable,
    Warehouse,
)

log = logging.getLogger(__name__)


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into orders, keeping the raw text. Order fields are null if a line is not a JSON object."""
    text_df = lines_df.select(
        "line_id", "wave", "raw_text", col("raw_text").alias("text")
    )
    return parse_orders(parse_json_lines(text_df, "text", get_field_types(ORDERS)))


OUTLET_STATUS_BRONZE = RescuingTable(
    layer="bronze",
    name="outlet_status_bronze",
    comment="The outlets' status events in the shape of their first delivery, with the rest rescued",
    feed=Feed(name="outlet_status", format="text", schema="line string"),
)

OUTLET_ORDER_LINES = RawTable(
    layer="bronze",
    name="outlet_order_lines",
    comment="The numbered lines of the outlets' order files, unparsed",
    feed=Feed(
        name="outlet_orders",
        format="parquet",
        schema="line_id bigint, wave int, raw_text string",
    ),
    protected=True,
)

OUTLET_ORDERS_BRONZE = MaintainedTable(
    layer="bronze",
    name="outlet_orders_bronze",
    comment="The outlets' orders, with a text column for every field that they ever sent",
    streams=[OUTLET_ORDER_LINES],
    maintain=partial(append_evolving, text="raw_text", arrival="wave"),
)

OUTLET_ORDERS_QUARANTINE = ValidatedTable(
    layer="bronze",
    name="outlet_orders_quarantine",
    comment="Order lines that were set aside because they break a fail rule",
    source=OUTLET_ORDER_LINES,
    select=lambda df: parse_order_lines(df)
    .filter(violates_fail_rule(ORDER_RULES))
    .select("line_id", "wave", "raw_text"),
)

OUTLET_ORDERS_SILVER = ValidatedTable(
    layer="silver",
    name="outlet_orders_silver",
    comment="The outlets' orders, under the same rules as the chain's own",
    source=OUTLET_ORDER_LINES,
    select=lambda df: parse_order_lines(df).select(*ORDER_COLUMNS, "wave"),
    rules=ORDER_RULES,
    quarantine=OUTLET_ORDERS_QUARANTINE,
)


def publish_until_failure(warehouse: Warehouse, waves: Iterable[int]) -> DataFrame:
    """Refresh outlet orders as each wave arrives until one violates a fail rule, and report every wave's outcome.

    Raw lines from later waves are still ingested, so no data is lost while publishing is blocked.
    """
    outcomes = {}
    for wave in waves:
        if "failed" in outcomes.values():
            warehouse.refresh(OUTLET_ORDER_LINES)
            outcomes[wave] = "not_run"
            continue
        try:
            warehouse.refresh(OUTLET_ORDERS_SILVER)
            outcomes[wave] = "published"
        except RuleViolation as violation:
            log.error("Wave %d was not published. %s", wave, violation)
            outcomes[wave] = "failed"

    input_counts_df = (
        parse_order_lines(warehouse.read(OUTLET_ORDER_LINES))
        .groupBy("wave")
        .agg(
            count("*").alias("rows_in"),
            count_if(violates_fail_rule(ORDER_RULES)).alias("violations"),
        )
    )
    silver_df = _read_or_empty(warehouse, OUTLET_ORDERS_SILVER, "wave int")
    published_counts_df = silver_df.groupBy("wave").agg(
        count("*").alias("rows_published")
    )
    report_df = create_small_df(
        warehouse.spark, outcomes.items(), "wave int, outcome string"
    ).join(input_counts_df, "wave")
    return report_df.join(published_counts_df, "wave", "left").fillna(
        0, ["rows_published"]
    )


def drift_by_wave(warehouse: Warehouse) -> DataFrame:
    """Count corrupt rows and rows with unknown fields in each wave of outlet status events."""
    schema_fields = sorted(
        OUTLET_STATUS_BRONZE.saved_fields(
            warehouse, warehouse.table(OUTLET_STATUS_BRONZE)
        )
    )
    unknown_fields = array_except(json_object_keys(RESCUED_DATA), lit(schema_fields))
    return (
        _read_or_empty(
            warehouse,
            OUTLET_STATUS_BRONZE,
            f"source_wave int, {IS_CORRUPT} boolean, {RESCUED_DATA} string",
        )
        .groupBy(col("source_wave").alias("wave"))
        .agg(
            lit(",".join(schema_fields)).alias("schema_fields"),
            count("*").alias("rows_loaded"),
            count_if(IS_CORRUPT).alias("corrupt_rows"),
            count_if(~col(IS_CORRUPT) & (size(unknown_fields) > 0)).alias(
                "drifted_rows"
            ),
        )
    )


def column_origins(warehouse: Warehouse) -> DataFrame:
    """Return each outlet order field with the wave that added it to the schema and its non-null count."""
    table = warehouse.table(OUTLET_ORDERS_BRONZE)
    columns = get_evolved_columns(table.schema())
    origins_df = create_small_df(
        warehouse.spark,
        [
            (column.name, column.metadata["field"], column.metadata["first_seen"])
            for column in columns
        ],
        "column_name string, field string, added_in_wave int",
    )
    non_null_counts_df = count_non_nulls(
        table.read().select([quoted(column.name) for column in columns])
    )
    return non_null_counts_df.join(origins_df, "column_name").select(
        col("field").alias("column_name"), "added_in_wave", "filled_rows", "total_rows"
    )


def _read_or_empty(warehouse: Warehouse, dataset: Dataset, columns: str) -> DataFrame:
    """Read a dataset using the DDL schema in `columns`. The result is empty if no data has arrived yet."""
    return warehouse.read(dataset).to(StructType.fromDDL(columns))
