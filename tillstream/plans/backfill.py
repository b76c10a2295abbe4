"""Backfill of typed columns for fields that upstream producers added to orders and events without notice.

The raw tables captured these fields as rescued data at ingestion, so they remain available after the files expire.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    forall,
    lit,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillstream.functions.json_text import (
    parse_json_fields,
    infer_json_type,
    cast_json_value,
)
from tillstream.functions.times import parse_time
from tillstream.operators.stack import union_with_label
from tillstream.plans.orders import ORDERS_BRONZE
from tillstream.plans.status import STATUS_BRONZE
from tillstream.sources.rescue import CORRUPT_RECORD, RESCUED_DATA
from tillstream.warehouse import MaterializedView


def with_added_fields(order_records: DataFrame, status_records: DataFrame) -> DataFrame:
    """Extract the added fields from each raw record that is a JSON object. A type mismatch nulls only that column."""
    common_columns = ["source_file", "order_id", CORRUPT_RECORD, RESCUED_DATA]
    null_customer_id = lit(None).cast("bigint").alias("customer_id")
    records = union_with_label(
        "feed",
        {
            "orders": order_records.select(
                *common_columns,
                "customer_id",
                parse_time("order_timestamp").alias("record_time"),
            ),
            "status": status_records.select(
                *common_columns,
                null_customer_id,
                parse_time("status_timestamp").alias("record_time"),
            ),
        },
    )
    json_objects = records.filter(
        col(CORRUPT_RECORD).isNull()
        | parse_json_fields(col(CORRUPT_RECORD)).isNotNull()
    )

    def get_added_field(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("added", f"$.{path}", data_type)

    tags = transform(get_added_field("tags", "array<variant>"), _string_or_null)
    return json_objects.withColumn("added", try_parse_json(RESCUED_DATA)).select(
        "feed",
        "source_file",
        "order_id",
        coalesce(
            "customer_id", cast_json_value(get_added_field("customer_id"), "bigint")
        ).alias("customer_id"),
        "record_time",
        _string_or_null(get_added_field("channel")).alias("channel"),
        cast_json_value(get_added_field("gift"), "boolean").alias("gift"),
        cast_json_value(get_added_field("score"), "double").alias("score"),
        _string_or_null(get_added_field("device.kind")).alias("device_kind"),
        when(forall(tags, lambda tag: tag.isNotNull()), array_join(tags, ",")).alias(
            "tags"
        ),
    )


def _string_or_null(value: Column) -> Column:
    return when(infer_json_type(value) == "string", value.cast("string"))


ADDED_FIELDS = MaterializedView(
    layer="silver",
    name="added_fields",
    comment="Orders and status events with the fields that their senders added, typed",
    inputs=[ORDERS_BRONZE, STATUS_BRONZE],
    query=with_added_fields,
)
