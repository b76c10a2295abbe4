"""Permissive JSON Lines parsing with schema inference and rescued data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    get,
    is_variant_null,
    lit,
    map_filter,
    size,
    sort_array,
    when,
)

from tillstream.functions.json_text import (
    parse_json_fields,
    infer_json_type,
    extract_json_text,
    cast_json_value,
)
from tillstream.functions.text import is_blank, quoted
from tillstream.sources.rescue import (
    CORRUPT_RECORD,
    IS_CORRUPT,
    RESCUE_COLUMNS,
    is_field_parsed,
    with_rescued_data,
)
from tillstream.tables.schemas import resolve_column_name_collisions


def parse_json_lines(
    lines_df: DataFrame, text: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Replace the `text` column with one typed column per field in `field_types`, plus the rescue columns.

    Blank lines are skipped. Values of the wrong type become null and are rescued, along with non-null
    unknown fields. Lines that are not JSON objects are rescued in full. Field names are case-sensitive.
    """
    passthrough_columns = [quoted(name) for name in lines_df.columns if name != text]
    field_to_column = resolve_column_name_collisions(
        field_types, [*lines_df.drop(text).columns, *RESCUE_COLUMNS, "_fields", "_line"]
    )
    fields, line = col("_fields"), col("_line")
    # The generator blocks predicate pushdown, which would otherwise reparse the line for each filtered column.
    parsed_df = lines_df.filter(~is_blank(col(text))).select(
        *passthrough_columns,
        col(text).alias("_line"),
        explode(array(parse_json_fields(col(text)))).alias("_fields")
    )
    values = {
        name: cast_json_value(fields[name], data_type, extract_json_text(line, name))
        for name, data_type in field_types.items()
    }
    typed_df = parsed_df.select(
        "*", *(value.alias(field_to_column[name]) for name, value in values.items())
    )

    unparsed_fields = map_filter(
        fields,
        lambda name, value: ~is_field_parsed(name, field_to_column)
        & ~is_variant_null(value),
    )
    rescued_values = coalesce(
        unparsed_fields, create_map(lit(CORRUPT_RECORD), line.cast("variant"))
    )
    return with_rescued_data(
        typed_df.withColumn(IS_CORRUPT, fields.isNull()), rescued_values
    ).drop("_fields", "_line")


def infer_json_schema(
    lines_df: DataFrame,
    text: str,
    group_by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group and top-level `field_name`, with its `data_type` and non-null count (`filled_rows`).

    Every line that is a JSON object is used. A field whose values share one type has that type, a mix of
    integers and other numbers widens to double, and anything else is a string. `extra_aggs` adds aggregates.
    """
    passthrough_columns = [name for name in lines_df.columns if name != text]
    values_df = lines_df.select(
        *passthrough_columns,
        explode(parse_json_fields(col(text))).alias("field_name", "_value")
    )
    field_stats_df = (
        values_df.withColumn("_kind", infer_json_type(col("_value")))
        .groupBy(*group_by, "field_name")
        .agg(
            sort_array(collect_set("_kind")).alias("_kinds"),
            count("_kind").alias("filled_rows"),
            *extra_aggs
        )
    )
    observed_types = col("_kinds")
    data_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats_df.withColumn("_kinds", data_type).withColumnRenamed(
        "_kinds", "data_type"
    )
