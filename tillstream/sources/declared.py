"""Read JSON and CSV files with a declared schema, preserving data that does not match it.

Both readers add two columns. `RESCUED_DATA` is a JSON object of the values not captured by the schema, and
`CORRUPT_RECORD` holds the raw text of any record that could not be parsed.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, LongType, StringType, StructType

from tillstream.functions.csv_text import csv_fields, cast_csv_field
from tillstream.functions.json_text import is_single_json_object, extract_unknown_fields
from tillstream.functions.paths import literal, percent_decode
from tillstream.functions.text import is_blank, count_occurrences, quoted
from tillstream.sources.rescue import CORRUPT_RECORD, RESCUED_DATA
from tillstream.tables.schemas import resolve_column_name_collisions

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Value patterns for the fast path. Strings are captured with their opening quote to distinguish empty from null.
_FAST_PATH_VALUE_PATTERNS = {
    StringType(): r'("[^"\\\x00-\x1f]*+)"',
    LongType(): r"(-?[1-9][0-9]{0,17}|0)",
}
_NEVER_MATCH_PATTERN = "((?!))"
_FIELD_END_PATTERN = r'(?:, ?(?=")|(?=\}))'


def parse_json_records(
    lines_df: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse the `value` column of a batch or stream as JSON. Blank lines are skipped, and integers may be quoted.

    A value that does not match its column type becomes null, and the raw line is kept in `CORRUPT_RECORD`.
    """
    line = col("value")
    fast_path_record = _build_fast_path_record(col("values"), schema)
    fallback_record = _parse_json_record(line, schema, options)
    record = when(size("values") > 1, fast_path_record).when(
        ~is_blank(line), fallback_record
    )
    records_df = lines_df.select(
        line, _extract_fast_path_values(line, schema).alias("values")
    ).select(record.alias("record"))
    # The generator blocks predicate pushdown, which would otherwise reparse the line for each filtered column.
    return records_df.select(inline(when(col("record").isNotNull(), array("record"))))


def read_csv_records(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    aliases: Mapping[str, str],
    options: Mapping[str, str],
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Read CSV files whose columns and column order may differ, resolving columns by header name.

    Missing columns are null. Values that fail to cast become null and are rescued, along with values of unknown
    columns. A record whose field count differs from its header yields all nulls and is kept in `CORRUPT_RECORD`.
    `extra_columns` adds source file metadata columns.

    A first pass detects each file's header and whether it has multiline quoted fields. Files without them can be
    split across tasks. An explicit `multiLine` option overrides multiline detection for all files.
    """

    def read_file_group(
        header: Sequence[str | None], is_multiline: bool, paths: Sequence[str]
    ) -> DataFrame:
        scan_columns = resolve_column_name_collisions(
            _deduplicate_header_names(header), [CORRUPT_RECORD, "_metadata"]
        )
        string_schema = ", ".join(
            f"{quoted(name)} string"
            for name in [*scan_columns.values(), CORRUPT_RECORD]
        )
        reader = spark.read.schema(string_schema).options(
            **{"multiLine": is_multiline, **options}
        )
        raw_df = reader.csv(list(map(literal, paths)))
        non_blank_df = raw_df.filter(
            col(CORRUPT_RECORD).isNull() | ~is_blank(col(CORRUPT_RECORD))
        )
        return non_blank_df.select(
            *_resolve_columns_by_name(scan_columns, schema, aliases),
            *(extra_columns[name].alias(name) for name in extra_columns),
        )

    return reduce(
        DataFrame.union,
        (
            read_file_group(*group)
            for group in _group_files_by_layout(spark, files)
            or [(schema.names, False, [])]
        ),
    )


def _extract_fast_path_values(line: Column, schema: StructType) -> Column:
    """Return an array of an empty string followed by the field values, or just the line if the fast path fails.

    The fast path matches lines with only declared fields, in schema order, and no escapes. Most lines qualify, and
    a single regex is faster than the full parse and unknown field extraction that other lines require.
    """
    pattern, replacement = "", ""
    for group_index, field in enumerate(schema, start=1):
        value_pattern = _FAST_PATH_VALUE_PATTERNS.get(
            field.dataType, _NEVER_MATCH_PATTERN
        )
        pattern += f'(?:"{re.escape(field.name)}": ?(?:{value_pattern}|null){_FIELD_END_PATTERN})?'
        replacement += f"\n${group_index}"
    return split(regexp_replace(line, r"\A\{" + pattern + r"\}\z", replacement), "\n")


def _build_fast_path_record(values: Column, schema: StructType) -> Column:
    def parse_value(index: int, data_type: DataType) -> Column:
        text = (
            substring(values[index], 2, 2**31 - 1)
            if data_type == StringType()
            else values[index]
        )
        return (
            when(values[index] != "", text)
            if data_type in _FAST_PATH_VALUE_PATTERNS
            else lit(None)
        ).cast(data_type)

    columns = [
        parse_value(index, field.dataType).alias(field.name)
        for index, field in enumerate(schema, start=1)
    ]
    return struct(
        *columns, lit(None).alias(CORRUPT_RECORD), lit(None).alias(RESCUED_DATA)
    )


def _parse_json_record(
    line: Column, schema: StructType, options: Mapping[str, str]
) -> Column:
    integer_fields = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, IntegralType)
    }
    read_schema = StructType()
    for field in schema:
        read_schema.add(
            field.name, "string" if field.name in integer_fields else field.dataType
        )

    def cast_record(record: Column) -> Column:
        values = {name: record[name] for name in schema.names}
        is_valid = record[CORRUPT_RECORD].isNull()
        for name, data_type in integer_fields.items():
            int_value = record[name].try_cast(data_type)
            is_lossless = int_value.cast("string").eqNullSafe(record[name])
            values[name], is_valid = (
                when(is_lossless, int_value),
                is_valid & is_lossless,
            )
        return struct(
            *(value.alias(name) for name, value in values.items()),
            when(~(is_valid & is_single_json_object(line)), line).alias(CORRUPT_RECORD),
            extract_unknown_fields(line, schema.names).alias(RESCUED_DATA),
        )

    parsed = from_json(
        line,
        read_schema.add(CORRUPT_RECORD, "string"),
        {**_STRICT_JSON_OPTIONS, **options},
    )
    return transform(array(parsed), cast_record)[0]


def _group_files_by_layout(spark: SparkSession, files: Sequence[str]) -> list[tuple]:
    """Group files by header and by whether they contain multiline records. Blank files are skipped."""
    line = col("value")
    lines_df = (
        spark.read.text(list(map(literal, files)))
        .filter(~is_blank(line))
        .select(
            "_metadata.file_path",
            struct(
                "_metadata.file_block_start", monotonically_increasing_id(), line
            ).alias("line"),
            (count_occurrences(line, '"') % 2 == 1).alias("is_open"),
        )
    )
    layouts_df = lines_df.groupBy("file_path").agg(
        csv_fields(F.min("line")["value"]).alias("header"),
        array_contains(collect_set("is_open"), True).alias("spans_lines"),
    )
    paths_by_layout = {}
    for header, is_multiline, path in layouts_df.select(
        "header", "spans_lines", percent_decode(col("file_path"))
    ).collect():
        paths_by_layout.setdefault((tuple(header), is_multiline), []).append(path)
    return [(*layout, paths) for layout, paths in paths_by_layout.items()]


def _deduplicate_header_names(header: Sequence[str | None]) -> list[str]:
    """Return the header names, replacing missing or duplicate names with `_c<position>`."""
    names = []
    used_names = {None, *(f"_c{position}" for position in range(len(header)))}
    for position, name in enumerate(header):
        names.append(f"_c{position}" if name in used_names else name)
        used_names.add(name)
    return names


def _resolve_columns_by_name(
    scan_columns: Mapping[str, str], schema: StructType, aliases: Mapping[str, str]
) -> list[Column]:
    """Return the declared columns and both rescue columns. `scan_columns` maps header names to scanned columns."""
    is_well_formed = col(CORRUPT_RECORD).isNull()
    unparsed_values = {
        name: when(is_well_formed, col(quoted(column)))
        for name, column in scan_columns.items()
    }
    columns = []
    for field in schema:
        candidate_names = [
            field.name,
            *(alias for alias, name in aliases.items() if name == field.name),
        ]
        value = lit(None).cast(field.dataType)
        if matched_name := next(
            (name for name in candidate_names if name in unparsed_values), None
        ):
            value = cast_csv_field(
                unparsed_values[matched_name], field.dataType.simpleString()
            )
            unparsed_values[matched_name] = when(
                value.isNull(), unparsed_values[matched_name]
            )
        columns.append(value.alias(field.name))

    rescued_struct = struct(
        *(value.alias(name) for name, value in unparsed_values.items())
    )
    rescued_json = when(
        coalesce(*unparsed_values.values()).isNotNull(),
        to_json(rescued_struct, {"ignoreNullFields": "true"}),
    )
    return [*columns, col(CORRUPT_RECORD), rescued_json.alias(RESCUED_DATA)]
