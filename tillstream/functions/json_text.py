"""Parse JSON lines without a schema, using Spark's variant type."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    map_contains_key,
    map_filter,
    nullif,
    octet_length,
    schema_of_variant,
    size,
    substring,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillstream.functions.text import is_full_match

_JSON_INTEGER = "-?(?:0|[1-9][0-9]*)"


def parse_json_fields(line: Column) -> Column:
    """Parse top-level fields into a map of variants. Return null unless the line is exactly one JSON object.

    The parser ignores anything after the first value, so the line is wrapped in an array ending in a sentinel
    element that the parser must reach. The sentinel contains a hash of the line, so the input cannot forge it.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = try_parse_json(concat(lit("["), line, lit(',{"'), sentinel, lit('":0}]')))
    items = try_variant_get(wrapped, "$", "array<map<string,variant>>")
    valid = F.filter(
        array(items),
        lambda pair: (size(pair) == 2) & map_contains_key(get(pair, 1), sentinel),
    )
    return get(get(valid, 0), 0)


def is_single_json_object(line: Column) -> Column:
    """Check whether a line that starts with valid JSON is exactly one object. Flat objects skip parsing."""
    is_flat = line.startswith("{") & (
        octet_length(substring_index(line, "}", 1)) == octet_length(line) - 1
    )
    return when(is_flat, True).otherwise(parse_json_fields(line).isNotNull())


def extract_unknown_fields(line: Column, known_fields: Sequence[str]) -> Column:
    """Return the non-null top-level fields not in `known_fields` as a JSON object, or null if there are none.

    Most lines skip parsing: if every quote before a colon closes a known field name, there are no unknown fields.
    """
    known_pattern = "|".join(map(re.escape, known_fields))
    may_have_unknown = line.rlike(rf'"(?=\s*:)(?<![^\\]"(?:{known_pattern})")')
    unknown_fields = map_filter(
        parse_json_fields(line),
        lambda k, v: ~k.isin(*known_fields) & ~is_variant_null(v),
    )
    return when(may_have_unknown, nullif(to_json(unknown_fields), lit("{}")))


def infer_json_type(value: Column) -> Column:
    """Infer a variant's type: bigint, double, boolean, string, struct or array. Null or missing values give null."""
    type_by_prefix = {
        "STR": "string",
        "BIG": "bigint",
        "DEC": "double",
        "DOU": "double",
        "BOO": "boolean",
        "OBJ": "struct",
        "ARR": "array",
    }
    map_entries = ", ".join(
        f"'{prefix}', '{data_type}'" for prefix, data_type in type_by_prefix.items()
    )
    return try_element_at(
        expr(f"map({map_entries})"), substring(schema_of_variant(value), 1, 3)
    )


def extract_json_text(line: Column, field_name: str) -> Column:
    """Extract a top-level field as a string. Unlike a variant, this preserves integers of any length exactly."""
    return from_json(line, "map<string,string>")[field_name]


def cast_json_value(
    value: Column, data_type: str, raw_text: Column | None = None
) -> Column:
    """Cast a variant to `data_type`, returning null if it is incompatible.

    Integers may be quoted, and the string type also accepts integers and booleans. Objects and arrays remain JSON
    strings. `raw_text` is used only to distinguish integers wider than 64 bits from other numbers.
    """
    inferred_type = infer_json_type(value)
    text = value.cast("string")
    if data_type == "string":
        string_value = when(inferred_type.isin("string", "bigint", "boolean"), text)
        if raw_text is None:
            return string_value
        return string_value.when(
            inferred_type == "double",
            when(is_full_match(raw_text, _JSON_INTEGER), raw_text),
        )
    if data_type == "bigint":
        is_integer = inferred_type.isin("bigint", "string") & is_full_match(
            text, _JSON_INTEGER
        )
        return when(is_integer, text.try_cast("bigint"))
    if data_type == "double":
        return when(inferred_type.isin("bigint", "double"), value.cast("double"))
    if data_type == "boolean":
        return when(inferred_type == data_type, value.cast("boolean"))
    if data_type in ("struct", "array"):
        return when(inferred_type == data_type, text)
    raise ValueError(f"JSON has no kind of value named {data_type!r}.")
