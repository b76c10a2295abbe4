"""Parse CSV lines whose field count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillstream.functions.text import is_full_match

# The pattern a value must match for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "true|false",
}

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Empty fields become null and whitespace is preserved."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    fields = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
    return transform(fields, lambda field: when(field != "", field))


def cast_csv_field(field: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is malformed or out of range."""
    if data_type not in TYPE_PATTERNS:
        return field.try_cast(data_type)
    return when(
        is_full_match(field, TYPE_PATTERNS[data_type]), field.try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
