"""Helpers for exact string matching, case conversion and quoting."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    nullif,
    octet_length,
    replace,
    translate,
    upper,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return is_full_match(text, r"\s*")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unicode_upper(text: Column) -> Column:
    """Uppercase using Unicode case mapping, regardless of the executor's locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def quoted(name: str) -> str:
    """Quote a SQL identifier so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
