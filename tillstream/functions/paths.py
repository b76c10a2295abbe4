"""Extract delivery metadata from landing zone file paths.

Files are stored directly in their feed's folder or in one `wave=<number>` folder per upload. A large
file may arrive as a folder of `part-<number>-...` files, with the folder named after the source file.
Outside a wave folder, that name must have an extension.

These expressions run on every ingested row, so expensive operations are guarded by cheap checks.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

WAVE_PREFIX = "wave="


def get_parent_path(path: Column, basename: Column) -> Column:
    """Strip the trailing `basename` from `path`. Truncating by byte length avoids searching the string."""
    return substring(
        path.cast("binary"), 1, octet_length(path) - octet_length(basename) - 1
    ).cast("string")


def get_source_file_name(path: Column, basename: Column | None = None) -> Column:
    """Return the source file's name, even if `path` points to one of its part files.

    Callers that already have the last path component can pass it as `basename`.
    """
    basename = substring_index(path, "/", -1) if basename is None else basename
    parent = substring_index(get_parent_path(path, basename), "/", -1)
    is_part_file = basename.startswith("part-") & basename.rlike(r"^part-\d+-")
    parent_is_file = (
        parent.contains(".") | path.contains(f"/{WAVE_PREFIX}")
    ) & ~parent.startswith(WAVE_PREFIX)
    return when(is_part_file & parent_is_file, parent).otherwise(basename)


def get_source_file_path(path: Column) -> Column:
    """Return the source file's path, even if `path` points to one of its part files."""
    basename = substring_index(path, "/", -1)
    return when(get_source_file_name(path, basename) == basename, path).otherwise(
        get_parent_path(path, basename)
    )


def wave_number(path: Column) -> Column:
    """Return the number of the innermost wave folder in `path`, or 0 if there is none."""
    number = substring_index(substring_index(path, f"/{WAVE_PREFIX}", -1), "/", 1)
    return coalesce(
        when(path.contains(f"/{WAVE_PREFIX}"), number.try_cast("int")), lit(0)
    )


def percent_decode(encoded_path: Column) -> Column:
    """Decode the %XX escapes in a URL-encoded path, preserving plus signs."""
    decoded = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return when(encoded_path.contains("%"), decoded).otherwise(encoded_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def build_glob_pattern(folder: str, relative_paths: Iterable[str]) -> str:
    """Build a glob matching exactly these paths in a folder. Brace expansion consumes one level of escaping."""
    escaped = (
        re.sub(r"[\\,{}]", r"\\\g<0>", f"/{literal(path)}") for path in relative_paths
    )
    return folder + "{" + ",".join(escaped) + "}"
