"""Schema evolution rules: columns can be added, but cannot be dropped or change type."""

from collections.abc import Iterable

from pyspark.sql.types import StructType


class SchemaConflict(Exception):
    """Raised when an incoming column's data type does not match the table schema."""


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema with new incoming columns appended. Names are case-insensitive, as in Spark."""
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in stored
    }
    new_columns = []
    for column in incoming:
        actual_type = column.dataType.simpleString()
        expected_type = stored_types.get(column.name.lower())
        if expected_type is None:
            new_columns.append(column)
        elif actual_type != expected_type:
            raise SchemaConflict(
                f"The column {column.name} is {expected_type} in the table, not {actual_type}."
            )
    return StructType([*stored, *new_columns])


def resolve_column_name_collisions(
    field_names: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each source field name to a unique column name, appending underscores to resolve collisions."""
    used_names = {"", *(name.lower() for name in reserved_names)}
    field_to_column = {}
    for field_name in field_names:
        column_name = field_name
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        field_to_column[field_name] = column_name
    return field_to_column
