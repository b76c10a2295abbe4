"""Rescue columns, where the permissive parsers store data that does not match the schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    map_keys,
    size,
    sort_array,
    to_json,
    when,
)

from tillstream.functions.text import quoted

CORRUPT_RECORD = "_corrupt_record"
IS_CORRUPT = "is_corrupt"
RESCUED_FIELDS = "rescued_fields"
RESCUED_DATA = "rescued_data"
RESCUE_COLUMNS = (IS_CORRUPT, RESCUED_FIELDS, RESCUED_DATA)


def is_field_parsed(field_name: Column, field_to_column: Mapping[str, str]) -> Column:
    """Check whether the named field has a non-null value in its column, as mapped by `field_to_column`."""
    is_parsed = when(field_name.isNull(), False)
    for name, column in field_to_column.items():
        is_parsed = is_parsed.when(field_name == name, col(quoted(column)).isNotNull())
    return is_parsed.otherwise(False)


def with_rescued_data(df: DataFrame, rescued_values: Column) -> DataFrame:
    """Add a map of rescued values as two columns: its sorted keys and a JSON object. Both are null if it is empty."""
    rescued_data = col(RESCUED_DATA)
    has_rescued_data = size(rescued_data) > 0
    return df.withColumn(RESCUED_DATA, rescued_values).withColumns(
        {
            RESCUED_FIELDS: when(
                has_rescued_data, array_join(sort_array(map_keys(rescued_data)), ",")
            ),
            RESCUED_DATA: when(has_rescued_data, to_json(rescued_data)),
        }
    )
