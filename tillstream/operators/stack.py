"""Unions of DataFrames that share a schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union the DataFrames by column name, prepending a `label_column` that holds each one's label."""
    labeled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
