"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, make_dt_interval, sequence


def fill_missing_dates(
    counts: DataFrame, group_by: Sequence[str], date_column: str, dates: Column
) -> DataFrame:
    """Return one row per group and date in the `dates` array, with zeros where `counts` has no row.

    All other columns are treated as metrics and summed. Rows with dates not in `dates` are dropped.
    """
    metric_columns = [
        name for name in counts.columns if name not in (*group_by, date_column)
    ]
    groups_df = (
        counts.select(*group_by).distinct().select(*group_by, dates.alias("_days"))
    )
    date_spine = groups_df.select(
        *group_by, explode("_days").alias(date_column), lit(True).alias("_wanted")
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    grouped = counts.unionByName(date_spine, allowMissingColumns=True).groupBy(
        date_column, *group_by
    )
    return (
        grouped.agg(*totals, F.max("_wanted").alias("_wanted"))
        .filter("_wanted")
        .drop("_wanted")
    )


def date_range_subquery(df: DataFrame, date_column: str, step: int = 1) -> Column:
    """Build a scalar subquery for the array of dates from the min to the max of `date_column`, `step` days apart."""
    return df.agg(
        sequence(F.min(date_column), F.max(date_column), make_dt_interval(lit(step)))
    ).scalar()
