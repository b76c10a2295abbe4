"""Monthly headcount, payroll and turnover reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.times import month_start
from tillstream.operators.cdc import (
    DELETED,
    deduplicate_changes,
    latest_state,
    mark_deletes,
    drop_tombstones,
)
from tillstream.plans.employees import EMPLOYEE_CHANGES
from tillstream.reports.archive import Archive


def monthly_headcount_payroll(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return month-end headcount and total payroll by country and department."""
    changes_df = mark_deletes(
        Archive(spark, archive_dir).employee_changes(), EMPLOYEE_CHANGES
    )
    changes_df = changes_df.withColumn("month", month_start("process_date"))
    # Reduce to at most one row per employee per month, regardless of the number of changes.
    monthly_state_df = latest_state(
        changes_df, replace(EMPLOYEE_CHANGES, keys=("employee_id", "month"))
    )

    next_month = lead("month").over(Window.partitionBy("employee_id").orderBy("month"))
    intervals_df = (
        drop_tombstones(monthly_state_df.withColumn("next_month", next_month))
        .groupBy("country", "department", "month", "next_month")
        .agg(count("*").alias("headcount"), F.sum("salary").alias("payroll"))
        .withColumn(
            "last_month",
            coalesce(
                add_months("next_month", -1), changes_df.agg(F.max("month")).scalar()
            ),
        )
    )
    return (
        intervals_df.withColumn(
            "month", explode(sequence("month", "last_month", expr("INTERVAL 1 MONTH")))
        )
        .groupBy(last_day("month").alias("month_end"), "country", "department")
        .agg(
            F.sum("headcount").alias("headcount"),
            coalesce(F.sum("payroll"), lit(0)).alias("payroll"),
        )
    )


def monthly_staff_turnover(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count monthly hires, departures and transfers by department. Rehires count as hires."""
    changes_df = mark_deletes(
        Archive(spark, archive_dir).employee_changes(), EMPLOYEE_CHANGES
    )
    # Changes are deduplicated to one per employee per date, which bounds the size of each window partition.
    employee_window = Window.partitionBy("employee_id").orderBy("process_date")
    assignment = when(~col(DELETED), struct("department"))
    transitions_df = deduplicate_changes(changes_df, EMPLOYEE_CHANGES).select(
        month_start("process_date").alias("month"),
        lag(assignment).over(employee_window).alias("old"),
        assignment.alias("new"),
    )

    arrival = struct(
        "new", when(col("old").isNull(), "joined").otherwise("transferred_in")
    )
    departure = struct(
        "old", when(col("new").isNull(), "departed").otherwise("transferred_out")
    )
    event_schema = "struct<post struct<department string>, kind string>"
    event_types = ("joined", "departed", "transferred_in", "transferred_out")
    return (
        transitions_df.filter("old IS DISTINCT FROM new")
        .select(
            "month",
            inline(array(arrival.cast(event_schema), departure.cast(event_schema))),
        )
        .filter("post IS NOT NULL")
        .groupBy("month", "post.department")
        .agg(
            *(
                count_if(col("kind") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
