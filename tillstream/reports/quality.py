"""Data quality reports for the source feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit

from tillstream.operators.profile import profile_text
from tillstream.operators.quality import (
    Action,
    Rule,
    apply_quality_gate,
    evaluate_rules,
    split_quarantine,
)
from tillstream.operators.stack import union_with_label
from tillstream.plans import feeds
from tillstream.plans.customers import CUSTOMER_RULES
from tillstream.plans.employees import EMPLOYEE_RULES
from tillstream.plans.orders import ORDER_RULES, VALID_NOTIFICATIONS, parse_orders
from tillstream.plans.status import STATUS_RULES, VALID_ORDER_STATUS
from tillstream.reports.archive import Archive
from tillstream.session import new_scratch_path
from tillstream.tables.versioned import VersionedTable

# Maximum fraction of a wave's rows that may violate a rule, by rule action.
MAX_WAVE_VIOLATION_RATES = {Action.WARN: 0.05, Action.DROP: 0.05, Action.FAIL: 0.0}


def rule_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return passed and failed row counts for each feed and rule."""
    results = _evaluate_feed_rules(Archive(spark, archive_dir))
    return results.selectExpr(
        "feed",
        "rule",
        "action",
        "checked_rows - failed_rows AS passed_rows",
        "failed_rows",
    )


def wave_verdicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Evaluate the quality gate per wave. A wave passes if no rule in any feed exceeds its violation threshold."""
    checks = apply_quality_gate(
        _evaluate_feed_rules(Archive(spark, archive_dir), "wave"),
        MAX_WAVE_VIOLATION_RATES,
    )
    wave_passed = (
        bool_and("passed").over(Window.partitionBy("wave")).alias("wave_passed")
    )
    return checks.select(
        "wave",
        "feed",
        "rule",
        "checked_rows",
        "failed_rows",
        "rate",
        "passed",
        wave_passed,
    )


def warned_values(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the notification flags and statuses that violate warn rules, with row counts and first and last wave."""
    archive = Archive(spark, archive_dir)

    def get_violations(table: str, rule: Rule, column: str) -> DataFrame:
        violations = archive.table(table).filter(rule.broken)
        return violations.select(
            lit(rule.name).alias("rule"), col(column).alias("bad_value"), "wave"
        )

    return (
        get_violations("order_feed", VALID_NOTIFICATIONS, "notifications")
        .union(get_violations("status_feed", VALID_ORDER_STATUS, "order_status"))
        .groupBy("rule", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.min("wave").alias("first_wave"),
            F.max("wave").alias("last_wave"),
        )
    )


def quarantined_customer_changes(
    spark: SparkSession, archive_dir: str, output: str | None = None
) -> DataFrame:
    """Write customer changes to clean and quarantine tables. Return quarantined rows with the rules they violated."""
    output = output or new_scratch_path(spark, "customer_changes")
    valid_df, rejected_df = split_quarantine(
        Archive(spark, archive_dir).table("customer_feed"), CUSTOMER_RULES
    )
    quarantine = VersionedTable(spark, f"{output}/quarantine")
    quarantine.replace(rejected_df)
    VersionedTable(spark, f"{output}/clean").replace(valid_df)
    return quarantine.read().drop("landed_at")


def text_profiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the JSON feeds' string columns: null, empty and distinct counts, max length and most frequent value."""
    archive = Archive(spark, archive_dir)
    feeds_by_table = {
        "order_feed": feeds.ORDERS,
        "status_feed": feeds.STATUS,
        "customer_feed": feeds.CUSTOMERS,
    }
    profiles = {}
    for table, feed in feeds_by_table.items():
        string_cols = [
            name
            for name, data_type in feeds.get_field_types(feed).items()
            if data_type == "string"
        ]
        profiles[table] = profile_text(archive.table(table), string_cols)
    return union_with_label("table_name", profiles)


def _evaluate_feed_rules(archive: Archive, *group_cols: str) -> DataFrame:
    return union_with_label(
        "feed",
        {
            "orders": evaluate_rules(
                parse_orders(archive.table("order_feed")), ORDER_RULES, group_cols
            ),
            "status": evaluate_rules(
                archive.table("status_feed"), STATUS_RULES, group_cols
            ),
            "customers": evaluate_rules(
                archive.table("customer_feed"), CUSTOMER_RULES, group_cols
            ),
            "employees": evaluate_rules(
                archive.table("employee_feed"), EMPLOYEE_RULES, group_cols
            ),
        },
    )
