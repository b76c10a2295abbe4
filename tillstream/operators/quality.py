"""Row-level data quality rules that warn, drop or fail, for both batch and streaming DataFrames."""

import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
)

_RULE_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] A row breaks the rule (\w+)"
)


class Action(StrEnum):
    """How to handle a row that violates a rule: keep it, drop it, or fail the whole update."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that must evaluate to true. A null result counts as a violation."""

    name: str
    condition: str
    action: Action = Action.WARN

    @property
    def broken(self) -> Column:
        """A non-null predicate that is true for rows that violate the rule."""
        return expr(f"({self.condition}) IS NOT TRUE")


class RuleViolation(Exception):
    """Raised when a row violates a fail rule. The update is aborted and none of it is published."""

    def __init__(self, rule: str):
        super().__init__(f"A row breaks the rule {rule}.")
        self.rule = rule


def all_not_null(*columns: str) -> str:
    """Build a SQL condition that requires all the columns to be non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def filter_rules_by_action(rules: Sequence[Rule], action: Action) -> list[Rule]:
    """Return the rules with the given action."""
    return [rule for rule in rules if rule.action == action]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that violate at least one rule."""
    return reduce(operator.or_, (rule.broken for rule in rules), lit(False))


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass every drop rule."""
    return ~violates_any(filter_rules_by_action(rules, Action.DROP))


def violates_fail_rule(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that violate a fail rule."""
    return violates_any(filter_rules_by_action(rules, Action.FAIL))


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the sorted, comma-separated names of the rules that a row violates."""
    sorted_rules = sorted(rules, key=operator.attrgetter("name"))
    return concat_ws(",", *(when(rule.broken, rule.name) for rule in sorted_rules))


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out rows that violate a drop rule, and abort the job if any row violates a fail rule.

    Both checks share one CASE expression, since the optimizer may reorder separate filters and drop
    a row before it can fail the job. For the same reason, call this immediately before the write.
    """
    predicate = passes_drop_rules(rules)
    for rule in reversed(filter_rules_by_action(rules, Action.FAIL)):
        predicate = when(
            rule.broken, raise_error(str(RuleViolation(rule.name)))
        ).otherwise(predicate)
    return df.filter(predicate)


@contextmanager
def naming_broken_rule() -> Iterator[None]:
    """Re-raise the Spark error from a job aborted by `enforce_rules` as a `RuleViolation`."""
    try:
        yield
    except Exception as error:
        if match := _RULE_ERROR_PATTERN.search(str(error)):
            raise RuleViolation(match.group(1)) from error
        raise


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts its violations, aliased to the rule name."""
    return [count_if(rule.broken).alias(rule.name) for rule in rules]


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count `checked_rows` and `failed_rows` for each `rule` and group in a single pass."""
    counts = df.groupBy(*group_by).agg(
        count("*").alias("checked_rows"), *violation_counts(rules)
    )
    rule_results = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.action.value).alias("action"),
            col("checked_rows"),
            col(rule.name).alias("failed_rows"),
        )
        for rule in rules
    ]
    return counts.select(*group_by, inline(array(*rule_results)))


def apply_quality_gate(
    results_df: DataFrame, thresholds: Mapping[Action, float]
) -> DataFrame:
    """Add each rule's violation `rate`, and whether it `passed` its threshold, to the output of `evaluate_rules`."""
    threshold = coalesce(
        *(when(col("action") == action.value, thresholds[action]) for action in Action)
    )
    rate = coalesce(try_divide("failed_rows", "checked_rows"), lit(0.0))
    return results_df.withColumns({"rate": rate, "passed": rate <= threshold})


def split_quarantine(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and quarantined rows using the drop rules, adding `broken_rules` to the latter."""
    reasons = violated_rule_names(filter_rules_by_action(rules, Action.DROP))
    return df.filter(passes_drop_rules(rules)), df.filter(
        ~passes_drop_rules(rules)
    ).withColumn("broken_rules", reasons)
