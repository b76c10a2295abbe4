import pytest

from tests.helpers import assert_rows
from tillstream.operators.quality import (
    Action,
    Rule,
    RuleViolation,
    enforce_rules,
    apply_quality_gate,
    evaluate_rules,
    naming_broken_rule,
    split_quarantine,
)
from tillstream.session import materialize, create_small_df

RULES = (
    Rule("known_flag", "flag IN ('Y', 'N')", Action.WARN),
    Rule("positive", "amount > 0", Action.DROP),
    Rule("even", "amount % 2 = 0", Action.DROP),
    Rule("has_id", "id IS NOT NULL", Action.FAIL),
)
ROWS = [(1, "Y", 2), (2, None, 4), (3, "x", -1), (4, "N", None), (5, "N", 3)]


def table(spark, rows):
    return materialize(
        create_small_df(spark, rows, "id bigint, flag string, amount int")
    )


def test_warn_rules_keep_rows_and_drop_rules_remove_them(spark):
    assert_rows(enforce_rules(table(spark, ROWS), RULES), [1, 2], "id")


def test_fail_rule_raises_even_if_row_would_be_dropped(spark):
    with pytest.raises(RuleViolation) as exc_info, naming_broken_rule():
        enforce_rules(table(spark, [*ROWS, (None, "Y", -1)]), RULES).select(
            "flag"
        ).collect()
    assert exc_info.value.rule == "has_id"


def test_unrelated_errors_are_not_reported_as_rule_violations():
    with pytest.raises(OSError), naming_broken_rule():
        raise OSError("disk full")


def test_rules_evaluate_all_rows_and_count_null_as_violation(spark):
    expected = [
        ("known_flag", "warn", 5, 2),
        ("positive", "drop", 5, 2),
        ("even", "drop", 5, 3),
        ("has_id", "fail", 5, 0),
    ]
    assert_rows(evaluate_rules(table(spark, ROWS), RULES), expected)


def test_quality_gate_passes_when_violation_rate_equals_threshold(spark):
    gate_results_df = apply_quality_gate(
        evaluate_rules(table(spark, ROWS), RULES),
        {Action.WARN: 0.4, Action.DROP: 0.5, Action.FAIL: 0.0},
    )
    assert_rows(gate_results_df.filter("NOT passed"), [("even", 0.6)], "rule", "rate")


def test_quality_gate_passes_on_empty_input(spark):
    assert_rows(
        apply_quality_gate(
            evaluate_rules(table(spark, []), RULES), dict.fromkeys(Action, 0.0)
        ),
        [True] * 4,
        "passed",
    )


def test_split_quarantine_separates_rows_and_lists_violated_rules(spark):
    valid_df, quarantined_df = split_quarantine(table(spark, ROWS), RULES)
    assert_rows(valid_df, [1, 2], "id")
    assert_rows(
        quarantined_df,
        [(3, "even,positive"), (4, "even,positive"), (5, "even")],
        "id",
        "broken_rules",
    )
