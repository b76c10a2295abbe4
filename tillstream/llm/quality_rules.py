"""Document quality rules, with results recorded in a ledger of failure bitmasks.

Scanning the text is the expensive part of filtering, so it is done once: metrics are computed for every document,
every rule is evaluated, and each result is stored as one bit. A policy is just a bitmask, so changing it or ablating a
rule requires only the small ledger. All logic uses native Spark expressions, and building the ledger needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.documents import WORD, doc_id, let, text

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A quality rule. A document fails if the SQL predicate `fails_when` is true for its metrics.

    The `bit` (0 to 62) must never be reassigned, since stored ledgers depend on it. A new threshold needs a new rule.
    """

    name: str
    bit: int
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. Documents that fail any of them are rejected."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass the policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


TOO_SHORT = Rule("too_short", 0, "n_words < 10")
REPETITIVE = Rule("repetitive", 1, "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = Rule("symbol_heavy", 2, "100 * n_symbols > 25 * n_words")
DUPLICATE_LINES = Rule(
    "duplicate_lines", 3, "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"
)
ABNORMAL_WORD_LENGTH = Rule(
    "odd_word_length", 4, "word_chars < 2 * n_words OR word_chars > 20 * n_words"
)
UPPERCASE_HEAVY = Rule("shouting", 5, "100 * n_capital_runs > 60 * n_words")
DIGIT_HEAVY = Rule("digit_heavy", 6, "100 * n_digits > 60 * word_chars")

RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    DUPLICATE_LINES,
    ABNORMAL_WORD_LENGTH,
    UPPERCASE_HEAVY,
    DIGIT_HEAVY,
)

BASE_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
CURRENT_POLICY = Policy(2, RULES)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_quality_ledger(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per input row with `doc_id`, the metrics below, and `failure_bits`.

    - `n_words` and `word_chars`: the word count and the total code points in those words.
    - `n_symbols`, `n_digits` and `n_capital_runs`: symbols, digits and runs of two or more uppercase letters.
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line.
    - `n_repeat_words`: words covered by a word 5-gram that occurs more than once in the text.

    All metrics are zero for null or empty text. A rule whose predicate evaluates to null counts as passed.
    """
    return _evaluate_rules(docs_df, doc_id(), rules)


def filter_by_policy(docs_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Duplicates are preserved; null and empty texts are too short."""
    return (
        _evaluate_rules(docs_df, struct("*").alias("row"), policy.rules)
        .filter(policy.keeps())
        .select("row.*")
    )


def failed_rules(bitmask: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the comma-separated names of the rules whose bits are set in `bitmask`."""
    return concat_ws(
        ",",
        *(when(bitmask.bitwiseAND(1 << rule.bit) != 0, rule.name) for rule in rules)
    )


def compute_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each `rule` per `policy_version` using only the ledger. An empty ledger yields no rows.

    `kept_docs` counts documents that pass the whole policy, and `failing_docs` those that fail the rule.
    `regained_docs` and `regained_words` count what removing the rule would recover. `always_with` is the bitmask of
    the other rules failed by every document that fails this one.
    """
    bitmask_counts_df = ledger_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("bigint").alias("mask"),
            lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = col("failure_bits").bitwiseAND(col("mask"))
    rule_bit = col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_counts_df.select("*", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", failed_bits == 0).alias("kept_docs"),
            sum_if("docs", fails_rule).alias("failing_docs"),
            sum_if("docs", failed_bits == rule_bit).alias("regained_docs"),
            sum_if("words", failed_bits == rule_bit).alias("regained_words"),
            coalesce(
                bit_and(when(fails_rule, failed_bits.bitwiseXOR(rule_bit))), lit(0)
            ).alias("always_with"),
        )
    )


def _evaluate_rules(
    docs_df: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit <= 62 for bit in bits):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    # The generator blocks predicate pushdown, so metrics are computed once regardless of downstream filters.
    metrics_df = docs_df.select(passthrough_col, text()).withColumn(
        "words", regexp_extract_all("text", lit(WORD), 0)
    )
    metrics_df = metrics_df.select(
        metrics_df.columns[0], inline(transform(array("words"), _compute_text_metrics))
    )
    failures = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failure_bits",
        reduce(lambda a, b: a.bitwiseOR(b), failures, lit(0).cast("bigint")),
    )


def _compute_text_metrics(words: Column) -> Column:
    def build_metrics(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
            "n_digits": regexp_count("text", lit("[0-9]")),
            "n_capital_runs": regexp_count("text", lit(r"\p{Lu}\p{Lu}+")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD)), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Skips the sort in the common case where all hashes are distinct."""
    num_ngrams = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(1), num_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def has_equal_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, has_equal_neighbour)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: least(
                get(repeat_starts, i + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
                count_covered_words,
            )
        )
    )
