import re
from collections import Counter

import pytest

from tests.helpers import assert_rows, get_executed_plan, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    run_sql,
)
from tillstream.llm import queries
from tillstream.llm.documents import read_table
from tillstream.llm.quality_rules import (
    BASE_POLICY,
    Policy,
    Rule,
    compute_ablations,
    failed_rules,
    filter_by_policy,
    build_quality_ledger,
)
from tillstream.llm.quality_rules_sql import QUALITY_VERDICTS, RULE_ABLATIONS

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

TEXTS_BY_FAILED_RULE = {
    "": generate_text(40),
    "too_short": generate_text(9),
    "repetitive": generate_text(30, 1) + " " + generate_text(6, 1),
    "symbol_heavy": generate_text(30).replace(" ", " | "),
    "duplicate_lines": "\n".join(
        [generate_text(30), "read more", generate_text(3, 1), "read more", "read more"]
    ),
    "odd_word_length": " ".join("abcdefghijklmnop"),
    "shouting": generate_text(30).upper(),
    "digit_heavy": " ".join(str(number**3) for number in range(20, 50)),
    "too_short,shouting": "BUY NOW",
}


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *TEXTS_BY_FAILED_RULE.values(),
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e y a b c d",
        "a b\tc\nd e a b c d e",
        "x\n \n \nx\nx\r\nx",
        "ab c d e f a bc d e f",
    ]
    expected = [(doc_id, *measure(text)) for doc_id, text in enumerate(texts)]
    assert_rows(
        build_quality_ledger(make_docs_df(spark, texts)),
        expected,
        "doc_id",
        *METRIC_COLUMNS
    )


def test_edge_case_rows_get_metrics_and_passing_rows_are_unchanged(spark):
    docs = make_edge_case_df(spark)
    assert_rows(
        build_quality_ledger(docs),
        [(row[0], *measure(row[1])) for row in make_edge_case_rows()],
        "doc_id",
        *METRIC_COLUMNS
    )
    filtered = filter_by_policy(docs)
    assert filtered.dtypes == docs.dtypes
    assert_rows(
        filtered,
        [row for row in make_edge_case_rows() if measure(row[1])[0] >= 10],
        "doc_id",
        "text",
        "source",
    )


def test_each_rule_sets_its_own_bit(spark):
    ledger = build_quality_ledger(make_docs_df(spark, TEXTS_BY_FAILED_RULE.values()))
    assert_rows(
        ledger.select("doc_id", failed_rules(ledger.failure_bits)),
        enumerate(TEXTS_BY_FAILED_RULE),
    )


def test_older_policy_applies_only_its_own_rules(spark):
    assert_rows(
        filter_by_policy(
            make_docs_df(spark, TEXTS_BY_FAILED_RULE.values()), BASE_POLICY
        ),
        [0, 3, 4, 5, 6, 7],
        "doc_id",
    )


def test_computes_ablations_from_persisted_ledger(spark, tmp_path):
    short_rule = Rule("short", 0, "n_words < 3")
    tiny_rule = Rule("tiny", 62, "nullif(word_chars, 0) < 3")
    build_quality_ledger(
        make_docs_df(spark, ["a", "ab cd", "a b c", None]), [short_rule, tiny_rule]
    ).write.parquet(str(tmp_path / "ledger"))
    ablations = compute_ablations(
        spark.read.parquet(str(tmp_path / "ledger")),
        [Policy(1, (tiny_rule,)), Policy(2, (short_rule, tiny_rule))],
    )
    assert_rows(
        ablations,
        [
            (1, "tiny", 3, 1, 1, 1, 0),
            (2, "short", 1, 3, 2, 2, 0),
            (2, "tiny", 1, 1, 0, 0, 1),
        ],
    )


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError):
        build_quality_ledger(
            make_docs_df(spark, []), [Rule("a", 1, "true"), Rule("b", 1, "true")]
        )


def test_empty_table(spark):
    docs = make_docs_df(spark, [])
    assert (
        build_quality_ledger(docs).isEmpty()
        and filter_by_policy(docs).isEmpty()
        and compute_ablations(build_quality_ledger(docs)).isEmpty()
    )


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, sample_archive):
    plan = get_executed_plan(
        filter_by_policy(read_table(spark, sample_archive, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert [
        line
        for line in plan.splitlines()
        if "regexp_extract_all" in line and "Filter" in line
    ] == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, QUALITY_VERDICTS),
        (queries.quality_rule_ablations, RULE_ABLATIONS),
    ],
    ids=["verdicts", "ablations"],
)
def test_queries_match_reference_sql(spark, sample_archive, tmp_path, query, sql):
    docs = make_docs_df(
        spark,
        [
            *read_rows(sample_archive, "documents", "doc_id", "text"),
            *make_edge_case_rows(),
            *TEXTS_BY_FAILED_RULE.values(),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = query(spark, str(tmp_path))
    expected = run_sql(docs, sql)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_tuples(expected))
