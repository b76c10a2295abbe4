import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, to_json

from tests.helpers import assert_rows, get_executed_plan, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.secret_scans import (
    RULES,
    SecretRule,
    build_index,
    scan_secrets,
    scan_with_index,
    search_index,
)
from tillstream.llm.trigrams import build_postings, build_trigram_query

# All credentials here are made up for the tests.
EXAMPLES = {
    "assign": "'API_Key' = \"not.a-real+key\"",
    "access": "AKIA" + "TEST" * 4,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "0-" * 6,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": ".".join(["eyJ" + "x" * 9] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_password": "db://admin:letmein@db.test",
}
EDGE_CASE_TEXTS = [
    "😀é token=abcdef",
    "token=abcde secret=token: abcdefg",
    "paſsword=abcdefg toKen=abcdefg",
    "passwd:AKIA" + "0" * 30,
    "AKIA" + "A" * 15 + " " + "f" * 23,
    "password\t=abcdefg PASSWORD  :  'abcdefg",
    generate_text(30_000) + " secret=at-the-very-end",
]


def reference_base_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


def find_candidate_rows(pattern, texts):
    return (
        build_trigram_query(pattern)
        .search(build_postings(pa.array(texts, pa.string())))
        .tolist()
    )


def test_trigram_query_prunes_candidates():
    texts = ["my APIKEY", "an api_key", "api key", "a token", "tok en", "tok", "en"]
    assert find_candidate_rows("(?i)(api_?key|token)s?", texts) == [0, 1, 3]
    assert find_candidate_rows(r"api.*key", texts) == [0, 1, 2]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern).is_trivial
    ] == ["hex"]
    assert all(
        build_trigram_query(pattern).is_trivial
        for pattern in ["ab", "abc|d", "(abc)?", "(abc)*", r"\d{9}", "(?iu:kkk)"]
    )


ATOMS = st.sampled_from(
    ["a", "b", "ab", "Bé", "aba", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?!b)"]
)
PATTERN_TEMPLATES = "{}{} {}{} (?:{}|{}) (?:{})?{} (?:{})+{} (?:{})*{} (?:{}){{2}}{} (?i:{}){{4}}{} (?>{}){}".split()
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.builds(
        str.format, st.sampled_from(PATTERN_TEMPLATES), inner, inner
    ),
    max_leaves=5,
)


@settings(max_examples=400, deadline=None)
@given(PATTERNS, st.lists(st.text("abBé ", max_size=10), min_size=20, max_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    if not build_trigram_query(pattern).is_trivial:
        matching_rows = {
            row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching_rows <= set(find_candidate_rows(pattern, texts))


def test_each_rule_reports_kind_and_redaction_span(spark):
    texts = [f"😀 {example} é" for example in EXAMPLES.values()]
    spans_df = scan_secrets(make_docs_df(spark, [*texts, generate_text(200)])).select(
        "doc_id", inline("spans")
    )
    expected_secrets = {
        **EXAMPLES,
        "assign": "not.a-real+key",
        "bearer": "x" * 20,
        "url_password": "letmein",
    }
    spans = sorted(
        collect_tuples(spans_df, "doc_id", "kind", "secret_start", "secret_end")
    )
    assert [
        (kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans
    ] == list(expected_secrets.items())


@pytest.mark.parametrize(
    "rules",
    [RULES, [SecretRule("later", r"very-\w+")], [SecretRule("digits", r"\d{9}")]],
)
def test_scan_with_persisted_index_matches_full_scan(spark, tmp_path, rules):
    docs_df = make_docs_df(
        spark,
        [
            *make_edge_case_rows(),
            *EXAMPLES.values(),
            *EDGE_CASE_TEXTS,
            (None, EDGE_CASE_TEXTS[0]),
            (5, EDGE_CASE_TEXTS[0]),
        ],
    )
    build_index(with_conflicting_columns(docs_df)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    columns = ["doc_id", to_json("spans")]
    assert_rows(
        scan_with_index(docs_df, index_df, rules).select(columns),
        collect_tuples(scan_secrets(docs_df, rules).select(columns)),
    )
    assert search_index(index_df, rules).filter("doc_id IN (4, 6, 7)").isEmpty()


def test_handles_empty_input(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        scan_secrets(docs_df).isEmpty()
        and scan_with_index(docs_df, build_index(docs_df)).isEmpty()
    )


def test_secret_findings_query_matches_reference_without_shuffle(
    spark, sample_archive, tmp_path
):
    rows = [
        *read_rows(sample_archive, "documents", "doc_id", "text"),
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    with_conflicting_columns(make_docs_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text, *_ in rows:
        serialized_spans = ",".join(reference_base_spans(text or ""))
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(findings_df)
    assert_rows(findings_df, expected)
