import random
import re
from datetime import UTC, datetime, timedelta

from tests.helpers import assert_rows, get_executed_plan
from tests.llm.corpora import with_conflicting_columns
from tillstream.llm.url_filters import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tillstream.session import create_small_df


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)
    )


def make_entries_df(spark, *rows):
    entry_rows = [
        (*row[:3], day_to_timestamp(row[3]), day_to_timestamp(row[4])) for row in rows
    ]
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return create_small_df(spark, entry_rows, schema)


def make_captures_df(spark, *rows):
    capture_rows = [
        (page_id, url, day_to_timestamp(fetch_day))
        for page_id, (url, fetch_day) in enumerate(rows)
    ]
    return create_small_df(
        spark, capture_rows, "page_id bigint, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_list_entries(spark):
    entries_df = make_entries_df(
        spark,
        ("spam", "A.test.", "block", 1, None),
        ("spam", "a.test", "remove", 3, None),
        ("spam", "http://a.test/", "BLOCK", 5, 7),
        ("spam", "a.test", "allow", 9, None),
        ("spam", "a.test", "block", 9, 20),
        ("spam", "a.test", "block", 9, 20),
        (None, "a.test/x//y", "allow", 2, None),
        ("spam", "b.test", "block", 5, 4),
        ("spam", None, "block", 1, None),
        ("spam", "c.test", "ban", 1, None),
        ("spam", "c.test", "block", None, None),
    )
    intervals = [
        ("spam", "", "block", 1, 3),
        ("spam", "", "block", 5, 7),
        ("spam", "", "block", 9, 20),
    ]
    expected = [
        (
            name,
            "a.test",
            path,
            action,
            *(day and day_to_timestamp(day).replace(tzinfo=None) for day in bounds),
        )
        for name, path, action, *bounds in [*intervals, ("", "x/y", "allow", 2, None)]
    ]
    assert_rows(build_validity_intervals(entries_df), expected)


def test_classifies_url_variants_and_edge_case_rows(spark):
    entries_df = make_entries_df(
        spark,
        ("bad", "bad.test", "block", 0, None),
        ("good", "bad.test/help desk", "allow", 0, None),
        ("bad", "10.0.0.1", "block", 0, None),
        ("bad", "0.1", "block", 0, None),
        ("bad", "[::1]", "block", 0, None),
    )
    cases = {
        " HTTPS://user:pw@WWW.Bad.Test.:8080/?q=1": "blocked",
        "//bad.test#top": "blocked",
        "bad.test:80/help%20desk/faq": "allowed",
        "http://bad.test/help%20desks": "blocked",
        "http://bad.test/%zz": "blocked",
        "http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000: "blocked",
        "http://10.0.0.1/": "blocked",
        "http://[::1]:80/": "blocked",
        "http://11.0.0.1/": "unlisted",
        "http://notbad.test": "unlisted",
        "http://bad.test@good.test/bad.test?to=a@bad.test": "unlisted",
        "http:///path": "unknown",
        "": "unknown",
        None: "unknown",
    }
    base_df = make_captures_df(
        spark, *((url, 1) for url in cases), ("bad.test", None)
    ).selectExpr("*", "1 AS verdict")
    captures_df = with_conflicting_columns(base_df.union(base_df))
    classified_df = classify_captures(captures_df, entries_df)
    assert_rows(
        classified_df,
        [*enumerate([*cases.values(), "unknown"])] * 2,
        "page_id",
        "verdict",
    )
    assert sorted(classified_df.columns) == sorted(
        [*captures_df.columns, "list_name", "pattern", "listed_since"]
    )
    assert not re.search("Python|Pandas|MapInArrow", get_executed_plan(classified_df))


def test_verdicts_match_point_in_time_reference(spark):
    rng = random.Random(0)
    patterns = [
        (host, path)
        for host in ("a.test", "w.a.test", "b.test")
        for path in ("", "/x", "/x/y")
    ]
    entry_keys = sorted(
        {
            (rng.choice("pq"), *rng.choice(patterns), rng.randrange(60))
            for _ in range(70)
        }
    )
    history = [
        (*key, rng.choice(ACTIONS), rng.choice([None, key[3] + rng.randrange(9)]))
        for key in entry_keys
    ]
    captures = [
        (*rng.choice([("w.a.test", "/x/y")] * 4 + patterns), rng.randrange(-2, 70))
        for _ in range(1500)
    ]

    def reference_verdict(host, path, fetch_day):
        latest_entries = {
            (name, domain, prefix): rest
            for name, domain, prefix, start, *rest in history
            if start <= fetch_day
        }
        active_matches = [
            (len(domain), len(prefix), action)
            for (_, domain, prefix), (action, expiry) in latest_entries.items()
            if host.endswith(domain) and path.startswith(prefix)
            if action != "remove" and (expiry is None or fetch_day < expiry)
        ]
        return f"{max(active_matches)[2]}ed" if active_matches else "unlisted"

    entries = [
        (name, host + path, action, start, end)
        for name, host, path, start, action, end in history
    ]
    captures_df = make_captures_df(
        spark,
        *(
            (f"https://{host}{path}/page", fetch_day)
            for host, path, fetch_day in captures
        ),
    )
    expected = enumerate(reference_verdict(*capture) for capture in captures)
    assert_rows(
        classify_captures(captures_df, make_entries_df(spark, *entries)),
        expected,
        "page_id",
        "verdict",
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        classify_captures(
            make_captures_df(spark, ("a.test", 1)), make_entries_df(spark)
        ),
        ["unlisted"],
        "verdict",
    )
    assert classify_captures(
        make_captures_df(spark),
        make_entries_df(spark, ("bad", "a.test", "block", 0, None)),
    ).isEmpty()
