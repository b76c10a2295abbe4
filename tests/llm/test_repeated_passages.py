import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.anchors import AnchorRuns
from tillstream.llm.arrays import flatten_text_bytes
from tillstream.llm.repeated_passages import remove_repeated_passages
from tillstream.llm.suffix_arrays import (
    build_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)

BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b" ", b"ab" * 9, b"\x00" * 9]), max_size=25
).map(b"".join)


def sliding_windows(text, window_size):
    return [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]


def reference_passage_removal(texts, window_size):
    """Yield each text's byte length, removed spans and remaining bytes, using brute-force window counts."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, window_size)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, window_size)):
            if counts[hash(window)] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removal_matches_reference(docs, rows, window_size, **options):
    result_rows = collect_tuples(remove_repeated_passages(docs, window_size, **options))
    actual = [
        (doc_id, size, tuple(tuple(span.values()) for span in spans), remaining)
        for doc_id, size, spans, remaining in result_rows
    ]
    assert Counter(actual) == Counter(
        (row[0], *expected)
        for row, expected in zip(
            rows, reference_passage_removal([row[1] for row in rows], window_size)
        )
    )


@settings(deadline=None)
@given(BYTES, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        min(max_lcp, len(commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, rank, max_lcp).tolist() == expected


@settings(deadline=None)
@given(st.lists(BYTES, max_size=6), st.integers(1, 30), st.integers(1, 200))
def test_repeated_windows_across_shards_match_brute_force(
    texts, window_size, shard_bytes
):
    counts = Counter(
        window for text in texts for window in sliding_windows(text, window_size)
    )
    expected = [
        counts[text[start : start + window_size]] > 1
        for text in texts
        for start in range(len(text))
    ]
    assert (
        find_repeated_windows(
            *flatten_text_bytes(pa.array(texts, pa.binary())), window_size, shard_bytes
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(BYTES, max_size=4), st.integers(1, 6), st.integers(0, 12))
def test_runs_cover_every_window_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_bytes
):
    runs = AnchorRuns.find(
        pa.array(texts, pa.binary()), ngram_size + extra_bytes, ngram_size
    )
    window_size = ngram_size + extra_bytes
    covered_windows, anchor_by_window = [], {}
    for row, start, stop, anchor, periodic in zip(
        runs.rows, runs.starts, runs.stops, runs.anchors, runs.periodic
    ):
        run_windows = sliding_windows(texts[row], window_size)[start:stop]
        assert len(run_windows) == stop - start and (
            periodic or len(set(run_windows)) == len(run_windows)
        )
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in run_windows
        )
        covered_windows += run_windows
    assert covered_windows == [
        window for text in texts for window in sliding_windows(text, window_size)
    ]


def test_handles_edge_case_rows_and_repeats_at_window_boundary(spark):
    passages = [
        generate_text(60, seed).encode("ascii", "ignore").decode()
        for seed in (21, 22, 23)
    ]
    texts = [
        *(f"{delimiter}{passages[0][:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passages[1][:199]}{delimiter}" for delimiter in "12"),
        f"é{passages[2]}è {generate_text(50, 24)} ©{passages[2]}ê",
        "a" * 200,
        "b" * 201,
        "xyz" * 5000 + generate_text(80, 25),
        generate_text(30_000, 10)[60_000:70_000],
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    assert_removal_matches_reference(
        with_conflicting_columns(make_docs_df(spark, rows)), rows, 200
    )


@pytest.mark.parametrize("window", [1, 12, 40])
def test_handles_high_frequency_passage_and_random_repeats(spark, window):
    rng = random.Random(window)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(50)))

    texts = [
        generate_noise() + (generate_text(12) if i % 3 == 0 else "") + generate_noise()
        for i in range(900)
    ]
    rows = list(enumerate(texts + texts[:90]))
    assert_removal_matches_reference(
        make_docs_df(spark, rows), rows, window, bucket_bytes=2000
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_implementation(spark, sample_archive):
    ids, texts = zip(*read_rows(sample_archive, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            ids, reference_passage_removal(texts, 200)
        )
    ]
    assert_rows(queries.repeated_passage_cuts(spark, sample_archive), expected)
