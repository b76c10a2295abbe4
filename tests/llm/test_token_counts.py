import base64
import random
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import aggregate, col, expr, inline, lit

from tests.helpers import assert_rows, get_executed_plan, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.token_counts import (
    CrossingPolicy,
    Vocabulary,
    count_by_field,
    count_by_section,
    sentence_sections,
)
from tillstream.session import create_small_df

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return replace(vocabulary, pattern=PUBLISHED_PATTERN).encoding()


def reference_section_counts(encoding, text, sections, policy):
    """Compute expected token counts by mapping each character of each token to its section."""
    char_to_section = [
        index if name else None
        for index, (name, length) in enumerate(sections)
        for _ in range(length)
    ]
    char_to_section += [None] * len(text)
    byte_to_char = [
        position for position, char in enumerate(text) for _ in char.encode()
    ]
    token_offsets = [
        0,
        *accumulate(
            len(encoding.decode_single_token_bytes(token))
            for token in encoding.encode_ordinary(text)
        ),
    ]
    section_counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in zip(token_offsets, token_offsets[1:]):
        section_ids = [
            char_to_section[position]
            for position in sorted(set(byte_to_char[start:end]))
            if char_to_section[position] is not None
        ]
        n_crossing = n_crossing + (len(set(section_ids)) > 1)
        n_outside = n_outside + (not section_ids)
        ids_by_policy = {
            CrossingPolicy.FIRST: section_ids[:1],
            CrossingPolicy.LAST: section_ids[-1:],
            CrossingPolicy.PROPORTIONAL: section_ids,
        }
        assigned_ids = ids_by_policy.get(
            policy, section_ids and [max(section_ids, key=section_ids.count)]
        )
        for index in assigned_ids:
            section_counts[index] += 1 / len(assigned_ids)
    return (
        len(token_offsets) - 1,
        n_crossing,
        n_outside,
        [count for (name, _), count in zip(sections, section_counts) if name],
    )


@pytest.mark.parametrize("crossing", CrossingPolicy)
def test_token_attribution_matches_reference(spark, vocabulary, encoding, crossing):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"{generate_text(rng.randrange(12), doc_id)} understanding 😀漢字 <|endoftext|>"[
                : rng.randrange(90)
            ],
            [
                (rng.choice(["a", "b", None]), rng.randrange(9))
                for _ in range(rng.randrange(20))
            ],
        )
        for doc_id in range(150)
    ]
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, parts array<struct<name: string, length: int>>",
    )
    counts_df = count_by_section(docs_df, col("parts"), vocabulary, crossing)
    actual = sorted(
        collect_tuples(
            counts_df,
            "doc_id",
            "n_tokens",
            "n_crossing",
            "n_outside",
            "sections.tokens",
        )
    )
    expected = [
        (doc_id, *reference_section_counts(encoding, text, sections, crossing))
        for doc_id, text, sections in rows
    ]
    assert actual == [(*row[:-1], pytest.approx(row[-1])) for row in expected]


def test_fields_are_concatenated_before_tokenization(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    docs_df = create_small_df(
        spark,
        [(1, "xa", "bc"), (2, None, "ab")],
        "doc_id int, title string, text string",
    )

    def count_with_separator(separator):
        counts_df = count_by_field(
            docs_df, ["title", "text"], Vocabulary.load(str(path)), separator
        )
        return counts_df.select("doc_id", "n_outside", inline("sections"))

    second_doc_rows = [(2, 0, "title", 0, 0, 0), (2, 0, "text", 0, 2, 1)]
    assert_rows(
        count_with_separator(""),
        [(1, 0, "title", 0, 2, 1), (1, 0, "text", 2, 4, 1), *second_doc_rows],
    )
    assert_rows(
        count_with_separator("|").filter("doc_id = 1"),
        [(1, 1, "title", 0, 2, 2), (1, 1, "text", 3, 5, 2)],
    )


def test_handles_edge_case_rows_and_long_whitespace_runs(spark, vocabulary, encoding):
    counts_df = count_by_section(
        make_edge_case_df(spark), sentence_sections(), vocabulary
    )
    section_total = aggregate("sections.tokens", lit(0.0), lambda acc, x: acc + x)
    expected_counts = [
        (doc_id, len(encoding.encode_ordinary(text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows(
        counts_df.select("doc_id", "n_tokens", section_total),
        [(*row, row[1]) for row in expected_counts],
    )
    whitespace_df = make_docs_df(spark, [" " * 1_100_000 + "a"])
    assert_rows(
        count_by_section(whitespace_df, sentence_sections(), vocabulary),
        [1_100_000],
        "n_tokens",
    )


@pytest.mark.parametrize(
    "sections", ["null", "array(null, struct('a', null), struct('b', -3))"]
)
def test_null_or_negative_length_sections_get_no_tokens(spark, vocabulary, sections):
    counts_df = count_by_section(
        make_docs_df(spark, ["one two"]), expr(sections), vocabulary
    )
    assert_rows(counts_df, [(2, 2)], "n_tokens", "n_outside")


def test_handles_empty_input(spark, vocabulary):
    assert count_by_section(
        make_docs_df(spark, []), sentence_sections(), vocabulary
    ).isEmpty()


def test_split_pattern_yields_same_tokens_as_published_pattern(vocabulary, encoding):
    custom_encoding = vocabulary.encoding()

    @given(
        st.lists(
            st.sampled_from(
                ["\n" * 63, " " * 64, "\n", " ", "\t", "'s", "'", "a", "1", "."]
            )
        ).map("".join)
    )
    def assert_same_tokens(text):
        assert custom_encoding.encode_ordinary(text) == encoding.encode_ordinary(text)

    assert_same_tokens()


def test_sentence_token_counts_query_covers_all_tokens_and_characters(
    spark, sample_archive, encoding
):
    counts_df = queries.sentence_token_counts(spark, sample_archive)
    assert "Exchange" not in get_executed_plan(counts_df)
    texts = dict(read_rows(sample_archive, "documents", "doc_id", "text"))
    actual = collect_tuples(
        counts_df, "doc_id", "n_tokens", "sentence_ends", "sentence_tokens"
    )
    assert len(actual) == len(texts)
    for doc_id, n_tokens, sentence_ends, sentence_tokens in actual:
        assert (
            n_tokens
            == sum(sentence_tokens)
            == len(encoding.encode_ordinary(texts[doc_id]))
        )
        assert sentence_ends[-1] == len(texts[doc_id])
