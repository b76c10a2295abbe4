import pyarrow as pa
import pytest

from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tillstream.llm.templates import TokenKind, Template
from tillstream.session import create_small_df

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = "{} carries {} {} of rice to the market, where {} buys {} {} from {}. How much rice is left in the end?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 12, "kg", "Mia", 5, "kg", "Tom")
NUMERIC_ITEM = "sum 11 12 13 14 15 16 17 18 19 20 21 22 23 24"
SHORT_ITEM = "name the capital of the moon"


def make_benchmark_df(spark, *items):
    return create_small_df(spark, items, "item_id bigint, text string")


def wrap_in_filler_text(*passages):
    return [
        f"{generate_text(30, i)} {passage} {generate_text(30, -i)}"
        for i, passage in enumerate(passages)
    ]


def test_classifies_tokens_by_kind():
    template = Template.read(pa.array(["If Zoë's 3.5km cost $two,", "", "A NASA"]))
    word, number, name, unit = TokenKind
    assert template.kinds.tolist() == [
        word,
        name,
        word,
        number,
        unit,
        word,
        unit,
        number,
        word,
        word,
    ]
    assert template.rows.tolist() == [0] * 8 + [2] * 2


def test_matches_only_copies_and_consistent_substitutions(spark):
    texts = wrap_in_filler_text(
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.lower().replace(" ", "\n ").replace(",", " -"),
        BENCHMARK_ITEM.upper(),
        QUESTION_TEMPLATE.format(
            "Ada", "1,200", "pounds", "Bob", "nine", "pounds", "Ada"
        ),
        QUESTION_TEMPLATE.format("Mia", 7, "g", "Tom", 7, "g", "Mia"),
        " ".join(BENCHMARK_ITEM.split()[:13]),
        " ".join(BENCHMARK_ITEM.split()[:12]),
        QUESTION_TEMPLATE.format("Ada", 3, "lb", "Bob", 2, "lb", "Eve"),
        QUESTION_TEMPLATE.format("Ada", 3, "lb", "Ada", 2, "lb", "Ada"),
        QUESTION_TEMPLATE.format("Ada", 3, "lb", "Bob", 2, "miles", "Ada"),
        " ".join(reversed(BENCHMARK_ITEM.split())),
    )
    leaks = find_leaks(
        make_docs_df(spark, texts), make_benchmark_df(spark, (1, BENCHMARK_ITEM))
    )
    expected = [
        (0, 24, False),
        (1, 24, False),
        (2, 24, False),
        (3, 24, True),
        (4, 24, True),
        (5, 13, False),
    ]
    assert_rows(leaks, expected, "key.doc_id", "matched_tokens", "reworded")


def test_short_items_require_full_match_and_numeric_items_exact_match(spark):
    items = make_benchmark_df(
        spark, (1, SHORT_ITEM), (2, NUMERIC_ITEM), (3, "yes or no"), (4, None), (5, "")
    )
    texts = wrap_in_filler_text(
        SHORT_ITEM,
        SHORT_ITEM[:-5],
        NUMERIC_ITEM,
        NUMERIC_ITEM.replace("1", "3"),
        "yes or no",
        f"{NUMERIC_ITEM} {SHORT_ITEM} {SHORT_ITEM}",
    )
    assert_rows(
        find_leaks(make_docs_df(spark, texts), items),
        [(0, 1), (2, 2), (5, 1), (5, 2)],
        "key.doc_id",
        "item_id",
    )


def test_matches_do_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    docs = make_docs_df(
        spark, [" ".join(words[:12]), " ".join(words[12:])], partitions=1
    )
    assert find_leaks(docs, make_benchmark_df(spark, (1, BENCHMARK_ITEM))).isEmpty()


def test_handles_edge_case_documents_and_benchmark_items(spark):
    tail = " ".join(generate_text(30_000, 10).split()[-20:])
    items = make_benchmark_df(
        spark,
        (1, generate_text(20, 5)),
        (1, generate_text(20, 5)),
        (None, generate_text(20, 7)),
        (9, tail),
        (8, tail),
    )
    docs = make_edge_case_df(spark)
    flagged = flag_contamination(docs, items)
    assert flagged.count() == len(make_edge_case_rows())
    expected = [(5, 1, 1), (5, 1, 1), (6, 1, None), (-(2**63), 2, 8)]
    assert_rows(
        flagged.filter("contaminated"), expected, "doc_id", "n_items", "item_id"
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.dtypes == docs.dtypes
    assert_rows(decontaminated, [1, 2, 3, 4, 6, None, None, 7], "doc_id")


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_tables(spark, texts, items):
    assert_rows(
        drop_contaminated(make_docs_df(spark, texts), make_benchmark_df(spark, *items)),
        texts,
        "text",
    )


def test_query_matches_brute_force_search(spark, sample_archive):
    items = [text.split() for (text,) in read_rows(sample_archive, "benchmark", "text")]
    ngrams = {
        " ".join(words[start : start + 13])
        for words in items
        for start in range(len(words) - 12)
    }
    rows = read_rows(sample_archive, "documents", "doc_id", "text")
    texts = [(doc_id, " ".join(text.split())) for doc_id, text in rows]
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams)) for doc_id, text in texts
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert sorted(
        collect_tuples(
            queries.benchmark_leaks(spark, sample_archive), "doc_id", "contaminated"
        )
    ) == sorted(expected)
