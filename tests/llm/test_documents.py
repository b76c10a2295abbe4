from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.helpers import assert_rows, get_executed_plan, settings, collect_tuples
from tests.llm.corpora import make_docs_df, make_edge_case_df, make_edge_case_rows
from tillstream.llm.documents import fetch_rows, row_key, stored, with_shuffled_offset


def test_only_identical_rows_share_a_key(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", None),
        (1, "a", "null"),
        (1, None, "x"),
        (1, "", "x"),
        (None, "", "x"),
    ]
    assert make_docs_df(spark, rows * 2).select(row_key()).distinct().count() == len(
        rows
    )


def test_fetch_rows_returns_one_row_per_request_and_shuffles_text_once(
    spark, as_if_large
):
    docs = stored(make_edge_case_df(spark))
    fetched = fetch_rows(stored(docs.select(row_key())), docs)
    assert get_executed_plan(fetched).count("Exchange") == 2
    assert_rows(fetched, make_edge_case_rows(), "row.doc_id", "row.text", "row.source")


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_offsets_are_running_totals_in_hash_order(spark, partitions):
    df = spark.range(600).selectExpr(
        "id AS key", "least(id % 4, 1) AS part", "id % 5 AS amount"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        with_offsets = with_shuffled_offset(df, "part", col("amount"), seed=3)
        actual = sorted(
            collect_tuples(
                with_offsets.select("part", xxhash64(lit(3), "key"), "amount", "offset")
            )
        )
    for part in (0, 1):
        amounts, offsets = zip(*(row[2:] for row in actual if row[0] == part))
        assert list(offsets) == [0, *accumulate(amounts[:-1])]
