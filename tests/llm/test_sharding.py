import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, octet_length

from tests.helpers import assert_rows, settings, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.sharding import (
    assign_shards,
    pack_bins,
    shard_documents,
    write_shards,
)


def compute_shard_skew(assignments, metric):
    totals = assignments.groupby("shard")[metric].agg(
        "count" if metric == "slot" else "sum"
    )
    return (totals.max() - totals.min()) / totals.mean()


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def test_pack_bins_picks_feasible_bin_with_highest_dot_product():
    capacities = np.array([[4, 9, 1], [4, 1, 9], [1, 20, 20]])
    assert pack_bins(
        np.array([[2, 0, 3], [2, 3, 0], [1, 1, 1], [3, 0, 0]]), capacities
    ).tolist() == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_row_counts(spark):
    rng = random.Random(0)
    texts = [
        f"{doc_id} " + rng.choice(["a ", "x" * 30]) * rng.randrange(1, 200)
        for doc_id in range(3000)
    ]
    assignments = assign_shards(make_docs_df(spark, texts), shards=5).toPandas()
    assert compute_shard_skew(assignments, "size") < 0.005
    assert (
        compute_shard_skew(assignments, "tokens") < 0.05
        and compute_shard_skew(assignments, "slot") < 0.05
    )


def test_splits_only_oversized_groups_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(20, doc_id % 500 if doc_id % 3 else -1000))
        for doc_id in range(3000)
    ]
    sharded_df = shard_documents(make_docs_df(spark, rows), shards=8)
    assignments = sharded_df.withColumn("size", octet_length("text")).toPandas()
    assert_contiguous_slots(assignments)
    assert compute_shard_skew(assignments, "size") < 0.05
    assert [
        text
        for text, shards in assignments.groupby("text")["shard"]
        if shards.nunique() > 1
    ] == [generate_text(20, -1000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            shard_documents(make_docs_df(spark, rows[::-1], partitions=7), shards=8),
            collect_tuples(sharded_df),
        )


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    docs_df = make_edge_case_df(spark).withColumn("shard", lit("old"))
    write_shards(
        shard_documents(docs_df, shards=3, tokens=col("doc_id")),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted([*docs_df.columns, "slot"])
    assert_rows(written_df, make_edge_case_rows(), "doc_id", "text", "source")
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_docs_df(spark, []), shards=0)


def test_sharding_query_returns_sixteen_size_balanced_shards(
    spark, sample_archive, tmp_path
):
    rows = [
        *read_rows(sample_archive, "documents", "doc_id", "text"),
        (-1, None),
        (-2, ""),
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.shard_places(spark, str(tmp_path))
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert_rows(
        result_df, expected, "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assignments = result_df.toPandas()
    assert_contiguous_slots(assignments)
    assert (
        set(assignments["shard"]) == set(range(16))
        and compute_shard_skew(assignments, "size") < 0.01
    )
    assert (
        compute_shard_skew(assignments, "tokens") < 0.1
        and compute_shard_skew(assignments, "slot") < 0.2
    )
    assert (
        assignments.groupby(assignments["doc_id"].map(dict(rows)))["shard"]
        .nunique()
        .max()
        == 1
    )
