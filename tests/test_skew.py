import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, xxhash64

from tests.helpers import assert_rows, get_executed_plan, settings, collect_tuples
from tillstream.operators.skew import Salting, salted_join


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(3000, numPartitions=6).select(
        key.alias("key"), (col("id") % 2).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, facts, how):
    right_df = spark.range(-5, 400).selectExpr(
        "nullif(greatest(id, 0), 7) AS key", "id AS detail"
    )
    salted_df = salted_join(facts, right_df, ["key"], how)
    assert "_left_salt" in get_executed_plan(salted_df)
    assert_rows(salted_df, collect_tuples(facts.join(right_df, "key", how)))


def test_inner_join_salts_both_sides(spark, as_if_large, facts):
    right_df = spark.range(1000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS detail"
    )
    salted_df = salted_join(facts, right_df, ["key"])
    assert "_right_salt" in get_executed_plan(salted_df)
    actual_df, expected_df = (
        df.groupBy(salted_df.columns).count()
        for df in (salted_df, facts.join(right_df, "key"))
    )
    assert_rows(actual_df, collect_tuples(expected_df))


def test_salting_distributes_duplicates_null_keys_and_rows_with_map_columns(facts):
    salted_df = Salting.measure(facts, ["key"]).spread(
        facts.withColumn("tags", expr("map('a', 1)")), "salt"
    )
    assert (
        salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
        < 3000 / 8
    )


def test_salting_sorts_by_key_and_is_independent_of_input_order(spark):
    df = spark.range(600, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS key", "id AS detail"
    )
    salting = Salting(["key"], {df.select(xxhash64("key")).first()[0]: 4})
    asc_result = collect_tuples(salting.spread(df, "salt"))
    desc_result = collect_tuples(
        salting.spread(df.sortWithinPartitions(desc("detail")), "salt")
    )
    keys = [key for key, _, _ in asc_result]
    assert keys == sorted(keys) and asc_result == desc_result
    assert {salt for key, _, salt in asc_result if key == 0} == {0, 1, 2, 3}


def test_broadcast_join_distributes_hot_key_from_single_file_across_tasks(
    spark, tmp_path
):
    spark.range(20_000, numPartitions=1).selectExpr("7L AS key").write.parquet(
        str(tmp_path / "events")
    )
    joined_df = salted_join(
        spark.read.parquet(str(tmp_path / "events")),
        spark.range(50).selectExpr("7L AS key"),
        ["key"],
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "SortMergeJoin" not in get_executed_plan(joined_df)
    rows_per_partition = [
        count
        for _, count in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 1_000_000 and max(rows_per_partition) < 350_000


def test_all_hot_keys_are_salted_regardless_of_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        salting = Salting.measure(
            spark.range(3_000_000).selectExpr("id % 300 AS key"), ["key"]
        )
    assert len(salting.salts) == 300


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert "salt" not in get_executed_plan(
        salted_join(spark.range(9000), spark.range(5), ["id"])
    )


def test_salted_join_rejects_mismatched_key_types_and_full_outer_join(spark, facts):
    with pytest.raises(TypeError):
        salted_join(facts, facts.selectExpr("int(key) AS key"), ["key"])
    with pytest.raises(ValueError):
        salted_join(facts, facts, ["key"], "full")
