"""Tests for table aggregation and comparison operators, checked against plain Python reference results."""

import math
import random
from collections import Counter
from datetime import date
from statistics import fmean

import pytest

from tests.helpers import assert_rows, settings, collect_tuples
from tillstream.operators.bags import bag_difference, count_differences
from tillstream.operators.components import connected_components
from tillstream.operators.keyed import get_latest_per_key
from tillstream.operators.profile import count_non_nulls, profile_text
from tillstream.operators.quantiles import exact_percentiles
from tillstream.operators.series import date_range_subquery, fill_missing_dates
from tillstream.operators.sketches import find_heavy_hitters
from tillstream.session import create_small_df


def test_latest_per_key_uses_binary_ordering_with_nulls_lowest(spark):
    df = create_small_df(
        spark,
        [(1, None), (1, ""), (2, "￮"), (2, "😀"), (None, None)],
        "key int, text string",
    )
    assert_rows(
        get_latest_per_key(df, ["key"], ["text"]), [(1, ""), (2, "😀"), (None, None)]
    )


def test_bag_difference_respects_duplicate_counts(spark):
    before_df = create_small_df(spark, [(None,), (None,), (1,), (2,)], "value int")
    after_df = create_small_df(spark, [(None,), (1,), *[(3,)] * 20_001], "value int")
    assert_rows(
        bag_difference(before_df, after_df),
        [("removed", None), ("removed", 2), *[("added", 3)] * 20_001],
    )
    assert_rows(count_differences(before_df, after_df), [(4, 20_001, 2)])


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(1)
    values_by_group = {
        None: [rng.gauss(0, 50) for _ in range(700)],
        "crowded": [rng.choice([0.0, 3.0, 3 + rng.random() / 1e6]) for _ in range(300)],
        "single": [4.0],
    }
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in (*values, None)
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    result_df = exact_percentiles(
        create_small_df(spark, rows, "group string, value double"),
        ["group"],
        "value",
        percentiles,
    )
    assert {row[0]: row[1:] for row in collect_tuples(result_df)} == {
        group: (
            len(values),
            pytest.approx(fmean(values)),
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for group, values in values_by_group.items()
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS value"
    df = spark.range(200_000, numPartitions=5).selectExpr(value_expr)
    exact_counts = Counter(value for (value,) in collect_tuples(df))
    heavy_hitters = collect_tuples(find_heavy_hitters(df, [], "value", share=0.01))
    assert {value for value, _, _ in heavy_hitters} == {-1, -3}
    assert all(
        abs(estimate - exact_counts[value]) <= 0.002 * total == 400
        for value, estimate, total in heavy_hitters
    )


def test_fills_missing_dates_with_zeros_per_group(spark):
    first = date(2026, 2, 28)
    middle = date(2026, 3, 1)
    last = date(2026, 3, 2)
    sales_df = create_small_df(
        spark, [(first, None, 4), (last, "a", 1)], "day date, shop string, sales bigint"
    )
    expected = [
        (first, None, 4),
        (middle, None, 0),
        (last, None, 0),
        (first, "a", 0),
        (middle, "a", 0),
        (last, "a", 1),
    ]
    assert_rows(
        fill_missing_dates(
            sales_df, ["shop"], "day", date_range_subquery(sales_df, "day")
        ),
        expected,
    )


def test_profiles_count_nulls_empty_strings_and_code_points(spark):
    df = create_small_df(
        spark,
        [("b", None), ("😀😀", None), ("", None), (None, None)],
        "text string, void string",
    )
    assert_rows(
        profile_text(df, df.columns),
        [("text", 4, 1, 1, 3, 2, "", 1), ("void", 4, 4, 0, 0, None, None, 0)],
    )
    assert_rows(
        profile_text(df.limit(0), ["text"]), [("text", 0, 0, 0, 0, None, None, 0)]
    )
    assert_rows(
        count_non_nulls(df.toDF("a.b", "`")),
        [("a.b", "string", 4, 3), ("`", "string", 4, 0)],
    )


@pytest.mark.parametrize("partitions", ["1", "12"])
def test_connected_components_of_chain_star_and_isolated_pairs(spark, partitions):
    nodes = random.Random(2).sample(range(-(2**40), 2**40), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pair_nodes = nodes[600:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]

    nodes_by_component = {}
    edges_df = create_small_df(spark, edges, "a bigint, b bigint")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        components_df = connected_components(edges_df)
    for node, component in collect_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert len(components_df.inputFiles()) == max(2, int(partitions))
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert_rows(
        connected_components(create_small_df(spark, [(1, 1)], "a bigint, b bigint")), []
    )
