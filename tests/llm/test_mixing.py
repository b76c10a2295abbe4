import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import helpers
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tillstream.llm import mixing, queries
from tillstream.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_sources,
    find_nearest_subset_sum,
    cycle_weights,
)
from tillstream.llm.splitting_tree import shard_blocks, shard_quotas


def reference_capped_targets(rows):
    """Return per-source word counts and targets, redistributing the excess until no source exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in weights if targets[name] > 2 * sizes[name]]
        ):
            return sizes, targets | capped
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]


def assert_matches_training_mix(mix_report, rows, words_off=None):
    sizes, targets = reference_capped_targets(rows)
    by_source = defaultdict(list)
    for _, size, source_size, target, n_sampled, source, _ in collect_tuples(
        mix_report
    ):
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert n_sampled in (0, size, 2 * size)
        by_source[source].append((size, n_sampled))
    assert sum(map(len, by_source.values())) == len(rows)
    for source, docs in by_source.items():
        assert (
            abs(sum(n_sampled for _, n_sampled in docs) - targets[source])
            <= (words_off or max(docs)[0] / 2) + 1e-6
        )
        assert not {0, 2} <= {n_sampled // size for size, n_sampled in docs if size}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 70), min_size=1, max_size=5),
    st.integers(1, 9),
    st.integers(0, 5),
)
def test_splitting_tree_assigns_each_block_once_and_balances_shards(
    quotas, num_shards, seed
):
    assignments = [
        list(zip(*shard_blocks(np.array(quotas), shard, num_shards, seed)))
        for shard in range(num_shards)
    ]
    assert sorted(sum(assignments, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, assignments)) - min(map(len, assignments)) <= 1


def test_shard_counts_match_full_shuffle_mean_and_variance():
    counts = [
        shard_quotas(np.array([300, 700]), 3, 5, seed)[1][0] for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_excess_over_cap_is_redistributed_by_weight():
    assert allocate_capped_targets([5, 2, 1, 0], [10, 50, 900, 900], Fraction(100)) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_targets([1, 1], [10, 20], Fraction(100)) == [10, 20]
    with pytest.raises(ValueError):
        allocate_capped_targets([-1], [1], Fraction(1))


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=8), st.floats(0, 300))
def test_nearest_subset_sum_matches_brute_force(sizes, target):
    sums = {int(np.dot(sizes, mask)) for mask in product((0, 1), repeat=len(sizes))}
    nearest = min(sums, key=lambda total: (abs(total - target), total))
    assert np.dot(sizes, find_nearest_subset_sum(np.array(sizes), target)) == nearest


def test_long_document_crossing_target_is_replaced_by_shorter_ones(spark):
    lengths = [2**power for power in range(12)]
    rows = [
        (i, "word " * size, source)
        for i, (source, size) in enumerate(product("abcdefg", lengths))
    ]
    assert_matches_training_mix(
        mix_sources(make_docs_df(spark, rows), queries.TRAINING_MIX).accounts(),
        rows,
        0.5,
    )


def test_edge_case_rows_match_mix_targets_and_are_unchanged(spark):
    docs = make_edge_case_df(spark)
    assert_matches_training_mix(
        mix_sources(docs, queries.TRAINING_MIX).accounts(), make_edge_case_rows()
    )
    upsampled = mix_sources(
        docs, MixConfig(cycle_weights(1), scale=2, most_epochs=2)
    ).documents()
    assert upsampled.dtypes == docs.dtypes
    assert_rows(
        upsampled,
        [row for row in make_edge_case_rows() if (row[1] or "").strip()] * 2,
        "doc_id",
        "text",
        "source",
    )


def test_written_shards_are_balanced_interleaved_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [(i, generate_text(10, i), rng.choice("aaaabbc")) for i in range(2100)]
    config = MixConfig(
        {"a": 1, "b": 1}, scale=0.8, most_epochs=3, shards=4, block_words=20
    )
    mix_sources(make_docs_df(spark, rows), config).write(str(tmp_path / "mix"))
    shards = [
        pq.read_table(tmp_path / "mix" / f"shard={shard}").to_pydict()
        for shard in range(4)
    ]
    assert Counter(source for shard in shards for source in shard["source"]) == {
        "a": 840,
        "b": 840,
    }
    for shard in shards:
        assert (
            abs(len(shard["source"]) - 420) <= 4
            and abs(shard["source"].count("a") - 210) < 50
        )
        assert shard["position"] == sorted(shard["position"]) and set(
            shard["source"][:30]
        ) == {"a", "b"}

    with helpers.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = mix_sources(
            make_docs_df(spark, rows[::-1], partitions=5), config
        ).picks
        expected = [
            (doc_id, shard_id)
            for shard_id, shard in enumerate(shards)
            for doc_id in shard["doc_id"]
        ]
        assert_rows(actual, expected, "key.doc_id", "shard")


def test_large_shard_preserves_order_when_sampled_and_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    docs = make_docs_df(
        spark, [(i, generate_text(10, i), "ab"[i % 2]) for i in range(800)]
    )
    config = MixConfig({"a": 1, "b": 1}, shards=1, block_words=10)
    expected = sorted(
        collect_tuples(mix_sources(docs, config).picks, "position", "key.doc_id")
    )

    monkeypatch.setattr(mixing, "_BLOCKS_AT_ONCE", 70)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix_sources(docs, config).write(str(tmp_path / "mix"))
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in sorted(tmp_path.glob("mix/shard=0/*.parquet"))
    ]
    assert [
        row for file in files for row in zip(file["position"], file["doc_id"])
    ] == expected
    assert len(expected) == 800 and max(len(file["doc_id"]) for file in files) < 200


def test_empty_table(spark):
    mix = mix_sources(make_docs_df(spark, []), queries.TRAINING_MIX)
    assert mix.accounts().isEmpty() and mix.documents().isEmpty()


def test_query_matches_training_mix(spark, sample_archive):
    rows = read_rows(sample_archive, "documents", "doc_id", "text", "source")
    assert_matches_training_mix(
        queries.source_mix(spark, sample_archive), rows, words_off=5
    )
