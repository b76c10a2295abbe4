"""Connected components for graphs with high-degree nodes and long paths."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    lit,
)

from tillstream.session import materialize, get_shuffle_partitions

EDGES_PER_TASK = 1_000_000

_EDGES_SCHEMA = "a bigint, b bigint, a_home int, b_home int, component bigint, at_home boolean, changed boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with `component`, the ID of its component's root.

    `edges` has two non-null bigint columns, `a` and `b`. Each node's hash determines its rank and home partition.
    In each iteration, a partition receives its nodes' edges and replaces each local component with a two-level
    tree: nodes link to the component's lowest-ranked node with the same home partition, and those link to its
    lowest-ranked node overall. Once no partition changes, every tree is a complete component. This is the
    partition-aware star contraction of Park, Park, Myaeng and Kang (2016).

    A path converges in a logarithmic number of iterations, with one shuffle each. The first iteration partitions by
    edge rather than by node. After that, a parent receives only the edges emitted by its children's home partitions,
    one from each other partition, so no task ever holds all the edges of a high-degree node.
    """
    current_edges = materialize(edges.select("a", "b").filter("a <> b"))
    partitions = max(
        2,
        get_shuffle_partitions(edges.sparkSession),
        math.ceil(2 * current_edges.count() / EDGES_PER_TASK),
    )
    relink = partial(_relink_partition, partitions=partitions)
    partitioned_edges = current_edges.repartition(partitions, "a", "b").withColumns(
        {"home": lit(-1), "at_home": lit(False)}
    )
    while True:
        observation = Observation()
        current_edges = materialize(
            partitioned_edges.mapInArrow(relink, _EDGES_SCHEMA).observe(
                observation, count_if("changed").alias("changed")
            )
        )
        if not observation.get["changed"]:
            return current_edges.filter("at_home").select(
                col("a").alias("node"), "component"
            )
        home_partitions = explode(
            array_distinct(array("a_home", expr("if(at_home, b_home, a_home)")))
        ).alias("home")
        partitioned_edges = (
            current_edges.filter("a <> b")
            .select("a", "b", home_partitions, "at_home")
            .repartitionById(partitions, "home")
        )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to `num_nodes` - 1, given edges from `a` to `b`."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to unsigned integers with the bijective SplitMix64 function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _relink_partition(
    batches: Iterable[pa.RecordBatch], partitions: int
) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        yield _relink(pa.Table.from_batches(buffered_batches), partitions)


def _relink(edges: pa.Table, partitions: int) -> pa.RecordBatch:
    """Return one row per node `a` in `edges`, with its new parent `b`. A root is its own parent."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_indices, node_indices = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    home_partitions = (ranks % np.uint64(partitions)).astype(np.int32)
    a, b = np.split(node_indices, 2)

    roots = find_component_roots(len(nodes), a, b)
    _, local_roots, group_indices = np.unique(
        roots * partitions + home_partitions, return_index=True, return_inverse=True
    )
    parents = local_roots[group_indices]
    parents[local_roots] = roots[local_roots]
    # An edge has converged only after the home partitions of both endpoints have processed it.
    unchanged = (
        np.array_equal(parents[a], b)
        and np.isin(a, a[edges["at_home"].to_numpy()]).all()
    )
    return pa.record_batch(
        {
            "a": nodes,
            "b": nodes[parents],
            "a_home": home_partitions,
            "b_home": home_partitions[parents],
            "component": nodes[roots],
            "at_home": home_partitions == edges["home"][0].as_py(),
            "changed": np.full(len(nodes), not unchanged),
        }
    )
