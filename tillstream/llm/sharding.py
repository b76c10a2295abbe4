"""Sharding by vector bin packing, balancing byte, token and row counts simultaneously.

Rows with identical text form a group. Each group goes to the shard whose remaining capacity has the highest dot product
with its load (Panigrahy, Talwar, Uyeda and Wieder, 2011). The few heavy groups are packed first. The rest are
hash-partitioned into lanes that are packed in parallel, each filling its own share of the remaining capacity.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillstream.llm.documents import (
    fetch_rows,
    row_key,
    stored,
    text_bytes,
    unpack_rows,
    with_shuffled_offset,
    word_count,
)
from tillstream.operators.skew import salted_join

NUM_SHARDS = 16

# Target number of groups per shard in each lane.
LANE_DEPTH = 128

# A group is heavy if it exceeds both half of a shard's per-lane capacity and this fraction of a shard.
_HEAVY_GROUP_THRESHOLD = 1 / 1024
_MIN_LANES = 4
# Groups that exceed a shard's capacity are split into subgroups of about this fraction of a shard.
_SPLIT_SHARD_FRACTION = 1 / 8
_NUM_PACKING_PASSES = 6

_LOAD_COLUMNS = ["size", "tokens", "rows"]


def assign_shards(
    docs: DataFrame,
    shards: int = NUM_SHARDS,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `key`, `size`, `tokens`, `text_crc32`, `shard` and `slot` without shuffling the text.

    `size` is the UTF-8 byte length plus one, so null or empty text has size 1 and checksum 0. Pass `tokens` to use
    precomputed token counts (null counts as zero); the default is the word count. Bytes are the binding constraint,
    so shard sizes are nearly equal, and token and row counts are balanced as far as that allows.

    Rows with identical text share a shard unless they exceed its capacity in any dimension, in which case they are
    split by their other columns. Slots are contiguous from 0 in each shard, in a random order set by `seed`. Duplicate
    rows each get a slot. Ties are broken by hash, so the result is independent of input order and partitioning.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    row_stats = stored(
        docs.select(
            row_key(),
            xxhash64("text").alias("group"),
            (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
            greatest(
                (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
            ).alias("tokens"),
            lit(1).alias("rows"),
            crc32(text_bytes()).alias("text_crc32"),
        )
    )
    totals = row_stats.agg(
        *(greatest(F.sum(column), lit(1)).alias(column) for column in _LOAD_COLUMNS)
    ).first()
    load_exprs = [
        (F.sum(column) * shards / totals[column]).alias(column)
        for column in _LOAD_COLUMNS
    ]

    row_stats = _split_oversized(row_stats, load_exprs)
    groups = stored(row_stats.groupBy("group").agg(*load_exprs))
    assignments = stored(
        salted_join(row_stats, _pack_groups(groups, shards), ["group"], "left")
    )
    with_offsets = with_shuffled_offset(assignments, "shard", lit(1), seed)
    return with_offsets.select(
        "key", "size", "tokens", "text_crc32", "shard", col("offset").alias("slot")
    )


def shard_documents(
    docs: DataFrame,
    shards: int = NUM_SHARDS,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot` from `assign_shards` to every row of `docs`, replacing any columns with those names."""
    assignments = assign_shards(docs, shards, tokens, seed).select(
        "key", "shard", "slot"
    )
    return unpack_rows(fetch_rows(assignments, docs), "shard", "slot")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write each shard in parallel to a new Parquet partition `shard=<number>`, with files ordered by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def pack_bins(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row of `loads` to a bin, given each bin's `capacity` in the same dimensions.

    Among the bins it fits in the first dimension, an item goes to the one with the highest dot product of load and
    remaining capacity. If none fits, it goes to the bin with the least overflow. Ties go to the first bin.
    """
    capacity = capacity.astype(float)
    bins = np.zeros(len(loads), np.int32)
    for item, load in enumerate(loads):
        fits = capacity[:, 0] >= load[0]
        bins[item] = np.argmax(
            np.where(fits, capacity @ load, -np.inf) if fits.any() else capacity[:, 0]
        )
        capacity[bins[item]] -= load
    return bins


def _split_oversized(row_stats: DataFrame, load_exprs: list[Column]) -> DataFrame:
    """Split groups that exceed a shard's capacity. Each dimension has fewer such groups than there are shards."""
    max_load = greatest(*_LOAD_COLUMNS)
    oversized = (
        row_stats.groupBy("group")
        .agg(*load_exprs)
        .where(max_load > 1)
        .select("group", ceil(max_load / _SPLIT_SHARD_FRACTION).alias("pieces"))
    )
    salted_group = xxhash64("group", pmod(xxhash64("key"), "pieces"))
    joined = row_stats.join(broadcast(stored(oversized)), "group", "left")
    return joined.withColumn(
        "group", when(col("pieces").isNull(), col("group")).otherwise(salted_group)
    ).drop("pieces")


def _pack_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Assign each `group` to a `shard`. Loads are fractions of a shard, so at most 3,072 groups per shard are heavy."""
    num_lanes = max(_MIN_LANES, math.ceil(groups.count() / (LANE_DEPTH * shards)))
    is_heavy = greatest(*_LOAD_COLUMNS) > max(0.5 / num_lanes, _HEAVY_GROUP_THRESHOLD)
    capacity = np.ones((shards, len(_LOAD_COLUMNS)))

    heavy_groups = stored(_pack_lanes(groups.where(is_heavy), 1, capacity))
    for shard, *used_capacity in (
        heavy_groups.groupBy("shard").sum(*_LOAD_COLUMNS).collect()
    ):
        capacity[shard] -= np.round(used_capacity, 9)
    light_groups = _pack_lanes(
        groups.where(~is_heavy), num_lanes, np.maximum(capacity, 1e-9), fill=True
    )
    return heavy_groups.union(light_groups).select("group", "shard")


def _pack_lanes(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, fill: bool = False
) -> DataFrame:
    groups_by_lane = groups.withColumn(
        "lane", pmod(xxhash64("group"), lit(num_lanes))
    ).groupBy("lane")
    schema = "group bigint, size double, tokens double, rows double, shard int"
    return groups_by_lane.applyInPandas(
        lambda lane: _pack_lane(lane, capacity, fill), schema
    )


def _pack_lane(lane: pd.DataFrame, capacity: np.ndarray, fill: bool) -> pd.DataFrame:
    """Pack one lane's groups into shards. If `fill` is set, scale `capacity` down to the lane's total load."""
    lane = lane.sort_values("group")
    loads = lane[_LOAD_COLUMNS].to_numpy()
    if fill:
        capacity = capacity / capacity.sum(axis=0) * loads.sum(axis=0)
    order = _packing_order(loads, capacity[:, 0].mean())
    # Rotate the shard order per lane so that tie-breaking skew does not accumulate in one shard.
    shard_ids = np.roll(np.arange(len(capacity), dtype=np.int32), lane["lane"].iloc[0])
    return (
        lane.iloc[order]
        .drop(columns="lane")
        .assign(shard=shard_ids[pack_bins(loads[order], capacity[shard_ids])])
    )


def _packing_order(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Spread items evenly over several largest-first passes, with all large items in the first pass.

    A single pass would leave only short texts at the end, so a bin with too many rows could not fill its byte capacity.
    """
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    is_large = loads[order].max(axis=1) > capacity / _NUM_PACKING_PASSES / 2
    return order[
        np.argsort(
            np.where(is_large, 0, np.arange(len(order)) % _NUM_PACKING_PASSES),
            kind="stable",
        )
    ]
