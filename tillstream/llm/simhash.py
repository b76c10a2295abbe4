"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Texts are read once and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated up front,
so exact duplicates add no comparisons.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
)

from tillstream.llm.arrays import expand_counts, map_slices, slice_bounds
from tillstream.llm.documents import (
    ROW_KEY_TYPE,
    fetch_rows,
    row_key,
    stored,
    text_bytes,
)
from tillstream.operators.components import connected_components, find_component_roots
from tillstream.operators.skew import salted_join
from tillstream.session import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Number of blocks on which near-duplicate fingerprints are guaranteed to match. At distance 3 this gives 20 bucket
# keys of about 32 bits, so unrelated documents rarely collide until there are billions of them.
KEY_BLOCKS = 3

# Buckets with more fingerprints than this are split further before pairwise comparison.
MAX_BUCKET_SIZE = 256

_SHINGLE_BATCH_SIZE = 1 << 16
_MEMBER_BATCH_SIZE = 1 << 14


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `key` and its SimHash `fingerprint` as a bigint.

    ASCII letters are lowercased, and every shingle of `shingle_words` words, including repeats, is joined with spaces
    and hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in more than half of the hashes. Text with
    fewer words forms a single shingle. Null text or text with no words has fingerprint zero.
    """

    def fingerprint_slice(batch: pa.RecordBatch) -> dict:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return {"key": batch["key"], "fingerprint": np.frombuffer(packed, np.int64)}

    return map_slices(
        docs.select(row_key(), text_bytes()),
        fingerprint_slice,
        f"key {ROW_KEY_TYPE}, fingerprint bigint",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect two fingerprints if and only if a chain of near-duplicates links them.

    The bits are split into `max_distance` + `KEY_BLOCKS` blocks. Near-duplicates differ in at most `max_distance`
    blocks, so they share a bucket for some combination of `KEY_BLOCKS` blocks, where their Hamming distance is verified.
    Oversized buckets are split the same way on the bits that still vary, so no connection is lost and no task sees
    more than `max_bucket_size` members of one bucket. Tasks emit spanning trees rather than all pairs.
    """
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(range(64), max_distance + KEY_BLOCKS)
    ]
    masks = np.array(
        [sum(key_blocks) for key_blocks in combinations(blocks, KEY_BLOCKS)], np.uint64
    ).view(np.int64)
    # Repartition explicitly, or Spark would size partitions for the fingerprints rather than the exploded bucket keys.
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    members = _assign_buckets(distinct_fingerprints, lit(masks))
    # A bucket with more than 2 ** max_distance members has enough varying bits for every block of the next split.
    is_oversized = col("members") > max(max_bucket_size, 1 << max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )

    edges = []
    while True:
        bucket_stats = members.groupBy("mask", "block").agg(
            count("*").alias("members"), varying_bits
        )
        oversized = stored(
            bucket_stats.filter(is_oversized).select(
                "mask", "block", _refine_masks(max_distance + 1).alias("finer")
            )
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, [*edges, _find_verified_edges(members, max_distance)]
            )
        members = salted_join(members, oversized, ["mask", "block"], "left")
        edges.append(
            _find_verified_edges(members.filter("finer IS NULL"), max_distance)
        )
        members = stored(_assign_buckets(members, col("finer")).distinct())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint` with its group's `component_id` and `component_size`.

    A group is a connected component of fingerprints linked at Hamming distance up to `max_distance`. Its ID is its
    smallest `doc_id`, or null if it has none. Texts with no words form one group. Each duplicate row counts as a member.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    agg_exprs = F.min("key.doc_id").alias("component_id"), count("*").alias(
        "component_size"
    )
    labelled = salted_join(
        members, members.groupBy("component").agg(*agg_exprs), ["component"], "left"
    )
    return labelled.select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest ID, nulls last. Ties are broken by hash."""
    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias("key")
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key)
    )
    return fetch_rows(representatives.select("key"), docs).select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component`, a representative fingerprint from its group."""
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = salted_join(fingerprints, components, ["fingerprint"], "left")
    return stored(members.withColumn("component", coalesce("component", "fingerprint")))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one row per `mask`, with the masked bits in `block`."""
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _refine_masks(num_blocks: int) -> Column:
    """Split a bucket's `varying` bits into blocks round-robin. Each mask covers one block plus all non-varying bits."""
    return expr(f"""
        transform(sequence(0, {num_blocks - 1}), chosen -> aggregate(
            filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, place) -> place % {num_blocks} = chosen),
            ~varying,
            (bits, bit) -> bits | shiftleft(1L, bit)))
    """)


def _find_verified_edges(members: DataFrame, max_distance: int) -> DataFrame:
    buckets = members.groupBy("mask", "block").agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter(size("members") > 1).select("members")
    return stored(
        candidate_buckets.mapInArrow(
            partial(_link_buckets, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare members at increasing offsets, vectorized across buckets, and link each to its component's minimum."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in slice_bounds(sizes, _MEMBER_BATCH_SIZE):
            members = batch["members"][start:stop].flatten().to_numpy()
            nodes, node_ids = np.unique(members, return_inverse=True)
            bucket_idx, positions = expand_counts(sizes[start:stop])
            num_following = sizes[start:stop][bucket_idx] - positions - 1

            left, pairs = np.arange(len(members)), []
            for offset in range(1, num_following.max() + 1):
                left = left[num_following[left] >= offset]
                matches = left[
                    np.bitwise_count(
                        (members[left] ^ members[left + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                pairs.append(node_ids[np.stack([matches, matches + offset])])
            roots = find_component_roots(len(nodes), *np.concatenate(pairs, axis=1))
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}
            )
