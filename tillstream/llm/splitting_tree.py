"""Random allocation of exact block quotas across shards, computed independently by each shard."""

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.operators.components import splitmix64

# NumPy's hypergeometric sampler requires fewer than a billion items.
MAX_BLOCKS = 900_000_000

_FEISTEL_ROUNDS = 4


def shard_quotas(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all shards before `shard`, and to `shard` itself.

    Each node of a binary tree over the shards splits its quotas between its children with one multivariate
    hypergeometric draw, seeded by the node. This matches the distribution of a global shuffle, but a shard needs only
    the draws on its own path. Each source's counts sum to its quota, and shard sizes differ by at most one block.
    """
    total = int(quotas.sum())
    source_offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            source_offsets = source_offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return source_offsets, quotas


def shard_blocks(
    quotas: np.ndarray,
    shard: int,
    num_shards: int,
    seed: int,
    part: int = 0,
    num_parts: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and block indices of a shard's shuffled blocks at positions `part`, `part` + `num_parts`, etc.

    Shards take consecutive ranges from one permutation of each source's blocks, so no block is sampled twice. The
    shuffle within a shard is also a keyed permutation, so each part can be computed independently.
    """
    source_offsets, counts = shard_quotas(quotas, shard, num_shards, seed)
    starts = lengths_to_offsets(counts)
    key = np.random.default_rng([seed, shard]).integers(2**64, dtype=np.uint64)
    positions = permute_indices(
        *np.broadcast_arrays(np.arange(part, starts[-1], num_parts), starts[-1], key)
    )
    sources = np.searchsorted(starts, positions, "right") - 1
    block_indices = source_offsets[sources] + positions - starts[sources]
    return sources, permute_indices(
        block_indices, quotas[sources], splitmix64(sources) + np.uint64(seed)
    )


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of [0, count) selected by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is below the count.
    """
    half_bits = ((np.frexp(counts - 1)[1] + 1) // 2).astype(np.uint64)
    indices, pending = indices.astype(np.uint64), np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(
                    splitmix64(keys[pending] + np.uint64(round_idx << 32)) ^ right
                )
                & mask
            )
        indices[pending] = left << bits | right
        pending = pending[indices[pending].astype(np.int64) >= counts[pending]]
    return indices.astype(np.int64)
