"""Duplicate window detection using suffix arrays. Runs within a single task on a bounded amount of text."""

import numpy as np

from tillstream.llm.arrays import expand_counts, run_starts, slice_bounds

# Small enough for a shard's arrays to stay in the CPU cache during sorting.
SHARD_BYTES = 1 << 17

_LANE_LENGTH = 16


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are initially sorted by their first seven bytes. Each later pass sorts only the groups that are still tied,
    by the rank of the suffix that follows the compared prefix, which doubles the prefix length.
    """
    size = len(data)
    pending, prefix_length = np.arange(size), 7
    keys = _read_64bit_words(data, ">u8") >> 8 << 8 | np.minimum(
        size - pending, prefix_length
    ).astype(np.uint64)
    suffix_array = np.argsort(keys)
    rank = np.full(size + 1, -1)
    keys = keys[suffix_array]
    while len(pending):
        is_group_start = run_starts(keys)
        rank[suffix_array[pending]] = np.maximum.accumulate(
            np.where(is_group_start, pending, 0)
        )
        pending = pending[~_is_singleton(is_group_start)]

        tied = suffix_array[pending]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + prefix_length, size)]
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[pending], keys, prefix_length = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array, rank[:size]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, up to `max_length` bytes.

    In text order, the LCP drops by at most one from one suffix to the next, so matched bytes need not be compared again
    (Kasai et al., 2001). The text is split into short lanes that are processed in lockstep to vectorize the scan.
    """
    size = len(data)
    words = _read_64bit_words(data, "<u8")
    lcp = np.zeros(size, np.int64)
    match_lengths = np.zeros(size, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        positions = np.arange(step, size, _LANE_LENGTH)
        predecessors = suffix_array[rank[positions] - 1]
        limit = np.where(
            rank[positions] > 0,
            np.minimum(max_length, size - np.maximum(positions, predecessors)),
            0,
        )
        match_lengths = np.clip(match_lengths[: len(positions)] - 1, 0, limit)
        pending = np.flatnonzero(match_lengths < limit)
        while len(pending):
            offsets = match_lengths[pending]
            diff_bits = (
                words[positions[pending] + offsets]
                ^ words[predecessors[pending] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            match_lengths[pending] = np.minimum(offsets + equal_bytes, limit[pending])
            pending = pending[(equal_bytes == 8) & (offsets + 8 < limit[pending])]
        lcp[rank[positions]] = match_lengths
    return lcp


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Return a mask of positions that start a repeated window of `window_size` bytes. Windows never cross `offsets`.

    Within a shard of whole texts, identical windows are adjacent in the suffix array. Each shard's distinct windows
    are already sorted and are merged into those from earlier shards.
    """
    is_window_start = np.zeros(len(data), bool)
    text_idx, positions = expand_counts(
        np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    is_window_start[offsets[text_idx] + positions] = True

    is_repeated = np.zeros(len(data), bool)
    merged_starts = np.zeros(0, np.int64)
    for first, last in slice_bounds(np.diff(offsets), shard_bytes):
        begin, end = offsets[first], offsets[last]
        suffix_array, rank = build_suffix_array(data[begin:end])
        group_ids = np.cumsum(
            build_lcp_array(data[begin:end], suffix_array, rank, window_size)
            < window_size
        )
        is_valid = is_window_start[begin:end][suffix_array]
        starts = suffix_array[is_valid] + begin
        is_group_start = run_starts(group_ids[is_valid])
        is_repeated[starts[~_is_singleton(is_group_start)]] = True

        distinct_starts = starts[is_group_start]
        insertion_points, found = _binary_search_windows(
            data, window_size, merged_starts, distinct_starts
        )
        is_repeated[distinct_starts[found]] = is_repeated[
            merged_starts[insertion_points[found]]
        ] = True
        merged_starts = np.insert(
            merged_starts, insertion_points[~found], distinct_starts[~found]
        )
    return is_repeated


def _binary_search_windows(
    data: np.ndarray,
    window_size: int,
    sorted_starts: np.ndarray,
    query_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted, distinct windows for each query window. Return insertion points and a match mask."""
    found = np.zeros(len(query_starts), bool)
    if not len(sorted_starts):
        return np.zeros(len(query_starts), np.int64), found
    # A short prefix resolves most searches and is much cheaper to fetch than a whole window.
    prefixes = _byte_window_view(data, min(window_size, 16))
    windows = _byte_window_view(data, window_size)
    sorted_prefixes = prefixes[sorted_starts]
    query_prefixes = prefixes[query_starts]
    low, high = (
        np.searchsorted(sorted_prefixes, query_prefixes, side)
        for side in ("left", "right")
    )
    pending = np.flatnonzero(low < high)
    while len(pending):
        middle = (low[pending] + high[pending]) // 2
        middle_windows = windows[sorted_starts[middle]]
        query_windows = windows[query_starts[pending]]
        is_less = middle_windows < query_windows
        is_equal = middle_windows == query_windows
        low[pending] = np.where(
            is_less, middle + 1, np.where(is_equal, middle, low[pending])
        )
        high[pending] = np.where(is_less, high[pending], middle)
        found[pending] = is_equal
        pending = pending[low[pending] < high[pending]]
    return low, found


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of elements in single-element groups, given a mask of group starts."""
    return is_group_start & np.roll(is_group_start, -1)


def _read_64bit_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes at each position as a 64-bit integer, zero-padded past the end."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    ).astype(np.uint64)


def _byte_window_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding window view with `length` bytes per window."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
