"""Anchors for matching identical text windows (minimizers: Roberts et al., 2004).

A window's anchor is the minimum hash of its byte n-grams. It depends only on the window's content, so identical
windows have identical anchors. Adjacent windows usually share an anchor, so one row can represent a run of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    expand_counts,
    flatten_text_bytes,
    reduce_windows,
    run_starts,
    window_hashes,
)

# Runs are split after this many windows. Only text that repeats with a short period produces long runs.
MAX_RUN_LENGTH = 2048


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor.

    `rows` holds each run's text index. A run covers the window start offsets from `starts` (inclusive) to `stops`
    (exclusive), and can contain duplicate windows only if `periodic` is true.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, window_size: int, ngram_size: int) -> "AnchorRuns":
        """Compute the runs that cover every window of every text."""
        data, offsets = flatten_text_bytes(texts)
        hashes = window_hashes(data, ngram_size)
        minimizers = reduce_windows(hashes, window_size - ngram_size + 1, np.minimum)

        is_run_start = run_starts(minimizers)
        is_run_start[offsets[offsets < len(minimizers)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts, len(minimizers))[1:], offsets[rows + 1] - window_size + 1
        )
        # If a run continues after its anchor slides out of the window, the anchor occurs in it more than once.
        anchor_exits = np.flatnonzero(hashes[: len(minimizers)] == minimizers)
        periodic = np.searchsorted(anchor_exits, stops - 1) > np.searchsorted(
            anchor_exits, starts
        )

        run_idx, chunk_idx = expand_counts(
            -(-np.maximum(stops - starts, 0) // MAX_RUN_LENGTH)
        )
        text_offsets = offsets[rows[run_idx]]
        starts = starts[run_idx] + chunk_idx * MAX_RUN_LENGTH
        stops = np.minimum(stops[run_idx], starts + MAX_RUN_LENGTH)
        return cls(
            rows[run_idx],
            starts - text_offsets,
            stops - text_offsets,
            minimizers[starts],
            periodic[run_idx],
        )
