"""Process a partition's texts as flat NumPy arrays, in slices of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.operators.components import splitmix64

SLICE_BYTES = 4 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices with about `slice_bytes` of `text` each. `func` must return a dict of columns."""
    arrow_schema = as_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch(func(batch), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def as_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. Each slice has at most `slice_bytes` of `text`, excluding its last row."""
    for batch in batches:
        for start, stop in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, stop - start)


def slice_bounds(lengths: np.ndarray, max_size: int) -> Iterable[tuple[int, int]]:
    """Return (start, stop) ranges whose `lengths` sum to less than `max_size`, excluding each range's last item."""
    slice_ids = lengths_to_offsets(lengths)[:-1] // max_size
    return pairwise([*np.flatnonzero(run_starts(slice_ids)).tolist(), len(lengths)])


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each count into that many entries. Return each entry's parent index and position within its parent."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - lengths_to_offsets(counts)[parent_idx],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group consecutive `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a signed 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings)
    ).view(np.int64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit hash of each sliding window of `width` integers."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> 29
        mixed ^= left
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed += right
        return mixed

    return splitmix64(
        reduce_windows(values.astype(np.uint64), width, combine_hashes)
    ).view(np.int64)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling the span. `combine` must tolerate overlapping spans."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, in order.

    `ids` index into the vocabulary, `spellings`, and `rows` holds each token's text index.
    """

    spellings: pa.Array
    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, token_pattern: re.Pattern) -> "Tokens":
        """Tokenize by splitting on whitespace and applying `token_pattern` once per distinct word."""
        words = pc.ascii_split_whitespace(texts)
        encoded_words = words.flatten().dictionary_encode()
        matches = map(
            token_pattern.findall,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        )
        tokens_by_word = pa.array(list(matches), pa.list_(pa.string()))
        tokens = tokens_by_word.flatten().dictionary_encode()

        word_ids = encoded_words.indices.to_numpy()
        token_offsets = tokens_by_word.offsets.to_numpy()
        word_idx, positions = expand_counts(np.diff(token_offsets)[word_ids])
        ids = tokens.indices.to_numpy()[token_offsets[word_ids[word_idx]] + positions]
        return cls(
            tokens.dictionary, ids, pc.list_parent_indices(words).to_numpy()[word_idx]
        )
