"""Document token counts by field or section.

Tokens can cross section boundaries, so encoding sections separately would not produce the tokens a model sees.
Instead, each document is encoded once in full and its tokens are joined to the sections by character span.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

from tillstream.llm.arrays import (
    as_arrow_schema,
    expand_counts,
    flatten_text_bytes,
    build_list_array,
    lengths_to_offsets,
    run_starts,
    iter_text_slices,
)
from tillstream.llm.documents import doc_id, text

# GPT-2's pre-tokenization pattern. The non-capturing groups do not affect matches: the first enables the regex
# engine's fast path, and the second keeps its stack small on runs of millions of whitespace characters.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64})*\s+(?!\S)|\s+"

# Matches a sentence or line, including trailing punctuation and whitespace.
_SENTENCE_PATTERN = r"[^.!?\n]++[.!?\s]*+|[.!?\s]++"

_SLICE_BYTES = 1 << 20
_SECTIONS_TYPE = "array<struct<name: string, length: bigint>>"
_COUNTS_SCHEMA = """doc_id bigint, n_tokens bigint, n_crossing bigint, n_outside bigint,
    sections array<struct<name: string, start: bigint, end: bigint, tokens: double>>"""


class CrossingPolicy(Enum):
    """Policy for attributing a token that overlaps multiple sections."""

    FIRST = "the first of them"
    LAST = "the last of them"
    MAJORITY = "the one with most of its characters, and in a tie the first"
    PROPORTIONAL = "each, in proportion to its characters there"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: a mapping from token bytes to rank, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` rank file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.

        The file is only needed on the driver.
        """
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
        pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the encoder. No special tokens are registered, so their strings are encoded as ordinary text."""
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def token_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by rank."""
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return lengths


def count_by_section(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    policy: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, and `sections` with their `name`, `start`, `end` and `tokens`.

    The `sections` argument is an array of (name, length in code points), contiguous from the start of the text. A null
    name marks a gap. Null or negative lengths count as zero, and sections are clipped to the end of the text.
    `n_crossing` counts tokens that overlap multiple sections, attributed by `policy`; `n_outside` counts those in none.
    Section counts and `n_outside` sum to `n_tokens`. Null or empty text has no tokens. Requires no shuffle.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    schema = as_arrow_schema(_COUNTS_SCHEMA)

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(*broadcast_vocabulary.value)
        encoding = local_vocabulary.encoding()
        token_lengths = local_vocabulary.token_lengths()
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            tokens = [
                encoding.encode_to_numpy(doc_text, disallowed_special=())
                for doc_text in batch["text"].to_pylist()
            ]
            token_counts = np.array([len(token_ids) for token_ids in tokens])
            yield pa.record_batch(
                _attribute_tokens(
                    batch, token_counts, token_lengths[np.concatenate(tokens)], policy
                ),
                schema=schema,
            )

    sections = coalesce(sections.cast(_SECTIONS_TYPE), array()).alias("sections")
    return docs.select(doc_id(), text(), sections).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n\n",
    policy: CrossingPolicy = CrossingPolicy.MAJORITY,
) -> DataFrame:
    """Concatenate `fields` with `separator` and run `count_by_section`. Null fields are treated as empty strings."""
    values = [
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))) for name in fields
    ]
    gap = _section_struct(None, lit(separator))
    sections = [
        section
        for name, value in zip(fields, values)
        for section in (_section_struct(name, value), gap)
    ]
    docs = df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("sections"),
    )
    return count_by_section(docs, col("sections"), vocabulary, policy)


def sentence_sections() -> Column:
    """Split all of `text` into sections after full stops, question marks, exclamation marks and newlines."""
    return transform(
        regexp_extract_all(text(), lit(_SENTENCE_PATTERN), 0),
        lambda sentence: _section_struct("sentence", sentence),
    )


def _section_struct(name: str | None, value: Column) -> Column:
    return struct(lit(name).cast("string").alias("name"), length(value).alias("length"))


def _attribute_tokens(
    batch: pa.RecordBatch,
    token_counts: np.ndarray,
    token_lengths: np.ndarray,
    policy: CrossingPolicy,
) -> dict:
    """Attribute a batch's tokens to its sections, using code point offsets into the concatenated texts."""
    data, byte_offsets = flatten_text_bytes(batch["text"])
    byte_to_char = lengths_to_offsets((data & 0xC0) != 0x80)
    doc_offsets = byte_to_char[byte_offsets]
    token_byte_offsets = lengths_to_offsets(token_lengths)
    # A token that covers part of a multi-byte character spans the whole character.
    token_spans = (
        byte_to_char[token_byte_offsets[:-1] + 1] - 1,
        byte_to_char[token_byte_offsets[1:]],
    )

    names, rows, starts, ends = _section_spans(batch["sections"], np.diff(doc_offsets))
    non_empty = np.flatnonzero(ends > starts)
    section_spans = (
        starts[non_empty] + doc_offsets[rows[non_empty]],
        ends[non_empty] + doc_offsets[rows[non_empty]],
    )
    tokens_per_section = np.zeros(len(names))
    tokens_per_section[non_empty], sections_per_token = _allocate_tokens(
        token_spans, section_spans, policy
    )

    def count_per_document(token_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(token_mask), lengths_to_offsets(token_counts)
            )
        )

    sections = pa.StructArray.from_arrays(
        [names, starts, ends, tokens_per_section], ["name", "start", "end", "tokens"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": token_counts,
        "n_crossing": count_per_document(sections_per_token > 1),
        "n_outside": count_per_document(sections_per_token == 0),
        "sections": build_list_array(
            np.bincount(rows, minlength=batch.num_rows), sections
        ),
    }


def _section_spans(sections: pa.ListArray, text_lengths: np.ndarray) -> tuple:
    """Return each named section's name, row index, and start and end offsets within that row's text."""
    names, lengths = sections.flatten().flatten()
    rows, positions = expand_counts(sections.value_lengths().to_numpy())
    offsets = lengths_to_offsets(
        np.clip(pc.fill_null(lengths, 0).to_numpy(), 0, text_lengths[rows])
    )
    row_offsets = offsets[np.arange(len(rows)) - positions]
    starts, ends = (
        np.minimum(bounds - row_offsets, text_lengths[rows])
        for bounds in (offsets[:-1], offsets[1:])
    )
    has_name = np.asarray(names.is_valid())
    return names.drop_null(), rows[has_name], starts[has_name], ends[has_name]


def _allocate_tokens(
    token_spans: tuple, section_spans: tuple, policy: CrossingPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join two sorted span lists. Return counts of tokens per section and overlapping sections per token."""
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    first_section = np.searchsorted(ends, token_starts, "right")
    sections_per_token = np.searchsorted(starts, token_ends, "left") - first_section

    crossing_tokens = np.flatnonzero(sections_per_token > 1)
    crossing_idx, positions = expand_counts(sections_per_token[crossing_tokens])
    token_idx = crossing_tokens[crossing_idx]
    section_idx = first_section[token_idx] + positions
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    if policy is CrossingPolicy.FIRST:
        weights = positions == 0
    elif policy is CrossingPolicy.LAST:
        weights = positions == sections_per_token[token_idx] - 1
    elif policy is CrossingPolicy.MAJORITY:
        weights = np.zeros(len(token_idx))
        weights[np.lexsort((-overlap, crossing_idx))[run_starts(crossing_idx)]] = 1
    else:
        weights = overlap / np.bincount(crossing_idx, overlap)[crossing_idx]
    non_crossing_counts = np.bincount(
        first_section[sections_per_token == 1], minlength=len(starts)
    )
    return (
        non_crossing_counts + np.bincount(section_idx, weights, len(starts)),
        sections_per_token,
    )
