"""Exact substring deduplication: remove all repeated passages using suffix arrays (based on Lee et al., 2022).

A suffix array over the whole corpus does not fit on one machine, and comparing all pairs of shards is quadratic in
the shard count. Instead, text is partitioned by content so that identical windows are co-located:

1. A prefilter counts anchors. Windows whose anchor occurs once in the corpus are unique and skip suffix sorting.
2. The rest is split into single-anchor segments. Identical segments are aggregated, so a hot passage is shuffled once.
3. Segments are hash-partitioned into buckets by anchor. Each shard of a bucket gets a suffix array and an LCP array,
   and shards are merged by binary search. Windows are compared byte by byte, so hash collisions cannot affect results.

A skewed anchor that is too large for one bucket is prefiltered again with whole windows as anchors, which spreads it
across all buckets. Each step emits ranges of unique windows. All other windows are repeated.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.anchors import AnchorRuns
from tillstream.llm.arrays import expand_counts, flatten_text_bytes, map_slices
from tillstream.llm.documents import doc_id, let, stored, text_bytes
from tillstream.llm.suffix_arrays import find_repeated_windows
from tillstream.operators.skew import salted_join
from tillstream.session import get_shuffle_partitions

WINDOW_BYTES = 200
BUCKET_BYTES = 4 << 20

# Hashing allocates several arrays of eight bytes per byte of text, and is fastest when they fit in the CPU cache.
_SLICE_BYTES = 1 << 16

# Rows with the same key have the same text, and therefore the same result.
_DOCUMENT_KEY = ["id", "content"]
# A chunk is identified by its start offset in the document. Ranges are relative to that offset.
_CHUNK_KEY = [*_DOCUMENT_KEY, "origin"]
_CHUNK_KEY_SCHEMA = "id bigint, content bigint, origin bigint"


def remove_repeated_passages(
    docs_df: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans (`start`, `stop`) and remaining bytes (`kept`).

    A byte is removed if it is covered by a sequence of `window` UTF-8 bytes that also occurs at another position in
    any document. All occurrences are removed, including overlapping ones, and matches never cross document boundaries.
    Spans are maximal and `stop` is exclusive. They may split a multi-byte character, so `kept` is binary. Nothing is
    removed from null texts or texts shorter than a window. Duplicate rows count as repeats, so every copy is emptied.
    """
    if window < 1:
        raise ValueError("A window must hold at least one byte.")
    key_cols = coalesce("doc_id", lit(0)).alias("id"), xxhash64("text").alias("content")
    texts_df = docs_df.select(doc_id(), text_bytes()).select("*", *key_cols)

    segments_df, unique_df = _prefilter_by_anchor(
        _split_into_chunks(texts_df, window), window, gram=max(1, window // 4)
    )
    total_bytes = segments_df.agg(F.sum("length")).first()[0] or 0
    num_buckets = max(
        4 * get_shuffle_partitions(docs_df.sparkSession),
        math.ceil(total_bytes / bucket_bytes),
    )
    segments_df, skewed_unique_dfs = _split_skewed_anchors(
        segments_df, window, most_bytes=max(2 * total_bytes // num_buckets, 8 * window)
    )
    ranges_df = reduce(
        DataFrame.unionByName,
        [
            unique_df,
            *skewed_unique_dfs,
            _find_unique_ranges(segments_df, window, num_buckets),
        ],
    )

    doc_ranges_df = ranges_df.withColumns(
        {bound: col("origin") + col(bound) for bound in ("start", "stop")}
    )
    joined_df = texts_df.join(
        stored(_merge_ranges(doc_ranges_df, _DOCUMENT_KEY)), _DOCUMENT_KEY, "left"
    )
    # Use a generator so that the optimizer does not repeat the span removal for each selected column.
    return joined_df.select(
        "doc_id",
        inline(
            transform(array("text"), lambda text: _remove_repeated_spans(text, window))
        ),
    )


def _split_into_chunks(texts_df: DataFrame, window: int) -> DataFrame:
    """Split long texts into bounded-size chunks that overlap so that each window is contained in exactly one."""

    def split_text(text: Column) -> Column:
        origins = sequence(
            lit(0).cast("bigint"), length(text) - window, lit(_SLICE_BYTES)
        )
        return transform(
            origins,
            lambda origin: _extract_chunk(
                text, origin, origin + _SLICE_BYTES, window, lit(0)
            ),
        )

    eligible_df = texts_df.filter(length("text") >= window)
    return eligible_df.select(
        *_DOCUMENT_KEY, lit(1).alias("copies"), inline(let(col("text"), split_text))
    )


def _extract_chunk(
    text: Column, start: Column, stop: Column, window: int, origin: Column
) -> Column:
    """Return the (`origin`, `text`) chunk covering a range of windows in `text`, which begins at offset `origin`."""
    return struct(
        (origin + start).alias("origin"),
        _substring(text, start, stop + window - 1).alias("text"),
    )


def _prefilter_by_anchor(
    chunks_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments whose anchors occur more than once, and the ranges of unique windows.

    Each chunk represents `copies` occurrences of its `text`. If there are several, none of its windows is unique.
    """

    def find_anchor_runs(batch: pa.RecordBatch) -> dict:
        runs = AnchorRuns.find(batch["text"], window, gram)
        key_cols = {name: batch[name].take(runs.rows) for name in _CHUNK_KEY}
        return {
            **key_cols,
            "start": runs.starts,
            "stop": runs.stops,
            "anchor": runs.anchors,
            "count": 1 + runs.periodic,
        }

    def split_into_segments(batch: pa.RecordBatch) -> dict:
        runs = AnchorRuns.find(batch["text"], window, gram)
        texts = batch["text"].to_pylist()
        spans = zip(
            runs.rows.tolist(), runs.starts.tolist(), (runs.stops + window - 1).tolist()
        )
        return {
            **{
                name: batch[name].take(runs.rows) for name in (*_DOCUMENT_KEY, "copies")
            },
            "origin": batch["origin"].to_numpy()[runs.rows] + runs.starts,
            "text": [texts[row][start:stop] for row, start, stop in spans],
            "anchor": runs.anchors,
        }

    schema = (
        f"{_CHUNK_KEY_SCHEMA}, start bigint, stop bigint, anchor bigint, count bigint"
    )
    runs_df = map_slices(chunks_df, find_anchor_runs, schema, _SLICE_BYTES)
    anchor_counts_df = runs_df.groupBy("anchor").agg(
        F.sum("count").alias("count"),
        *_any_row_aggregates(*_CHUNK_KEY, "start", "stop"),
    )
    singleton_ranges_df = stored(
        _merge_ranges(anchor_counts_df.filter("count = 1"), _CHUNK_KEY)
    )

    def extract_candidates(text: Column) -> Column:
        gaps = _complement_ranges(col("ranges"), length(text) - window + 1)
        return transform(
            gaps,
            lambda gap: _extract_chunk(
                text, gap["start"], gap["stop"], window, col("origin")
            ),
        )

    joined_df = chunks_df.join(singleton_ranges_df, _CHUNK_KEY, "left")
    candidates_df = joined_df.select(
        *_DOCUMENT_KEY, "copies", inline(let(col("text"), extract_candidates))
    )
    segments_df = map_slices(
        candidates_df,
        split_into_segments,
        f"{_CHUNK_KEY_SCHEMA}, text binary, copies bigint, anchor bigint",
        _SLICE_BYTES,
    )
    deduped_df = segments_df.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *_any_row_aggregates(*_CHUNK_KEY)
    )

    unique_df = singleton_ranges_df.select(*_CHUNK_KEY, inline("ranges"))
    return stored(deduped_df.withColumn("length", length("text"))), unique_df


def _split_skewed_anchors(
    segments_df: DataFrame, window: int, most_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the segments of anchors exceeding `most_bytes` into single windows, each anchored by its own hash."""
    anchor_sizes_df = segments_df.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    skewed_df = stored(
        anchor_sizes_df.filter(col("bytes") > most_bytes).select("anchor")
    )
    if skewed_df.isEmpty():
        return segments_df, []
    chunks_df = stored(
        salted_join(segments_df, skewed_df, ["anchor"], "left_semi").select(
            *_CHUNK_KEY, "text", "copies"
        )
    )
    windows_df, singleton_ranges_df = _prefilter_by_anchor(
        chunks_df, window, gram=window
    )
    unique_df = singleton_ranges_df.join(
        chunks_df.filter("copies = 1"), _CHUNK_KEY, "left_semi"
    )
    return salted_join(segments_df, skewed_df, ["anchor"], "left_anti").unionByName(
        windows_df
    ), [unique_df]


def _find_unique_ranges(
    segments_df: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Return the ranges of unique windows within segments that occur only once."""

    def find_unique(bucket: pa.Table) -> pa.Table:
        anchors = bucket["anchor"].to_numpy()
        is_singleton = bucket["copies"].to_numpy() == 1
        # Duplicated segments are repeated in full, so they are only needed to check singletons with the same anchor.
        is_relevant = np.isin(anchors, anchors[is_singleton])
        bucket, is_singleton = bucket.filter(is_relevant), is_singleton[is_relevant]
        data, offsets = flatten_text_bytes(bucket["text"].combine_chunks())

        segment_ids, start = expand_counts(
            np.where(is_singleton, np.diff(offsets) - window + 1, 0)
        )
        is_unique = ~find_repeated_windows(data, offsets, window)[
            offsets[segment_ids] + start
        ]
        segment_ids, start = segment_ids[is_unique], start[is_unique]
        is_range_start = (np.diff(segment_ids, prepend=-1) != 0) | (
            np.diff(start, prepend=0) != 1
        )
        key_cols = {
            name: bucket[name].take(segment_ids[is_range_start]) for name in _CHUNK_KEY
        }
        return pa.table(
            {
                **key_cols,
                "start": start[is_range_start],
                "stop": start[np.roll(is_range_start, -1)] + 1,
            }
        )

    bucketed_df = segments_df.drop("length").withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(num_buckets))
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_unique, f"{_CHUNK_KEY_SCHEMA}, start bigint, stop bigint"
    )


def _any_row_aggregates(*col_names: str) -> list[Column]:
    """Return aggregates that take these columns from an arbitrary row per group. The choice never affects results."""
    return [first(name).alias(name) for name in col_names]


def _merge_ranges(ranges_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Collect each group's disjoint ranges into a sorted `ranges` array, merging adjacent ones."""
    starts = collect_list("start")
    stops = collect_list("stop")
    bounds = sort_array(array_except(starts, stops)), sort_array(
        array_except(stops, starts)
    )
    return ranges_df.groupBy(*group_cols).agg(
        zip_with(*bounds, _range_struct).alias("ranges")
    )


def _remove_repeated_spans(text: Column, window: int) -> Column:
    """Remove every byte of `text` covered by a repeated window, given the `ranges` of its unique windows."""
    size = length(text).cast("bigint")

    def to_retained_span(unique_range: Column) -> Column:
        start = when(unique_range["start"] == 0, 0).otherwise(
            unique_range["start"] + window - 1
        )
        return _range_struct(
            start,
            when(unique_range["stop"] == size - window + 1, size).otherwise(
                unique_range["stop"]
            ),
        )

    def build_result(retained_spans: Column) -> Column:
        parts = transform(
            retained_spans,
            lambda span: _substring(text, span["start"], span["stop"]).cast("string"),
        )
        retained_bytes = array_join(parts, "").cast("binary")
        return struct(
            size.alias("n_bytes"),
            _complement_ranges(retained_spans, size).alias("removed"),
            retained_bytes.alias("kept"),
        )

    retained_spans = F.filter(
        transform(coalesce("ranges", array()), to_retained_span),
        lambda span: span["start"] < span["stop"],
    )
    return let(
        when(size < window, array(_range_struct(lit(0), size))).otherwise(
            retained_spans
        ),
        build_result,
    )


def _complement_ranges(ranges: Column, end: Column) -> Column:
    """Return the gaps in [0, `end`) not covered by the sorted `ranges`, which may be null."""
    starts, stops = (coalesce(ranges[bound], array()) for bound in ("start", "stop"))
    gaps = zip_with(
        concat(array(lit(0)), stops), concat(starts, array(end)), _range_struct
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def _range_struct(start: Column, stop: Column) -> Column:
    return struct(
        start.cast("bigint").alias("start"), stop.cast("bigint").alias("stop")
    )


def _substring(text: Column, start: Column, stop: Column) -> Column:
    return substring(text, (start + 1).cast("int"), (stop - start).cast("int"))
