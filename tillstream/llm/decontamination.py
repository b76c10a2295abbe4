"""Detect benchmark contamination in documents, including items whose numbers, names or units have been changed.

Documents and items are normalized to templates and joined on window hashes. "Tom has 5 kg of rice and Tom sells 2"
matches "Ada has 9 lb of rice and Ada sells 4", but a slot consistency check rejects "... and Bob sells 4".
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    expand_counts,
    build_list_array,
    map_slices,
    lengths_to_offsets,
)
from tillstream.llm.documents import (
    ROW_KEY_TYPE,
    to_keyed_rows,
    let,
    row_key,
    stored,
    text,
)
from tillstream.llm.templates import TokenKind, Template
from tillstream.operators.skew import salted_join

# Size of the prefilter bitmap in 64-bit words (8 MB), regardless of benchmark size.
_PREFILTER_WORDS = 1 << 20

_WINDOW_SCHEMA = "hash bigint, start bigint, tokens bigint, kinds array<tinyint>, values array<bigint>"

_WindowSelector = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Matching windows of `window` tokens must cover `enough_tokens` of the item's tokens or the fraction `enough_share`
    of them, whichever is smaller. Items shorter than a window must match in full, and items with fewer than
    `shortest_item` tokens never match.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.8
    shortest_item: int = 5


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per distinct document and matching item in `benchmark_df` (`item_id`, `text`).

    The output columns are the document's `key`, `item_id`, `item_tokens`, `matched_tokens` and `reworded`, which is
    true if any slot values differ. Matching ignores case, punctuation and whitespace. Null and empty texts on
    either side never match, and duplicate items count once.

    Document windows are prefiltered map-side with a fixed-size bitmap of benchmark hashes. A benchmark that
    saturates the bitmap increases shuffle volume but does not affect the result.
    """
    items_df = stored(_build_item_windows(benchmark_df, config))
    widths = items_df.agg(collect_set(size("kinds"))).first()[0] or [config.window]
    candidates_df = stored(
        _extract_windows(
            docs_df.select(row_key(), text()),
            ROW_KEY_TYPE,
            widths,
            _build_prefilter(items_df),
        )
    )

    items_df = items_df.select(
        "hash",
        col("key").alias("item"),
        col("start").alias("place"),
        "tokens",
        "kinds",
        "values",
    )
    matches_df = salted_join(
        candidates_df.select("hash", "key", "start", col("values").alias("found")),
        items_df,
        ["hash"],
    )
    covered_tokens = size(array_distinct(flatten(collect_set("places"))))
    variant_matches_df = (
        _find_consistent_runs(matches_df)
        .groupBy("key", "item", "tokens")
        .agg(covered_tokens.alias("matched"), (~bool_or("reworded")).alias("verbatim"))
        .filter(
            col("matched")
            >= least(lit(config.enough_tokens), config.enough_share * col("tokens"))
        )
    )
    best_match = F.max(struct("matched", "verbatim", "tokens")).alias("best")
    return (
        variant_matches_df.groupBy("key", "item.item_id", "item.content")
        .agg(best_match)
        .select(
            "key",
            "item_id",
            col("best.tokens").alias("item_tokens"),
            col("best.matched").cast("bigint").alias("matched_tokens"),
            (~col("best.verbatim")).alias("reworded"),
        )
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the number of matching items, `n_items`.

    `item_id`, `matched_tokens` and `reworded` describe the longest match, with ties broken by the smallest item ID.
    """
    longest = F.min(
        struct(-col("matched_tokens"), "item_id", "matched_tokens", "reworded")
    ).alias("longest")
    leaks_df = (
        find_leaks(docs_df, benchmark_df, config)
        .groupBy("key")
        .agg(count("*").alias("n_items"), longest)
    )
    joined_df = docs_df.select(row_key()).join(leaks_df, "key", "left")
    return joined_df.select(
        "key.doc_id",
        col("longest").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.item_id",
        coalesce("longest.matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce("longest.reworded", lit(False)).alias("reworded"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged and with duplicates preserved."""
    # Materialize the keys so that Spark knows their size and can broadcast a small set instead of shuffling the texts.
    contaminated_keys_df = stored(
        find_leaks(docs_df, benchmark_df, config).select("key").distinct()
    )
    return (
        to_keyed_rows(docs_df)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _build_item_windows(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract windows from the original and lowercase variants of each item, so that lowercased copies also match."""
    item_id = col("item_id").cast("bigint").alias("item_id")
    variants_df = (
        benchmark_df.select(item_id, text())
        .distinct()
        .withColumn("lower", explode(lit([False, True])))
    )
    items_df = variants_df.select(
        struct("item_id", xxhash64("text").alias("content"), "lower").alias("key"),
        when(col("lower"), lower("text")).otherwise(col("text")).alias("text"),
    )

    def matches_item_width(
        hashes: np.ndarray, token_counts: np.ndarray, width: int
    ) -> np.ndarray:
        return np.minimum(token_counts, config.window) == width

    widths = range(min(config.shortest_item, config.window), config.window + 1)
    return _extract_windows(
        items_df,
        "struct<item_id: bigint, content: bigint, lower: boolean>",
        widths,
        matches_item_width,
    )


def _build_prefilter(items_df: DataFrame) -> _WindowSelector:
    """Build a single-hash Bloom filter over the item window hashes, with few false positives and no false negatives."""
    word_idx = shiftright("hash", 6).bitwiseAND(_PREFILTER_WORDS - 1).alias("word")
    bitmasks = (
        items_df.groupBy(word_idx)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_WORDS, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    broadcast_bitmap = items_df.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        hashes: np.ndarray, token_counts: np.ndarray, width: int
    ) -> np.ndarray:
        return (
            broadcast_bitmap.value[(hashes >> 6) & (_PREFILTER_WORDS - 1)]
            >> (hashes & 63)
        ) & 1 == 1

    return might_contain


def _extract_windows(
    texts_df: DataFrame, key_type: str, widths: Sequence[int], selector: _WindowSelector
) -> DataFrame:
    """Extract the windows accepted by `selector`, which receives their hashes, source text token counts and width."""

    def extract_batch_windows(batch: pa.RecordBatch) -> dict:
        template = Template.read(batch["text"])
        token_counts = np.bincount(template.rows, minlength=batch.num_rows)
        selected_windows = []
        for width in widths:
            starts, hashes = template.windows(width)
            selected_idx = np.flatnonzero(
                selector(hashes, token_counts[template.rows[starts]], width)
            )
            selected_windows.append(
                np.stack(
                    [
                        starts[selected_idx],
                        hashes[selected_idx],
                        np.full(len(selected_idx), width),
                    ]
                )
            )
        starts, hashes, lengths = np.concatenate(selected_windows, axis=1)
        rows = template.rows[starts]
        window_idx, positions = expand_counts(lengths)
        return {
            "key": batch["key"].take(rows),
            "hash": hashes,
            "start": starts - lengths_to_offsets(token_counts)[rows],
            "tokens": token_counts[rows],
            "kinds": build_list_array(
                lengths, template.kinds[starts[window_idx] + positions]
            ),
            "values": build_list_array(
                lengths, template.values[starts[window_idx] + positions]
            ),
        }

    return map_slices(
        texts_df, extract_batch_windows, f"key {key_type}, {_WINDOW_SCHEMA}"
    )


def _find_consistent_runs(matches_df: DataFrame) -> DataFrame:
    """Group matching windows into runs by alignment offset, and return the item positions each covers as `places`.

    A run's names and units must map one-to-one to the item's. Numbers are unconstrained, since two quantities may
    be equal by chance. If the slots are inconsistent, only verbatim windows count. The same applies to an item's
    lowercase variant, which has no names to check.
    """
    window_struct = struct(
        sequence("place", col("place") + size("kinds") - 1).alias("places"),
        (col("values") == col("found")).alias("verbatim"),
        F.filter(
            arrays_zip("kinds", "values", "found"),
            lambda slot: slot["kinds"].isin(TokenKind.NAME.value, TokenKind.UNIT.value),
        ).alias("slots"),
    )
    shift = (col("start") - col("place")).alias("shift")
    runs_df = matches_df.groupBy("key", "item", "tokens", shift).agg(
        collect_set(window_struct).alias("windows")
    )

    def is_one_to_one(slots: Column) -> Column:
        num_item_values, num_doc_values = (
            size(array_distinct(slots[side])) for side in ("values", "found")
        )
        return (num_item_values == size(slots)) & (num_doc_values == size(slots))

    is_consistent = ~col("item.lower") & let(
        array_distinct(flatten("windows.slots")), is_one_to_one
    )
    valid_windows = let(
        is_consistent,
        lambda keep_all: F.filter(
            "windows", lambda window: keep_all | window["verbatim"]
        ),
    )
    return runs_df.withColumn("windows", valid_windows).select(
        "key",
        "item",
        "tokens",
        array_distinct(flatten("windows.places")).alias("places"),
        array_contains("windows.verbatim", False).alias("reworded"),
    )
