"""Mix data sources according to target weights, measured in words.

Each source's documents are shuffled and repeated for as many epochs as its target requires, and the resulting stream
is split into blocks. A splitting tree distributes each source's exact block quota across the output shards. Documents
are never split: each is assigned to the block containing its midpoint, and those near the end of a stream are
reordered so that it ends on a document boundary. Only keys and sizes are shuffled until `MixPlan.documents` fetches
the text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
)

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.documents import (
    fetch_rows,
    row_key,
    stored,
    unpack_rows,
    with_shuffled_offset,
    word_count,
)
from tillstream.llm.splitting_tree import MAX_BLOCKS, shard_blocks
from tillstream.session import get_shuffle_partitions, create_small_df

# The source lookup table is broadcast, so reject source columns with a higher cardinality than this.
MAX_SOURCES = 1_000_000

# Documents within this many words of the end of a stream may be reordered, so a task sees at most twice as many.
_TARGET_SEARCH_RADIUS = 8192

_BLOCKS_AT_ONCE = 1 << 18

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps sources to weights; unlisted sources get zero weight. It may also be a callable that builds the
    mapping from the sources present, sorted by code point with null last. The mix has `scale` times as many words as
    the corpus, but each source is capped at `most_epochs` epochs.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    scale: float = 1.0
    most_epochs: int = 1
    shards: int = 64
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for `docs`.

    `sizes` has each row's `key`, `size` in words, `source`, `source_size` and its source's `target`. `picks` has one
    row for each time a document is sampled: `key`, `size`, `epoch`, `shard` and its block's `position` in the shard.
    """

    docs: DataFrame
    sizes: DataFrame
    picks: DataFrame

    def accounts(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `shards` per input row."""
        sampled_df = self.picks.groupBy("key", "offset").agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.sizes.join(sampled_df, ["key", "offset"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows unchanged, once for each time they are sampled, in no particular order."""
        return fetch_rows(self.picks.select("key"), self.docs).select("row.*")

    def write(self, folder: str) -> None:
        """Write the mix as Parquet in shuffled order, with a new `shard=<number>` partition directory per shard.

        Multiple tasks may write to one shard; sorting the files by name preserves the row order. Adds `epoch`,
        `shard` and `position` columns, replacing any existing columns with those names.
        """
        rows_df = fetch_rows(self.picks, self.docs).repartitionByRange(
            "shard", "position"
        )
        sorted_df = rows_df.sortWithinPartitions("shard", "position", "key")
        unpack_rows(sorted_df, "epoch", "shard", "position").write.partitionBy(
            "shard"
        ).parquet(folder)


def cycle_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns `weights` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Allocate `budget` by weight. Any excess over a cap is redistributed, or left unallocated if all are capped."""
    weights = list(map(Fraction, weights))
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def find_nearest_subset_sum(sizes: np.ndarray, target: float) -> np.ndarray:
    """Return a mask of the positive `sizes` summing closest to `target`. Ties prefer smaller sums and earlier items."""
    last_index_by_sum = np.full(sizes.sum() + 1, -1, np.int32)
    total = 0
    last_index_by_sum[0] = len(sizes)
    for index, size in enumerate(sizes):
        shifted_view = last_index_by_sum[size : size + total + 1]
        shifted_view[(last_index_by_sum[: total + 1] >= 0) & (shifted_view < 0)] = index
        total += size

    reachable_sums = np.flatnonzero(last_index_by_sum >= 0)
    is_selected = np.zeros(len(sizes), bool)
    remaining = reachable_sums[np.argmin(np.abs(reachable_sums - target))]
    while remaining:
        is_selected[last_index_by_sum[remaining]] = True
        remaining -= sizes[last_index_by_sum[remaining]]
    return is_selected


def mix_sources(docs_df: DataFrame, recipe: MixConfig) -> MixPlan:
    """Build a plan for mixing `docs_df` by `source`. Null is treated as a source of its own.

    Each source meets its word target exactly if the document sizes near the cutoff allow, and is never off by more
    than half a document. Within a source, per-document sample counts differ by at most one; duplicate rows count as
    separate documents. Texts with no words, including null, are never sampled. The result depends only on the rows
    and `recipe`, not on row order or partitioning.
    """
    spark = docs_df.sparkSession
    word_counts_df = stored(
        docs_df.select(
            row_key(), col("source").cast("string"), word_count().alias("size")
        )
    )
    sources = _compute_source_targets(word_counts_df, recipe)
    sources_df = create_small_df(
        spark,
        sources,
        "source_number int, name string, source_size bigint, target double",
    )
    joined_df = word_counts_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    ).drop("name")
    sizes_df = _align_offsets_to_target(
        stored(
            with_shuffled_offset(joined_df, "source_number", col("size"), recipe.seed)
        )
    )

    targets = np.array([target for *_, target in sources])
    block_words = max(recipe.block_words, math.ceil(targets.sum() / MAX_BLOCKS))
    blocks_df = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_words).astype(np.int64), recipe
    )

    epochs = sequence(lit(0), floor(col("target") / col("source_size")).cast("int"))
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    epochs_df = (
        sizes_df.filter("size > 0")
        .withColumn("epoch", explode(epochs))
        .filter(midpoint < col("target"))
    )
    samples_df = epochs_df.withColumn("block", floor(midpoint / block_words)).join(
        blocks_df, ["source_number", "block"]
    )
    return MixPlan(
        docs_df,
        sizes_df,
        samples_df.select("key", "offset", "size", "epoch", "shard", "position"),
    )


def _compute_source_targets(
    word_counts_df: DataFrame, recipe: MixConfig
) -> list[tuple[int, str | None, int, float]]:
    """Return the index, name, size and target of each source."""
    totals = word_counts_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them before mixing."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [name for name, _ in totals]
    sizes = [size for _, size in totals]
    weights = recipe.weights(names) if callable(recipe.weights) else recipe.weights
    targets = allocate_capped_targets(
        [weights.get(name, 0) for name in names],
        [recipe.most_epochs * size for size in sizes],
        Fraction(recipe.scale) * sum(sizes),
    )
    return list(zip(range(len(names)), names, sizes, map(float, targets)))


def _align_offsets_to_target(sizes_df: DataFrame) -> DataFrame:
    """Reassign offsets near each source's target so that a document boundary falls as close to it as possible."""

    def reorder(boundary_docs: pa.Table) -> pa.Table:
        boundary_docs = boundary_docs.sort_by("offset")
        word_counts = boundary_docs["size"].to_numpy()
        start = boundary_docs["offset"][0].as_py()
        # Process long documents last, since they widen the range of sums that every later document must scan.
        order = np.argsort(word_counts > _TARGET_SEARCH_RADIUS, kind="stable")
        is_selected = find_nearest_subset_sum(
            word_counts[order], boundary_docs["cut"][0].as_py() - start
        )
        order = np.concatenate([order[is_selected], order[~is_selected]])
        offsets = pa.array(start + lengths_to_offsets(word_counts[order])[:-1])
        return (
            boundary_docs.take(order)
            .drop_columns(["cut", "offset"])
            .append_column("offset", offsets)
        )

    with_cutoff_df = sizes_df.withColumn(
        "cut", col("target") % greatest("source_size", lit(1))
    )
    is_near_cutoff = expr(
        f"size > 0 AND cut > 0 AND offset < cut + {_TARGET_SEARCH_RADIUS} AND offset + size > cut - {_TARGET_SEARCH_RADIUS}"
    )
    reordered_df = (
        with_cutoff_df.filter(is_near_cutoff)
        .groupBy("source_number")
        .applyInArrow(reorder, sizes_df.schema)
    )
    return (
        with_cutoff_df.filter(~is_near_cutoff)
        .drop("cut")
        .unionByName(stored(reordered_df))
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, recipe: MixConfig
) -> DataFrame:
    """Assign a `shard` and `position` to each (`source_number`, `block`), generating shards in bounded-size parts."""
    num_shards, seed = recipe.shards, recipe.seed
    num_parts = int(quotas.sum()) // num_shards // _BLOCKS_AT_ONCE + 1

    def generate_assignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_part_id in batch["id"].to_pylist():
                shard, part = divmod(shard_part_id, num_parts)
                sources, blocks = shard_blocks(
                    quotas, shard, num_shards, seed, part, num_parts
                )
                yield pa.record_batch(
                    {
                        "source_number": sources.astype(np.int32),
                        "block": blocks,
                        "shard": np.full(len(blocks), shard, np.int32),
                        "position": part + num_parts * np.arange(len(blocks)),
                    }
                )

    parts_df = spark.range(
        num_shards * num_parts,
        numPartitions=min(num_shards * num_parts, get_shuffle_partitions(spark)),
    )
    # Force a sort-merge join: Spark would otherwise estimate the output size from the small input and broadcast it.
    return parts_df.mapInArrow(
        generate_assignments,
        "source_number int, block bigint, shard int, position bigint",
    ).hint("merge")
