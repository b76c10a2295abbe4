"""Queries that run each operator on a corpus folder with production settings, returning one row per document.

The folder contains the Parquet tables `documents`, `benchmark` and `labels`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillstream.llm import quality_rules, secret_scans
from tillstream.llm.decontamination import flag_contamination
from tillstream.llm.documents import read_table
from tillstream.llm.mixing import MixConfig, mix_sources, cycle_weights
from tillstream.llm.repeated_passages import remove_repeated_passages
from tillstream.llm.sharding import assign_shards
from tillstream.llm.simhash import find_near_duplicate_groups
from tillstream.llm.token_counts import Vocabulary, count_by_section, sentence_sections
from tillstream.llm.toxicity import estimate_class_prior, train_toxicity

TRAINING_MIX = MixConfig(cycle_weights(5, 2, 1), scale=1.5, most_epochs=2)

# One in this many documents is held out from training to evaluate the toxicity model.
FOLDS = 5


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the current policy."""
    return quality_rules.build_quality_ledger(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        quality_rules.CURRENT_POLICY.keeps().alias("kept"),
        "failure_bits",
        quality_rules.failed_rules(col("failure_bits")).alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those recovered by removing it."""
    ablations_df = quality_rules.compute_ablations(
        quality_rules.build_quality_ledger(read_table(spark, folder, "documents"))
    )
    return ablations_df.withColumn(
        "always_with", quality_rules.failed_rules(col("always_with"))
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that contain a benchmark item and identify the match."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, sentence end offsets and per-sentence token counts."""
    counts_df = count_by_section(
        read_table(spark, folder, "documents"), sentence_sections(), Vocabulary.load()
    )
    return counts_df.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        size("sections").cast("bigint").alias("n_sentences"),
        col("sections.end").alias("sentence_ends"),
        col("sections.tokens").cast("array<bigint>").alias("sentence_tokens"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels and texts."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    labels_df = read_table(spark, folder, "labels").filter(~is_held_out)
    model = train_toxicity(
        docs_df.filter(~is_held_out),
        labels_df.filter("toxic = 1"),
        estimate_class_prior(labels_df),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return secret_scans.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return mix_sources(read_table(spark, folder, "documents"), TRAINING_MIX).accounts()


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are byte-balanced, so placement in a larger set is unspecified."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "key.doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of repeated bytes and spans removed from each document, and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
