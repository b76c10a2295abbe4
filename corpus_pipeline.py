"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the corpus directory. Every result is written to Parquet
and read back, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.documents import read_table
from tillstream.llm.mixing import mix_sources
from tillstream.llm.quality_rules import filter_by_policy
from tillstream.llm.queries import TRAINING_MIX
from tillstream.llm.sharding import shard_documents
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.session import new_scratch_path, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to two times and is never truncated."""
    return mix_sources(docs, TRAINING_MIX).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard."""
    return shard_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output.

    Each stage writes to a new subdirectory of `output_dir` named after the stage, and its intermediate data is then
    deleted. `output_dir` defaults to a path in the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
