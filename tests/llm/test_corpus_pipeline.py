from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm.documents import read_table, stored
from tillstream.session import create_small_df

BENCHMARK_ITEM = generate_text(25, 999)


def write_corpus(spark, corpus_dir, rows):
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return docs


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [(100 + i, generate_text(300, 100 + i), "abc"[i % 3]) for i in range(60)]
    low_quality = [
        (200, "buy " * 50, "a"),
        (201, generate_text(50).replace(" ", "### "), "a"),
    ]
    duplicates = [
        (202, clean[0][1], "b"),
        (203, clean[1][1].replace(" ", "\n", 1).capitalize(), "c"),
    ]
    contaminated = [(204, f"{generate_text(100, 998)} {BENCHMARK_ITEM}", "a")]
    docs = write_corpus(
        spark,
        tmp_path,
        [*make_edge_case_rows(), *clean, *low_quality, *duplicates, *contaminated],
    )

    input_dtypes = docs.dtypes
    counts = [Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        counts.append(Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id")))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = counts

    assert raw - filtered == Counter([1, 2, 3, 4, None, 200, 201])
    assert filtered - deduplicated == Counter([5, 202, 203])
    assert deduplicated - decontaminated == Counter([204])
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert sharded == mixed and docs.dtypes == [
        *input_dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "text", "shard", "slot")
        .isEmpty()
    )


def test_documentation_example_runs(spark, sample_archive, tmp_path):
    example = (
        Path(__file__)
        .parents[2]
        .joinpath("docs/text.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    rows = [
        (i, generate_text(50, i % 40), "web" if i % 4 else "books") for i in range(50)
    ]
    tables = {
        "documents": make_docs_df(spark, rows),
        "benchmark": read_table(spark, sample_archive, "benchmark"),
    }
    exec(example, {**tables, "output_folder": str(tmp_path / "mix")})
    source_counts = Counter(
        source
        for (source,) in collect_tuples(
            spark.read.parquet(str(tmp_path / "mix")), "source"
        )
    )
    assert source_counts == {"web": 29, "books": 11}
