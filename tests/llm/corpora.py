"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tillstream.session import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñ".split()

# Column names that the operators use internally, plus some that need special quoting.
CONFLICTING_COLUMN_NAMES = [
    *"key row size group tokens rows offset words fingerprint component count confirmed copies origin id".split(),
    *"content capture domain n_words failure_bits sections spans target _salts _amount a.b".split(),
]


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text, source)` rows with nulls, blanks, duplicates and one very long text."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "one", "b"),
        (5, generate_text(60, 5), "b"),
        (5, generate_text(60, 5), "b"),
        (6, generate_text(70, 6), "a"),
        (6, generate_text(80, 7), None),
        (None, generate_text(50, 8), "é"),
        (None, None, None),
        (7, "Ünï cödé 😀 \x00 İ ǅ " + generate_text(40, 9), "Z"),
        (-(2**63), generate_text(30_000, 10), "a"),
    ]


def make_docs_df(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from `(doc_id, text[, source])` tuples or from strings, numbered by position."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return create_small_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    ).repartition(partitions)


def make_edge_case_df(spark):
    """Build a DataFrame of the edge-case rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(make_docs_df(spark, make_edge_case_rows()))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(documents, sql: str):
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(sql).to_arrow_table()
