"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillstream.reports.archive import SCHEMAS


class LandingZone:
    """A landing directory that tests write input files to."""

    def __init__(self, root: Path):
        self.root = root
        root.mkdir()

    def text(self, name: str, *lines: str) -> Path:
        path = self._place(name)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        return path

    def json(self, name: str, *records: dict) -> Path:
        return self.text(name, *map(json.dumps, records))

    def parquet(self, name: str, **columns: list) -> Path:
        path = self._place(name)
        pq.write_table(pa.table(columns), path)
        return path

    def _place(self, name: str) -> Path:
        path = self.root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        return path


def order(order_id, time="2026-03-01T10:00:00", **fields) -> dict:
    defaults = {"customer_id": 7, "store_region": "North", "notifications": "Y"}
    return {"order_id": order_id, "order_timestamp": time, **defaults, **fields}


def event(order_id, status, time="2026-03-02T10:00:00") -> dict:
    return {"order_id": order_id, "order_status": status, "status_timestamp": time}


def customer(customer_id, epoch, operation="UPDATE", **fields) -> dict:
    # The personal details are synthetic.
    defaults = {
        "name": "Ana",
        "address": "1 Test Lane",
        "city": "Alt",
        "state": "AX",
        "zip_code": "00100",
    }
    details = {} if operation == "DELETE" else {**defaults, "email": "ana@mail.test"}
    return {
        "customer_id": customer_id,
        "change_epoch": epoch,
        "operation": operation,
        **details,
        **fields,
    }


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def collect_tuples(data, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to naive UTC."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    return [tuple(map(_to_naive_utc, record.values())) for record in table.to_pylist()]


def assert_rows(df, expected, *columns: str) -> None:
    """Assert that `df` has exactly the expected rows, in any order. Single-column rows may be given as scalars."""
    expected_rows = [row if isinstance(row, tuple) else (row,) for row in expected]
    assert Counter(collect_tuples(df, *columns)) == Counter(expected_rows)


def run_sql(archive_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, archive_dir: str, sql: str) -> None:
    """Assert that `df` matches the query's columns and rows, allowing for float error due to summation order."""
    expected = run_sql(archive_dir, sql)
    assert df.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(collect_tuples(result), key=_sort_key) for result in (df, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple):
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [
        "" if isinstance(value, float) else repr(value) for value in row
    ], float_keys
