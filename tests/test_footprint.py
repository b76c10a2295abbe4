"""Tests for the storage and memory footprint of the jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.helpers import assert_rows, event, order, settings, collect_tuples
from tillstream.operators.skew import Salting
from tillstream.plans.orders import ORDERS_BRONZE, ORDERS_BY_DATE, ORDERS_SILVER
from tillstream.plans.status import CANCELLED_ORDERS
from tillstream.tables.versioned import VersionedTable


@pytest.mark.parametrize(
    "chosen, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, landing, warehouse, chosen, codec
):
    landing.json("orders/wave=1/a.json", order(1), order(2))
    with settings(spark, chosen):
        warehouse.refresh(ORDERS_BY_DATE)
    assert_rows(warehouse.read(ORDERS_BY_DATE), [2], "total_daily_orders")
    for dataset in (ORDERS_BRONZE, ORDERS_SILVER, ORDERS_BY_DATE):
        footers = map(
            pq.read_metadata,
            Path(warehouse.table(dataset).location()).rglob("*.parquet"),
        )
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}


def test_streaming_join_salts_stored_rows_without_sorting(
    landing, warehouse, monkeypatch
):
    original_append, plans = VersionedTable.append, []

    def capture_plan_and_append(table, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_append(table, df, *args)

    monkeypatch.setattr(VersionedTable, "append", capture_plan_and_append)
    for wave in (1, 2):
        landing.json(f"orders/wave={wave}/a.json", order(0), order(wave), order(None))
        unskewed_events = [event(3 - wave, "canceled"), event(None, "canceled")]
        landing.json(
            f"status/wave={wave}/a.json",
            *[event(0, "canceled")] * 1000,
            *unskewed_events,
        )
        warehouse.refresh(CANCELLED_ORDERS)
    assert_rows(warehouse.read(CANCELLED_ORDERS), [0] * 4000 + [1, 2], "order_id")
    assert ["Sort" in plan for plan in plans if "_left_salt" in plan] == [False, False]


def test_stored_row_salts_are_deterministic_and_evenly_distributed(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.range(4000, numPartitions=2).selectExpr(
        "7L AS key", "id AS detail"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    salting = Salting(["key"], {df.select(xxhash64("key")).first()[0]: 4})
    first_df, second_df = (salting.spread(df, "salt", stored=True) for _ in range(2))
    assert_rows(first_df, collect_tuples(second_df))
    assert first_df.groupBy("salt").count().agg(F.max("count")).first()[0] < 1200
