"""Test that streaming joins return all matches without copying or shuffling previously processed rows."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, event, order, collect_tuples
from tillstream.plans.status import DELIVERED_ORDERS, FULL_ORDER_INFO
from tillstream.streaming.joins import append_stream_join
from tillstream.tables.versioned import VersionedTable
from tillstream.warehouse import Warehouse


def land_wave(landing, wave, order_ids, event_order_ids):
    landing.json(f"orders/wave={wave}/a.json", *map(order, order_ids))
    landing.json(
        f"status/wave={wave}/a.json",
        *(event(order_id, "delivered") for order_id in event_order_ids),
    )


def measure_incremental_join_inputs(landing, warehouse):
    """Return the (orders, events) input row counts of each join when a small batch follows a large initial load."""
    input_counts = []

    def count_and_join(orders_df, events_df):
        input_counts.append((orders_df.count(), events_df.count()))
        return FULL_ORDER_INFO.query(orders_df, events_df)

    land_wave(landing, 1, [*range(500), 7], [*range(500), 900, 900])
    warehouse.refresh(FULL_ORDER_INFO)
    land_wave(landing, 2, [900, 901, None], [7, 901, 902, None])
    warehouse.refresh(replace(FULL_ORDER_INFO, query=count_and_join))
    assert_rows(
        warehouse.read(FULL_ORDER_INFO),
        [*range(500), 7, 7, 7, 900, 900, 901],
        "order_id",
    )
    return sorted(input_counts)


def test_incremental_join_filters_history_by_batch_join_keys(
    spark, landing, warehouse, as_if_large
):
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert measure_incremental_join_inputs(landing, warehouse) == [(1, 2), (5, 4)]
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_incremental_join_uses_all_rows_when_common_keys_exceed_broadcast_limit(
    landing, warehouse, monkeypatch
):
    monkeypatch.setattr("tillstream.streaming.joins.MOST_COMMON_KEYS", 0)
    assert measure_incremental_join_inputs(landing, warehouse) == [(3, 502), (504, 4)]


def test_joined_view_does_not_copy_inputs(landing, warehouse):
    land_wave(landing, 1, range(500), range(499, 1000))
    warehouse.refresh(DELIVERED_ORDERS)
    assert_rows(
        warehouse.read(DELIVERED_ORDERS), [(499, 1)], "order_id", "days_to_delivery"
    )
    files = Path(warehouse.table(FULL_ORDER_INFO).folder).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) < 10


def test_interrupted_batch_joins_only_its_own_files_on_replay(
    spark, landing, tmp_path, monkeypatch
):
    def fail_read(_):
        raise OSError("cut off")

    warehouse = Warehouse(spark, str(tmp_path / "año 1+1"), str(landing.root))
    land_wave(landing, 1, [1], [2])
    warehouse.refresh(FULL_ORDER_INFO)
    landing.json("orders/wave=2/a.json", order(2))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut off"):
        patch.setattr(VersionedTable, "read_last_append", fail_read)
        warehouse.refresh(FULL_ORDER_INFO)
    landing.json("status/wave=3/a.json", event(1, "placed"), event(2, "placed"))
    warehouse.refresh(FULL_ORDER_INFO)
    expected = [(1, "placed"), (2, "placed"), (2, "delivered")]
    assert_rows(warehouse.read(FULL_ORDER_INFO), expected, "order_id", "order_status")


def test_join_started_with_copied_inputs_resumes_from_source_tables(landing, warehouse):
    land_wave(landing, 1, [1, 3], [1, 2])
    warehouse.refresh(*FULL_ORDER_INFO.inputs)
    streams = map(warehouse.stream, FULL_ORDER_INFO.inputs)
    list(
        append_stream_join(
            warehouse.table(FULL_ORDER_INFO), *streams, FULL_ORDER_INFO.query
        )
    )
    for wave in (2, 3):
        land_wave(landing, wave, [2], [3, 2])
        warehouse.refresh(FULL_ORDER_INFO)
    assert_rows(warehouse.read(FULL_ORDER_INFO), [1, 3, 3] + [2] * 6, "order_id")
    assert_rows(
        warehouse.read(FULL_ORDER_INFO),
        collect_tuples(FULL_ORDER_INFO.recompute(warehouse)),
    )
