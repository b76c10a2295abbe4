"""Tests for warehouse refreshes, recovery, rebuilds and event logging, using the order and customer tables."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.helpers import assert_rows, customer, order, settings
from tillstream.operators.quality import Action, Rule, RuleViolation
from tillstream.plans import operations
from tillstream.plans.customers import (
    CUSTOMERS_BRONZE_CLEAN,
    CUSTOMERS_BRONZE_RAW,
    CUSTOMERS_CURRENT,
    CUSTOMERS_HISTORY,
)
from tillstream.plans.orders import (
    ORDERS_BRONZE,
    ORDERS_BY_DATE,
    ORDERS_QUARANTINE,
    ORDERS_SILVER,
)
from tillstream.tables.catalog import Catalog
from tillstream.tables.filesystem import unique_name
from tillstream.warehouse import MaterializedView, Warehouse


def test_refresh_interrupted_before_checkpoint_commit_writes_no_duplicates(
    warehouse, landing
):
    landing.json("orders/a.json", order(1))
    warehouse.refresh(ORDERS_BRONZE)
    landing.json("orders/b.json", order(2))
    warehouse.refresh(ORDERS_BRONZE)
    for file in Path(warehouse.table(ORDERS_BRONZE).checkpoint, "commits").glob("*1*"):
        file.unlink()

    assert_rows(
        operations.list_pending_files(warehouse, [ORDERS_BRONZE]),
        ["b.json"],
        "file_name",
    )
    warehouse.refresh(ORDERS_SILVER)
    assert_rows(warehouse.read(ORDERS_SILVER), [1, 2], "order_id")
    assert_rows(warehouse.pending_files(ORDERS_BRONZE), [])
    assert warehouse.table(ORDERS_BRONZE).row_count() == 2


def test_row_counts_use_running_totals_unless_stale(warehouse, landing, monkeypatch):
    table = warehouse.table(ORDERS_BRONZE)
    landing.json("orders/a.json", order(1), order(2))
    warehouse.refresh(ORDERS_BRONZE)
    Path(table.folder, "totals/00000000.json").unlink()
    assert table.row_count() == 2
    landing.json("orders/b.json", order(3))
    warehouse.refresh(ORDERS_BRONZE)
    monkeypatch.delattr(type(table), "read")
    assert_rows(warehouse.row_counts([ORDERS_BRONZE]), [3], "row_count")


def test_committed_batches_are_logged_despite_small_progress_buffer_and_later_failure(
    spark, warehouse, landing
):
    warehouse.batch_bytes = 1
    for order_id in range(6):
        record = order(
            order_id, notifications="maybe", customer_id=7 if order_id < 5 else None
        )
        os.utime(
            landing.json(f"orders/{order_id}.json", record),
            (1000 + order_id, 1000 + order_id),
        )
    with settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    ), pytest.raises(RuleViolation):
        warehouse.refresh(ORDERS_SILVER)

    events_df = warehouse.event_log.read()
    event_counts_df = (
        events_df.filter("event IN ('batch', 'failed')")
        .groupBy("table_name", "event")
        .count()
    )
    assert_rows(
        event_counts_df,
        [
            ("orders_bronze", "batch", 6),
            ("orders_silver", "batch", 5),
            ("orders_silver", "failed", 1),
        ],
    )
    assert_rows(
        events_df.filter("rule = 'valid_notifications'"), [1] * 5, "failed_rows"
    )


def test_files_are_loaded_regardless_of_modification_time(warehouse, landing):
    def land_files():
        yield landing.json("orders/new.json", order(1))
        yield os.utime(
            landing.json("orders/old.json", order(2), order(3)), (1000, 1000)
        )
        yield None

    assert_rows(
        operations.measure_growth_by_run(warehouse, ORDERS_BRONZE, land_files()),
        [(1, 1, 1), (2, 2, 3), (3, 0, 3)],
    )


def test_backlog_is_committed_in_batches_and_loaded_files_are_tracked(
    spark, warehouse, landing
):
    for order_id in range(12):
        landing.json(f"orders/{order_id} a+b%.json", order(order_id))
    batched_warehouse = Warehouse(
        spark, warehouse.root, warehouse.landing_root, batch_bytes=1
    )
    assert len(batched_warehouse.refresh(ORDERS_BRONZE)[ORDERS_BRONZE.name]) == 12
    assert_rows(
        batched_warehouse.table(ORDERS_BRONZE).loaded_files(), range(12), "batch_id"
    )
    assert_rows(batched_warehouse.pending_files(ORDERS_BRONZE), [])


def test_fail_rule_aborts_batch_and_blocks_only_downstream_tables(warehouse, landing):
    landing.json("orders/a.json", order(1))
    warehouse.refresh(ORDERS_BY_DATE)
    landing.json("orders/b.json", order(2))
    landing.json("orders/c.json", order(3, time="too early", customer_id=None))
    landing.json("customers/a.json", customer(7, 100))
    with pytest.raises(RuleViolation, match="valid_id"):
        warehouse.refresh(ORDERS_BY_DATE, CUSTOMERS_BRONZE_RAW)

    counts_df = warehouse.row_counts(
        [ORDERS_BRONZE, ORDERS_SILVER, CUSTOMERS_BRONZE_RAW, CUSTOMERS_CURRENT]
    )
    expected = [
        ("orders_bronze", 3),
        ("orders_silver", 1),
        ("customers_bronze_raw", 1),
        ("customers_current", 0),
    ]
    assert_rows(counts_df.drop("layer"), expected)
    assert_rows(
        warehouse.event_log.read().filter("error LIKE '%valid_id%'"),
        ["orders_silver"],
        "table_name",
    )


def test_quarantine_unblocks_table_and_later_refreshes_still_enforce_fail_rules(
    warehouse, landing
):
    landing.json(
        "orders/a.json",
        order(1),
        order(2, customer_id=None),
        order(2, customer_id=None),
    )
    warehouse.refresh_or_quarantine(ORDERS_SILVER)
    warehouse.refresh(ORDERS_BY_DATE)
    assert_rows(
        operations.reconcile(warehouse, [ORDERS_SILVER]), [("orders_silver", 1, 0, 0)]
    )

    landing.json("orders/b.json", order(3), order(4, time=None, customer_id=None))
    with pytest.raises(RuleViolation):
        warehouse.refresh(ORDERS_SILVER)
    landing.json("orders/c.json", order(5), order(6, customer_id=None))
    for full_refresh in (False, True):
        warehouse.refresh_or_quarantine(ORDERS_SILVER, full=full_refresh)
        assert_rows(warehouse.read(ORDERS_SILVER), [1, 3, 5], "order_id")
        assert_rows(warehouse.read(ORDERS_QUARANTINE), [2, 2, 4, 6], "order_id")


def test_selective_refresh_skips_upstream_tables(warehouse, landing):
    landing.json("orders/a.json", order(1))
    warehouse.refresh(ORDERS_BRONZE)
    landing.json("orders/b.json", order(2))
    assert list(warehouse.refresh(ORDERS_BY_DATE, ORDERS_SILVER, alone=True)) == [
        "orders_silver",
        "orders_by_date",
    ]
    assert_rows(warehouse.read(ORDERS_BY_DATE), [1], "total_daily_orders")


def test_full_refresh_preserves_protected_tables_and_incremental_refresh_resumes(
    warehouse, landing
):
    expiring_files = [
        landing.json("orders/a.json", order(1)),
        landing.json("customers/a.json", customer(1, 100)),
    ]
    landing.json("customers/b.json", customer(2, 100))
    warehouse.refresh(ORDERS_BY_DATE, CUSTOMERS_CURRENT)
    for file in expiring_files:
        file.unlink()

    report_df = operations.run_full_refresh(
        warehouse, [ORDERS_BRONZE, ORDERS_SILVER, CUSTOMERS_BRONZE_CLEAN]
    )
    expected = [
        ("orders_bronze", True, 1, 1),
        ("orders_silver", False, 1, 1),
        ("customers_bronze_clean", False, 2, 1),
    ]
    assert_rows(report_df, expected)

    landing.json("orders/c.json", order(3))
    landing.json("customers/c.json", customer(3, 100))
    warehouse.refresh(ORDERS_BY_DATE, CUSTOMERS_CURRENT)
    assert_rows(warehouse.read(ORDERS_BY_DATE), [2], "total_daily_orders")
    assert_rows(warehouse.read(CUSTOMERS_CURRENT), [2, 3], "customer_id")


def test_failed_full_refresh_preserves_existing_data(warehouse, landing):
    landing.json("orders/a.json", order(1))
    warehouse.refresh(ORDERS_SILVER)
    strict_dataset = replace(
        ORDERS_SILVER, rules=[replace(ORDERS_SILVER.rules[-1], condition="false")]
    )
    with pytest.raises(RuleViolation):
        warehouse.refresh(strict_dataset, full=True)
    assert_rows(warehouse.read(ORDERS_SILVER), [1], "order_id")


def test_reconcile_detects_stale_tables_and_rule_changes(warehouse, landing):
    landing.json(
        "orders/a.json", order(1), order(2, time=None), order(3, notifications="N")
    )
    landing.json(
        "customers/a.json",
        customer(1, 100),
        customer(1, 200),
        customer(2, 100, "DELETE"),
    )
    warehouse.refresh(ORDERS_BY_DATE, CUSTOMERS_CURRENT)
    landing.json("orders/b.json", order(4), order(5, store_region=None))
    warehouse.refresh(ORDERS_SILVER)

    reconciliation_df = operations.reconcile(
        warehouse, [ORDERS_SILVER, ORDERS_BY_DATE, CUSTOMERS_CURRENT, CUSTOMERS_HISTORY]
    )
    expected_in_sync = [("orders_silver", 4, 0, 0), ("customers_current", 1, 0, 0)]
    assert_rows(
        reconciliation_df,
        [
            *expected_in_sync,
            ("orders_by_date", 1, 2, 1),
            ("customers_history", 0, 2, 0),
        ],
    )
    strict_dataset = replace(
        ORDERS_SILVER, rules=[Rule("wants_news", "notifications = 'Y'", Action.DROP)]
    )
    assert_rows(
        operations.reconcile(warehouse, [strict_dataset]), [("orders_silver", 4, 1, 1)]
    )


def test_retried_tasks_write_and_count_each_row_exactly_once(warehouse, landing):
    @udf("bigint")
    def fail_on_first_attempt(order_id):
        if order_id % 2 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return order_id

    def inject_task_failure(df):
        return df.withColumn("order_id", fail_on_first_attempt("order_id"))

    flaky_dataset = replace(
        ORDERS_SILVER, select=lambda df: inject_task_failure(ORDERS_SILVER.select(df))
    )
    view = MaterializedView(
        layer="gold",
        name="copied",
        comment="",
        inputs=[flaky_dataset],
        query=inject_task_failure,
    )
    landing.json(
        "orders/a.json", order(1, notifications=None), order(2), order(3, time=None)
    )
    landing.json("orders/b.json", order(5), order(6, notifications=None))
    batches = warehouse.refresh(view)

    assert_rows(warehouse.read(view), [1, 2, 5, 6], "order_id")
    (batch,) = batches[flaky_dataset.name]
    assert (
        batch.rows_added,
        batch.violations["valid_notifications"],
        warehouse.table(view).row_count(),
    ) == (4, 2, 4)


def test_event_log_records_batches_files_violations_and_retries(warehouse, landing):
    transient_errors = [OSError("storage is away")]

    def fail_once(orders_df):
        if transient_errors:
            raise transient_errors.pop()
        return orders_df

    view = MaterializedView(
        layer="gold", name="shaky", comment="", inputs=[ORDERS_SILVER], query=fail_once
    )
    landing.json(
        "orders/a.json",
        order(1, notifications="maybe"),
        order(2, time=None, notifications=None),
    )
    landing.json("orders/b.json", order(3))
    warehouse.attempts = 2
    warehouse.refresh(view)
    warehouse.refresh(view)

    events_df = operations.get_refresh_events(warehouse, [ORDERS_BRONZE])
    batches = [
        ("orders_bronze", 2, 3, 3),
        ("orders_silver", None, 3, 2),
        ("shaky", None, None, 2),
    ]
    assert_rows(
        events_df.filter("event = 'batch'"),
        batches,
        "table_name",
        "files",
        "rows_read",
        "rows_added",
    )
    violations = [("valid_notifications", 2), ("valid_date", 1), ("valid_id", 0)]
    assert_rows(events_df.filter("event = 'rule'"), violations, "rule", "failed_rows")
    outcomes = [(1, "failed"), (2, "updated"), (1, "unchanged")]
    assert_rows(
        events_df.filter("table_name = 'shaky' AND event <> 'batch'"),
        outcomes,
        "attempt",
        "event",
    )


def test_refreshed_tables_are_queryable_by_name_and_exclude_tombstones(
    spark, warehouse, landing
):
    catalog = warehouse.catalog = Catalog(spark, f"test_{unique_name()}_")
    warehouse.set_up()
    landing.json("customers/a.json", customer(1, 100), customer(2, 100))
    warehouse.refresh(CUSTOMERS_CURRENT)
    assert spark.table(catalog.name("bronze", "customers_bronze_raw")).count() == 2
    landing.json("customers/b.json", customer(1, 200, "DELETE"))
    warehouse.refresh(CUSTOMERS_CURRENT)

    assert spark.table(catalog.name("bronze", "customers_bronze_raw")).count() == 3
    assert_rows(
        spark.table(catalog.name("silver", "customers_current")), [2], "customer_id"
    )
    metadata = catalog.describe("silver", "customers_current")
    assert (metadata.comment, metadata.properties["quality"]) == (
        CUSTOMERS_CURRENT.comment,
        "silver",
    )


def test_published_scd2_history_has_one_row_per_version(spark, warehouse, landing):
    catalog = warehouse.catalog = Catalog(spark, f"test_{unique_name()}_")
    warehouse.set_up()
    for epoch in (100, 300, 200):
        landing.json(
            f"customers/{epoch}.json", customer(1, epoch), customer(2, epoch, "DELETE")
        )
        warehouse.refresh(CUSTOMERS_HISTORY)
    published_df = spark.table(catalog.name("silver", "customers_history"))
    assert published_df.columns == warehouse.read(CUSTOMERS_HISTORY).columns
    intervals_df = published_df.selectExpr(
        "unix_seconds(__START_AT)", "unix_seconds(__END_AT)"
    )
    assert_rows(intervals_df, [(100, 200), (200, 300), (300, None)])


def test_refresh_reads_from_attached_external_files(warehouse, landing):
    external_file = landing.parquet(
        "elsewhere/a.parquet", **{name: [value] for name, value in order(5).items()}
    )
    warehouse.attach(
        ORDERS_BRONZE, str(external_file.parent), ORDERS_BRONZE.feed.schema
    )
    assert list(warehouse.refresh(ORDERS_SILVER)) == ["orders_silver"]
    assert_rows(warehouse.read(ORDERS_SILVER), [5], "order_id")


def test_missing_landing_zone_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "nowhere")).refresh(
            ORDERS_BRONZE
        )


def test_event_log_counts_multipart_file_once(landing, warehouse):
    paths = [
        "a b.json/part-00000-x.json",
        "a b.json/part-00001-x.json",
        "east/c.json",
        "west/c.json",
        "part-1-x.json",
    ]
    for order_id, path in enumerate(paths):
        landing.json(f"orders/wave=1/{path}", order(order_id))
    landing.json(f"orders/wave=2/{paths[0]}", order(9))
    warehouse.refresh(ORDERS_BRONZE)
    batches_df = operations.get_refresh_events(warehouse, [ORDERS_BRONZE]).filter(
        "event = 'batch'"
    )
    assert_rows(batches_df, [(6, 5)], "rows_added", "files")
