from pathlib import Path

import pytest

from tests.helpers import assert_rows, parse_timestamp, customer, event, order
from tillstream.plans import monitors
from tillstream.tables.versioned import VersionedTable


@pytest.fixture
def refresh_with_replay(warehouse):
    """Return a helper that refreshes a monitor, then replays its last micro-batch to simulate crash recovery."""

    def refresh(dataset):
        (batch,) = warehouse.refresh(dataset)[dataset.name]
        for file in Path(warehouse.table(dataset).folder, "checkpoint/commits").glob(
            f"*{batch.batch_id}*"
        ):
            file.unlink()
        assert [
            replayed.rows_added for replayed in warehouse.refresh(dataset)[dataset.name]
        ] == [0]
        return warehouse.read(dataset)

    return refresh


def test_late_arriving_orders_update_hourly_counts_exactly_once(
    warehouse, landing, refresh_with_replay
):
    landing.json(
        "orders/a.json", order(1), order(2, "2026-06-01T08:59:59", store_region=None)
    )
    warehouse.refresh(monitors.HOURLY_ORDERS)
    landing.json("orders/b.json", order(3, "2026-03-01T10:59:00", notifications=None))
    expected = [
        (parse_timestamp("2026-03-01T10:00"), "North", 2, 1),
        (parse_timestamp("2026-06-01T08:00"), None, 1, 1),
    ]
    assert_rows(refresh_with_replay(monitors.HOURLY_ORDERS), expected)


def test_each_terminal_event_falls_in_four_sliding_windows(warehouse, landing):
    landing.json(
        "status/a.json",
        event(1, "delivered", "2026-03-02T18:00:00"),
        event(2, "canceled", None),
    )
    warehouse.refresh(monitors.CANCELLATION_WINDOWS)
    landing.json(
        "status/b.json",
        event(None, "canceled", "2026-03-02T17:59:59"),
        event(3, "placed"),
    )
    warehouse.refresh(monitors.CANCELLATION_WINDOWS)
    result_df = warehouse.read(monitors.CANCELLATION_WINDOWS)
    windows_df = result_df.selectExpr(
        "date_format(window_start, 'd H')", "cancel_share"
    )
    assert_rows(
        windows_df,
        [("1 18", 1.0), ("2 0", 0.5), ("2 6", 0.5), ("2 12", 0.5), ("2 18", 0.0)],
    )


def test_deduplicates_events_across_timestamp_formats(
    warehouse, landing, as_if_large, refresh_with_replay
):
    landing.json(
        "status/a.json", event(1, "placed"), event(1, "placed"), event(None, None, None)
    )
    warehouse.refresh(monitors.DISTINCT_EVENTS)
    duplicate_with_tz_offset = event(1, "placed", "2026-03-02T07:00:00-03:00")
    landing.json(
        "status/b.json",
        duplicate_with_tz_offset,
        event(1, "Placed"),
        event(None, None, ""),
    )
    expected = [(1, "placed"), (1, "Placed"), (None, None)]
    assert_rows(
        refresh_with_replay(monitors.DISTINCT_EVENTS),
        expected,
        "order_id",
        "order_status",
    )


def test_streaming_join_buffers_unmatched_rows_and_recovers_from_crash_between_writes(
    warehouse, landing, monkeypatch
):
    def simulate_crash(_):
        raise OSError("cut off")

    landing.json("orders/a.json", order(1))
    landing.json(
        "status/a.json",
        event(2, "early", "2026-03-01T10:00:00"),
        event(2, "too early", "2026-03-01"),
    )
    warehouse.refresh(monitors.FIRST_WEEK_EVENTS)
    landing.json("orders/b.json", order(2))
    landing.json(
        "status/b.json",
        event(1, "late", "2026-03-08T10:00:00"),
        event(1, "too late", "2026-03-08T10:00:01"),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="cut off"):
        patch.setattr(VersionedTable, "read_last_append", simulate_crash)
        warehouse.refresh(monitors.FIRST_WEEK_EVENTS)
    warehouse.refresh(monitors.FIRST_WEEK_EVENTS)
    assert_rows(
        warehouse.read(monitors.FIRST_WEEK_EVENTS),
        [(2, "early"), (1, "late")],
        "order_id",
        "order_status",
    )


def test_latest_status_is_ranked_by_event_time_then_step(
    warehouse, landing, as_if_large, refresh_with_replay
):
    landing.json(
        "status/a.json",
        event(1, "on the way"),
        event(2, "canceled"),
        event(3, "placed"),
        event(4, "lost"),
    )
    warehouse.refresh(monitors.LATEST_STATUS)
    landing.json(
        "status/b.json", event(1, "delivered", "2026-03-01"), event(2, "delivered")
    )
    expected = [
        (1, "on the way", 2, True),
        (2, "canceled", 2, False),
        (3, "placed", 1, True),
    ]
    latest_df = refresh_with_replay(monitors.LATEST_STATUS)
    assert_rows(
        latest_df, expected, "order_id", "order_status", "event_count", "is_open"
    )


def test_alerts_fire_as_event_time_advances_and_are_retracted_by_late_events(
    warehouse, landing
):
    def ingest_and_read(file_stem, *events):
        landing.json(f"status/{file_stem}.json", *events)
        warehouse.refresh(monitors.OVERDUE_ORDERS)
        return warehouse.read(monitors.OVERDUE_ORDERS).select("order_id", "closed_at")

    landing.json("orders/a.json", order(1), order(2), order(None))
    assert_rows(ingest_and_read("a", event(None, "noise", "2026-03-04T09:59:59")), [])
    assert_rows(
        ingest_and_read("b", event(None, "noise", "2026-03-04T10:00:00")),
        [(1, None), (2, None)],
    )
    terminal_events = event(1, "delivered", "2026-03-04T10:00:00"), event(
        2, "canceled", "2026-03-04T10:00:01"
    )
    assert_rows(
        ingest_and_read("c", *terminal_events),
        [(2, parse_timestamp("2026-03-04T10:00:01"))],
    )


def test_notification_is_queued_once_even_if_email_changes(
    warehouse, landing, refresh_with_replay
):
    landing.json(
        "orders/a.json",
        order(1),
        order(1),
        order(2, notifications="N"),
        order(3, customer_id=8),
    )
    landing.json(
        "customers/a.json",
        customer(7, 100),
        customer(8, 100),
        customer(8, 200, "DELETE"),
    )
    landing.json(
        "status/a.json", *(event(order_id, "delivered") for order_id in (1, 1, 2, 3))
    )
    warehouse.refresh(monitors.NOTIFICATION_OUTBOX)
    landing.json("customers/b.json", customer(7, 300, email="new@mail.test"))
    landing.json("status/b.json", event(1, "delivered", None), event(1, "canceled"))
    expected = [
        (1, 7, "delivered", "ana@mail.test"),
        (1, 7, "canceled", "new@mail.test"),
    ]
    assert_rows(refresh_with_replay(monitors.NOTIFICATION_OUTBOX), expected)


def test_early_event_queues_one_notification_after_order_and_customer_arrive(
    warehouse, landing
):
    def ingest_and_read(path, *records):
        landing.json(path, *records)
        warehouse.refresh(monitors.NOTIFICATION_OUTBOX)
        return warehouse.read(monitors.NOTIFICATION_OUTBOX)

    assert_rows(
        ingest_and_read("status/a.json", event(1, "delivered"), event(2, "canceled")),
        [],
    )
    assert_rows(
        ingest_and_read("orders/a.json", order(1), order(2, notifications="N")), []
    )
    message = (1, 7, "delivered", "ana@mail.test")
    assert_rows(ingest_and_read("customers/a.json", customer(7, 100)), [message])
    assert_rows(ingest_and_read("status/b.json", event(1, "delivered")), [message])
    outbox = warehouse.table(monitors.NOTIFICATION_OUTBOX)
    assert VersionedTable(outbox.spark, f"{outbox.folder}/waiting").row_count() == 0
