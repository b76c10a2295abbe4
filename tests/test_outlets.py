"""Tests for schema drift in the outlet feeds. The malformed lines are synthetic test data."""

import itertools
import json

import pyarrow as pa
import pytest

from tests.helpers import assert_rows, parse_timestamp, event, order
from tillstream.cli import main
from tillstream.plans import backfill, outlet_staff, outlets
from tillstream.streaming.schemas import MAX_COLUMNS, get_dead_letter_table


@pytest.fixture
def deliver(landing):
    """Return a helper that lands a wave of order lines (strings or records) and returns the wave number."""
    id_counter = itertools.count()

    def write_wave(wave, *lines):
        raw_lines = [
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ]
        waves = pa.array([wave] * len(raw_lines), pa.int32())
        line_ids = [next(id_counter) for _ in raw_lines]
        landing.parquet(
            f"outlet_orders/{wave}.parquet",
            line_id=line_ids,
            wave=waves,
            raw_text=raw_lines,
        )
        return wave

    return write_wave


def test_initial_schema_is_preserved_and_drift_is_rescued(warehouse, landing, capsys):
    landing.text("outlet_status/wave=1/a.json", '{"id": 1, "ID": "x"}', "")
    warehouse.refresh(outlets.OUTLET_STATUS_BRONZE)
    drifted = [
        '{"id": [2]}',
        '{"id": "3", "via": {"app": 1}}',
        '{"note": null}',
        "oops",
    ]
    landing.text("outlet_status/wave=2/a.json", *drifted)
    warehouse.refresh(outlets.OUTLET_STATUS_BRONZE)

    rescued = [
        (None, '{"id":[2]}'),
        (3, '{"via":{"app":1}}'),
        (None, '{"_corrupt_record":"oops"}'),
    ]
    expected = [(1, None), (None, None), *rescued]
    assert_rows(
        warehouse.read(outlets.OUTLET_STATUS_BRONZE), expected, "id_", "rescued_data"
    )
    assert_rows(
        outlets.drift_by_wave(warehouse), [(1, "ID,id", 1, 0, 0), (2, "ID,id", 4, 1, 1)]
    )
    assert main(["drift", "outlet_status_bronze", "--warehouse", warehouse.root]) == 0
    assert "ID,id" in capsys.readouterr().out


def test_schema_evolution_adds_column_for_each_new_field(warehouse, deliver):
    deliver(1, {"Id": 1}, "cut o")
    warehouse.refresh(outlets.OUTLET_ORDERS_BRONZE)
    deliver(2, {"id": "2", "wave": [1], "a.b": None}, {"ID": True}, {})
    warehouse.refresh(outlets.OUTLET_ORDERS_BRONZE)

    table = warehouse.table(outlets.OUTLET_ORDERS_BRONZE)
    expected = [(1, "1", None), (2, "2", "[1]"), (2, "true", None), (2, None, None)]
    assert_rows(table.read(), expected, "wave", "id", "wave_")
    assert_rows(get_dead_letter_table(table).read(), ["cut o"], "raw_text")
    assert_rows(
        outlets.column_origins(warehouse),
        [("id", 1, 3, 4), ("wave", 2, 1, 4), ("a.b", 2, 0, 4)],
    )


@pytest.mark.parametrize(
    "dataset", [outlets.OUTLET_ORDERS_BRONZE, outlets.OUTLET_STATUS_BRONZE]
)
def test_fields_over_column_limit_are_rescued_without_blocking_stream(
    warehouse, landing, deliver, dataset
):
    wide_record = {f"f{i}": "x" for i in range(6000)}
    for wave, lines in enumerate(
        [[{"id": "1"}, {"id": "2", **wide_record}], [{"id": "3", "more": "y"}]]
    ):
        deliver(wave, *lines)
        landing.json(f"outlet_status/{wave}.json", *lines)
        warehouse.refresh(dataset)

    rows_by_id = {
        row["id"]: row for row in warehouse.read(dataset).toArrow().to_pylist()
    }
    rescued = json.loads(rows_by_id["2"]["rescued_data"])
    assert (
        len(rescued) == 6001 - MAX_COLUMNS
        and (rows_by_id["2"] | rescued).items() >= wide_record.items()
    )
    assert (rows_by_id["1"]["rescued_data"], rows_by_id["3"]["rescued_data"]) == (
        None,
        '{"more":"y"}',
    )


def test_backfills_added_fields_as_typed_columns_after_source_files_expire(
    warehouse, landing
):
    valid = {
        "channel": "app",
        "gift": True,
        "score": 2,
        "device": {"kind": "till"},
        "tags": ["a", "b"],
    }
    type_mismatches = {
        "channel": 1,
        "gift": "true",
        "score": "2",
        "device": "till",
        "tags": ["a", None],
    }
    files = [
        landing.json(
            "orders/a.json",
            order("1", **valid),
            order(2, None, customer_id=[7], **type_mismatches),
        ),
        landing.text(
            "status/a.json",
            json.dumps(event(3, "placed") | {"customer_id": "9", "tags": []}),
            "cut o",
            "[]",
        ),
    ]
    warehouse.refresh(*backfill.ADDED_FIELDS.upstream)
    for file in files:
        file.unlink()
    warehouse.refresh(backfill.ADDED_FIELDS, full=True)
    expected = [
        (
            "orders",
            1,
            7,
            parse_timestamp("2026-03-01T10:00"),
            "app",
            True,
            2.0,
            "till",
            "a,b",
        ),
        ("orders", 2, *[None] * 7),
        ("status", 3, 9, parse_timestamp("2026-03-02T10:00"), *[None] * 4, ""),
    ]
    assert_rows(warehouse.read(backfill.ADDED_FIELDS).drop("source_file"), expected)


def test_outlet_staff_preserves_added_columns_regardless_of_column_order(
    warehouse, landing
):
    initial_lines = [
        "employee_id,country,process_date,a1,a",
        "1,xa,2026-03-01,x,y",
        '2,"cut o',
        "3,xb,2026-03-01,,",
    ]
    landing.text("outlet_staff/1.csv", *initial_lines)
    warehouse.refresh(outlet_staff.OUTLET_STAFF_CURRENT)
    later_lines = [
        "process_date,salary,operation,employee_id",
        "2026-03-01,,delete,3",
        "soon,,,1",
        "2026-03-02,much,,4",
    ]
    landing.text("outlet_staff/2.csv", *later_lines)
    (batch,) = warehouse.refresh(outlet_staff.OUTLET_STAFF_CURRENT)[
        "outlet_staff_clean"
    ]

    assert batch.violations == {"valid_emp_id": 0, "valid_process_date": 1}
    staff_df = warehouse.read(outlet_staff.OUTLET_STAFF_CURRENT)
    assert_rows(
        staff_df,
        [(1, "XA", "a=y;a1=x"), (4, None, None)],
        "employee_id",
        "country",
        "added_values",
    )


def test_publishing_stops_at_first_wave_that_violates_fail_rule(warehouse, deliver):
    waves = {
        1: [order(1), order(2, time=None), " "],
        2: [order(3), order(4, None, customer_id="x")],
        3: [order(5)],
    }
    report_df = outlets.publish_until_failure(
        warehouse, (deliver(wave, *lines) for wave, lines in waves.items())
    )
    assert_rows(
        report_df,
        [(1, "published", 2, 0, 1), (2, "failed", 2, 1, 0), (3, "not_run", 1, 0, 0)],
    )


def test_invalid_rows_are_quarantined_and_valid_rows_are_published_once(
    warehouse, deliver
):
    for wave, lines in enumerate(
        [
            [order(1)],
            [order(2), "cut o"],
            [order(3, customer_id=None), order(4), order(4)],
        ]
    ):
        deliver(wave, *lines)
        warehouse.refresh_or_quarantine(outlets.OUTLET_ORDERS_SILVER)
    assert_rows(warehouse.read(outlets.OUTLET_ORDERS_SILVER), [1, 2, 4, 4], "order_id")
    assert_rows(warehouse.read(outlets.OUTLET_ORDERS_QUARANTINE), [1, 2], "wave")
    assert warehouse.event_log.read().filter("event = 'failed'").count() == 2
