"""Tests for reprocessing quarantined changes and purging deleted customers. All personal data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, customer
from tillstream.cli import main
from tillstream.plans import customers, operations
from tillstream.plans.customer_care import reprocess_quarantined_changes
from tillstream.tables.versioned import VersionedTable

TABLES = (
    customers.CUSTOMERS_CURRENT,
    customers.CUSTOMERS_HISTORY,
    customers.CUSTOMERS_DROPPED,
)
PADDED_EMAIL = " bo@mail.test  "


def test_reprocessing_applies_repaired_changes_exactly_once_after_failure(
    warehouse, landing, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("cut off")

    landing.json(
        "customers/a.json",
        *(
            customer(1, 100),
            customer(1, 200, email=PADDED_EMAIL),
            customer(1, 200, email=PADDED_EMAIL),
        ),
        *(customer(2, 300), customer(2, 200, email=PADDED_EMAIL)),
        *(customer(3, 200, "DELETE"), customer(3, 200, email=PADDED_EMAIL)),
        *(
            customer(4, 100, None, email=PADDED_EMAIL),
            customer(5, 100, email="\tbo@mail.test"),
        ),
    )
    warehouse.refresh(*TABLES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", simulate_crash)
        reprocess_quarantined_changes(warehouse)
    landing.json("customers/b.json", customer(6, 100, email=PADDED_EMAIL))
    warehouse.refresh(*TABLES)

    result = reprocess_quarantined_changes(warehouse)
    assert (result.released_rows, result.remaining_rows) == (5, 2)
    expected = [
        (1, "bo@mail.test", False),
        (2, "ana@mail.test", False),
        (6, "bo@mail.test", True),
    ]
    assert_rows(result.customers, expected, "customer_id", "email", "recovered")
    expected_quarantined = [
        (PADDED_EMAIL, "valid_email,valid_operation"),
        ("\tbo@mail.test", "valid_email"),
    ]
    assert_rows(
        warehouse.read(customers.CUSTOMERS_DROPPED),
        expected_quarantined,
        "email",
        "broken_rules",
    )
    assert_rows(
        operations.reconcile(warehouse, TABLES[:2]),
        [(0, 0)] * 2,
        "missing_rows",
        "surplus_rows",
    )

    positions = list(map(warehouse.position, TABLES))
    assert main(["release-customers", "--warehouse", warehouse.root]) == 0
    assert list(map(warehouse.position, TABLES)) == positions


def test_purge_removes_pii_from_all_tables_and_versions_and_streams_resume(
    warehouse, landing, capsys
):
    pii_fields = {"name": "Forget Me", "nickname": "Forget Me"}
    landing.json(
        "customers/a.json",
        customer(1, 100, **pii_fields),
        customer(1, 150, email="bad", **pii_fields),
        customer(2, 100),
    )
    warehouse.refresh(*TABLES)
    landing.json(
        "customers/b.json", customer(1, 200, "DELETE"), customer(2, 50, "DELETE")
    )
    warehouse.refresh(*TABLES)
    assert main(["purge-customers", "--warehouse", warehouse.root]) == 0

    unreferenced_paths = capsys.readouterr().out.splitlines()
    active_files = [
        file
        for file in Path(warehouse.root).rglob("*.parquet")
        if not any(map(file.is_relative_to, unreferenced_paths))
    ]
    assert active_files and not any(
        "Forget Me" in str(pq.ParquetFile(file).read().to_pylist())
        for file in active_files
    )
    with pytest.raises(LookupError):
        warehouse.table(customers.CUSTOMERS_BRONZE_RAW).read(0)

    landing.json("customers/c.json", customer(3, 100))
    warehouse.refresh(*TABLES)
    assert_rows(
        warehouse.read(customers.CUSTOMERS_BRONZE_RAW),
        [1, 1, 1, 2, 2, 3],
        "customer_id",
    )
    assert_rows(
        warehouse.read(customers.CUSTOMERS_BRONZE_CLEAN), [1, 2, 2, 3], "customer_id"
    )
    assert_rows(
        warehouse.read(customers.CUSTOMERS_HISTORY),
        [(2, "Ana"), (3, "Ana")],
        "customer_id",
        "name",
    )
