"""End-to-end tests for the order, status, customer and employee jobs, from landing files to final tables."""

from datetime import date

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.helpers import (
    assert_rows,
    parse_timestamp,
    customer,
    event,
    order,
    get_executed_plan,
    settings,
    collect_tuples,
)
from tillstream.operators.cdc import END_AT, START_AT
from tillstream.operators.quality import RuleViolation
from tillstream.plans import (
    customers,
    employees,
    feeds,
    operations,
    orders,
    regions,
    status,
)
from tillstream.sources.files import read_files
from tillstream.sources.rescue import CORRUPT_RECORD, RESCUED_DATA

STAFF_HEADER = (
    "EmployeeID,FirstName,Country,Department,Salary,HireDate,Operation,ProcessDate"
)


def test_bronze_preserves_every_line_and_its_source_file(warehouse, landing):
    # The malformed line is synthetic test data.
    landing.text(
        "orders/first file.json",
        '{"order_id": 1, "store_region": ""}',
        '{"order_id": 2, "cust',
    )
    warehouse.refresh(orders.ORDERS_BRONZE)
    bronze_df = warehouse.read(orders.ORDERS_BRONZE).filter(
        "processing_time IS NOT NULL"
    )
    expected = [
        (1, "", None, "first file.json"),
        (None, None, '{"order_id": 2, "cust', "first file.json"),
    ]
    assert_rows(
        bronze_df, expected, "order_id", "store_region", CORRUPT_RECORD, "source_file"
    )


def test_bronze_rescues_new_fields_and_accepts_quoted_ids(warehouse, landing):
    landing.json("orders/a.json", order("1", customer_id="5", coupon="SPRING"))
    landing.text(
        "orders/b.json",
        r'{"order_id":2,"order_timestamp":"2026-03-01T10:00\u003a00","customer_id":7,"x":1}',
    )
    # The line with two objects is synthetic test data.
    landing.text(
        "status/a.json",
        '{"order_id": "1", "via": {"app": 2}}',
        '{"order_id": 2}{"order_id": 3}',
    )
    warehouse.refresh(orders.ORDERS_SILVER, status.STATUS_BRONZE)

    assert_rows(
        warehouse.read(orders.ORDERS_SILVER),
        [(1, 5), (2, 7)],
        "order_id",
        "customer_id",
    )
    assert_rows(
        warehouse.read(orders.ORDERS_BRONZE),
        ['{"coupon":"SPRING"}', '{"x":1}'],
        RESCUED_DATA,
    )
    expected = [
        (1, '{"via":{"app":2}}', None),
        (2, None, '{"order_id": 2}{"order_id": 3}'),
    ]
    assert_rows(
        warehouse.read(status.STATUS_BRONZE),
        expected,
        "order_id",
        RESCUED_DATA,
        CORRUPT_RECORD,
    )


def test_late_arriving_orders_are_counted_by_order_date(warehouse, landing):
    landing.json(
        "orders/a.json",
        order(1),
        order(2, "2026-01-01T00:00:00"),
        order(None, store_region=None),
    )
    warehouse.refresh(orders.ORDERS_BY_DATE)
    landing.json(
        "orders/b.json",
        order(1),
        order(3, "2026-03-01T22:00:00-03:00"),
        order(4, store_region=None),
    )
    warehouse.refresh(orders.ORDERS_BY_DATE)
    assert warehouse.refresh(orders.ORDERS_BY_DATE)["orders_by_date"] == []
    expected = [
        (date(2026, 3, 1), "North", 2),
        (date(2026, 3, 1), None, 2),
        (date(2026, 3, 2), "North", 1),
    ]
    assert_rows(warehouse.read(orders.ORDERS_BY_DATE), expected)


def test_events_join_to_orders_regardless_of_arrival_order(warehouse, landing):
    gold_tables = (status.CANCELLED_ORDERS, status.DELIVERED_ORDERS)
    landing.json("orders/a.json", order(1), order(None), order(9))
    early_event = event(2, "canceled", "2026-03-02T09:59:59")
    landing.json(
        "status/a.json", event(1, "placed"), early_event, event(None, "placed")
    )
    warehouse.refresh(*gold_tables)
    landing.json("orders/b.json", order(2), order(2), order(3))
    landing.json(
        "status/b.json",
        event(1, "delivered"),
        event(3, "delivered", "soon"),
        event(3, "cancelled"),
    )
    warehouse.refresh(*gold_tables)

    assert_rows(warehouse.read(status.FULL_ORDER_INFO), [1, 1, 2, 2, 3, 3], "order_id")
    assert_rows(
        warehouse.read(status.CANCELLED_ORDERS),
        [(2, 0), (2, 0)],
        "order_id",
        "days_to_cancel",
    )
    assert_rows(
        warehouse.read(status.DELIVERED_ORDERS),
        [(1, 1), (3, None)],
        "order_id",
        "days_to_delivery",
    )


def test_region_summary_reads_use_partition_pruning(warehouse, landing):
    region_names = [None, "", "North", "NORTH", "a/b"]
    landing.json(
        "orders/a.json",
        *(
            order(order_id, store_region=name)
            for order_id, name in enumerate(region_names)
        ),
    )
    landing.json(
        "status/a.json",
        *(event(order_id, None) for order_id in range(5)),
        event(0, "canceled"),
    )
    warehouse.refresh(regions.REGION_SUMMARY)

    summary_df = warehouse.read(regions.REGION_SUMMARY)
    assert len(summary_df.inputFiles()) == len(region_names)
    assert "PartitionFilters: [isnotnull" in get_executed_plan(
        regions.read_region_summary(summary_df, "North")
    )
    for name in region_names:
        region_df = regions.read_region_summary(summary_df, name)
        assert_rows(
            region_df,
            [(name, 1, name is None)],
            "store_region",
            "order_count",
            "canceled",
        )


@pytest.mark.parametrize("large", [False, True])
def test_region_summary_counts_each_order_once_across_refreshes(
    request, warehouse, landing, large
):
    def ingest_and_read(file_stem, new_orders, new_events):
        landing.json(f"orders/{file_stem}.json", *new_orders)
        landing.json(f"status/{file_stem}.json", *new_events)
        warehouse.refresh(regions.REGION_SUMMARY)
        return warehouse.read(regions.REGION_SUMMARY).select(
            "store_region", "order_count", "delivered", "canceled"
        )

    if large:
        request.getfixturevalue("as_if_large")
    initial_events = [
        event(1, "placed"),
        event(2, "delivered"),
        event(4, "canceled"),
        event(9, "delivered"),
    ]
    assert_rows(
        ingest_and_read("a", map(order, (1, 2, 3, 9)), initial_events),
        [("North", 3, 2, 0)],
    )
    later_orders = [order(2), order(2, store_region=None), order(4), order(None)]
    later_events = [
        event(1, "delivered"),
        event(2, "delivered"),
        event(None, "delivered"),
    ]
    assert_rows(
        ingest_and_read("b", later_orders, later_events),
        [("North", 4, 3, 1), (None, 1, 1, 0)],
    )
    assert_rows(
        ingest_and_read("c", [], [event(3, None), event(2, "canceled")]),
        [("North", 5, 3, 2), (None, 1, 1, 1)],
    )


def test_customer_cdc_applies_changes_in_event_time_order(warehouse, landing):
    tables = (customers.CUSTOMERS_CURRENT, customers.CUSTOMERS_HISTORY)
    landing.json(
        "customers/a.json",
        customer(1, 60, city="First"),
        customer(1, 180, city="Third"),
        customer(2, 120, "DELETE"),
    )
    warehouse.refresh(*tables)
    landing.json(
        "customers/b.json",
        customer(1, 120, city="Second"),
        customer(1, 240, city="Dropped", email="a+b@mail.test"),
        customer(2, 60, city="Gone"),
        customer(3, None, city=None, timestamp=60),
    )
    warehouse.refresh(*tables)

    expected_current = [(1, "Third", "a.json"), (3, None, "b.json")]
    assert_rows(
        warehouse.read(customers.CUSTOMERS_CURRENT),
        expected_current,
        "customer_id",
        "city",
        "source_file",
    )
    t1, t2, t3 = (parse_timestamp(f"1970-01-01T00:0{minute}") for minute in (1, 2, 3))
    city_versions = [("First", t1, t2), ("Second", t2, t3), ("Third", t3, None)]
    expected_history = [*city_versions, ("Gone", t1, t2), (None, t1, None)]
    assert_rows(
        warehouse.read(customers.CUSTOMERS_HISTORY),
        expected_history,
        "city",
        START_AT,
        END_AT,
    )


def test_late_change_does_not_rewrite_earlier_closed_versions(warehouse, landing):
    history = customers.CUSTOMERS_HISTORY

    def ingest_and_get_files(*days):
        landing.json(
            f"customers/{days[0]}.json",
            *(customer(1, day * 86_400, city=f"day {day}") for day in days),
        )
        warehouse.refresh(history)
        return dict(
            collect_tuples(warehouse.read(history).select("city", input_file_name()))
        )

    def get_unchanged_versions(before, after):
        return {city for city, file in before.items() if after[city] == file}

    initial = ingest_and_get_files(0, 100, 200)
    on_time = ingest_and_get_files(300)
    late = ingest_and_get_files(150)
    assert get_unchanged_versions(initial, on_time) == {"day 0", "day 100"}
    assert get_unchanged_versions(on_time, late) == {"day 0"}
    assert_rows(
        operations.reconcile(warehouse, [history]), [("customers_history", 5, 0, 0)]
    )
    assert (
        warehouse.table(history).row_count() == 5
        and len(warehouse.unused_paths(history)) == 4
    )


def test_new_customer_fields_are_rescued_in_bronze_and_excluded_from_current_table(
    warehouse, landing
):
    landing.json("customers/a b.json", customer(1, 60, tier="gold"), customer(2, 60))
    warehouse.refresh(customers.CUSTOMERS_CURRENT)
    assert RESCUED_DATA not in warehouse.read(customers.CUSTOMERS_CURRENT).columns

    # The malformed lines are synthetic test data.
    malformed = ['{"customer_id": 3, "change_epoch": "noon"}', '{"customer_id": 4, "na']
    landing.text("customers/c.json", "", *malformed)
    warehouse.refresh(customers.CUSTOMERS_BRONZE_RAW)
    valid_rows = [(1, '{"tier":"gold"}', None, "a b.json"), (2, None, None, "a b.json")]
    expected = [
        *valid_rows,
        (3, None, malformed[0], "c.json"),
        (None, None, malformed[1], "c.json"),
    ]
    bronze_df = warehouse.read(customers.CUSTOMERS_BRONZE_RAW)
    assert_rows(
        bronze_df, expected, "customer_id", RESCUED_DATA, CORRUPT_RECORD, "source_file"
    )


def test_employee_cdc_applies_csv_changes(warehouse, landing):
    landing.text(
        "employees/1.csv",
        STAFF_HEADER,
        "1,Ana,xa,Tills,100,2020-01-01,insert,2026-03-01",
        '2," Bo, ""B""\nJr ",ñb,"",200,2020-01-01,insert,2026-03-01',
        ",Nobody,xa,Tills,1,2020-01-01,insert,2026-03-01",
    )
    warehouse.refresh(employees.CURRENT_EMPLOYEES)
    landing.text(
        "employees/2.csv",
        STAFF_HEADER,
        "1,,,,,,delete,2026-03-02",
        "3,,,,,,DELETE,2026-03-02",
    )
    warehouse.refresh(employees.CURRENT_EMPLOYEES)
    expected = [
        (2, ' Bo, "B"\nJr ', "ÑB", None, 200, date(2020, 1, 1), date(2026, 3, 1)),
        (3, None, None, None, None, None, date(2026, 3, 2)),
    ]
    assert_rows(warehouse.read(employees.CURRENT_EMPLOYEES), expected)


def test_csv_columns_are_mapped_by_header_without_data_loss(warehouse, landing):
    landing.text(
        "employees/1.csv", STAFF_HEADER, "1,Ana,xa,Sales,100,,insert,2026-03-01"
    )
    # The invalid values and malformed lines are synthetic test data.
    drifted = [
        "department,country,desk,employee_id,salary,,SALARY",
        "Sales,xb,007,2,much,x,9",
        " ",
        "Sales,xc",
    ]
    landing.text("employees/2 [b]+%.csv", "", *drifted)
    landing.text("employees/3.csv", "")
    warehouse.refresh(employees.EMPLOYEES_RAW_BRONZE)
    expected = [
        (1, "xa", "Sales", 100, None, None),
        (
            2,
            "xb",
            "Sales",
            None,
            '{"desk":"007","salary":"much","_c5":"x","SALARY":"9"}',
            None,
        ),
        (None, None, None, None, None, "Sales,xc"),
    ]
    bronze_df = warehouse.read(employees.EMPLOYEES_RAW_BRONZE)
    assert_rows(
        bronze_df,
        expected,
        "employee_id",
        "country",
        "department",
        "salary",
        RESCUED_DATA,
        CORRUPT_RECORD,
    )


def test_csv_without_multiline_fields_is_split_across_partitions(spark, landing):
    file = landing.text(
        "employees/1.csv",
        "first_name,employee_id",
        *(f'"A, B",{i}' for i in range(900)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_files(spark, feeds.EMPLOYEES, [str(file)])
        employee_ids, partition_ids = zip(
            *collect_tuples(df.select("employee_id", spark_partition_id()))
        )
    assert sorted(employee_ids) == list(range(900)) and len(set(partition_ids)) > 3


def test_undated_change_fails_employee_refresh_until_quarantined(warehouse, landing):
    landing.text(
        "employees/1.csv",
        STAFF_HEADER,
        "1,Ana,,,,,insert,2026-03-01",
        "2,Bo,,,,,insert,soon",
    )
    with pytest.raises(RuleViolation, match="process_date_is_set"):
        warehouse.refresh(employees.CURRENT_EMPLOYEES)
    for dataset in (employees.CURRENT_EMPLOYEES, employees.EMPLOYEES_HISTORY):
        warehouse.refresh_or_quarantine(dataset)
        assert_rows(warehouse.read(dataset), [1], "employee_id")
    assert_rows(warehouse.read(employees.EMPLOYEES_UNDATED), [2], "employee_id")
