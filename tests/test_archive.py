"""Tests for reports that use a live warehouse's raw tables as the archive."""

import os

import pytest

from tests.helpers import assert_rows, parse_timestamp, event, order
from tillstream import reports
from tillstream.plans.orders import ORDERS_BRONZE
from tillstream.plans.products import PRODUCTS_STREAM_LOAD
from tillstream.plans.status import STATUS_BRONZE
from tillstream.reports.archive import DELIVERY_COLUMNS, Archive


def test_records_include_source_file_metadata(spark, warehouse, landing):
    os.utime(landing.json("orders/loose.json", order(1)), (60, 60))
    os.utime(landing.json("orders/wave=2/a b.json", order(2)), (120, 120))
    warehouse.refresh(ORDERS_BRONZE)
    expected = [
        (1, 0, "loose.json", parse_timestamp("1970-01-01T00:01")),
        (2, 2, "a b.json", parse_timestamp("1970-01-01T00:02")),
    ]
    assert_rows(
        Archive(spark, warehouse.root).table("order_feed"),
        expected,
        "order_id",
        *DELIVERY_COLUMNS
    )


def test_reports_read_raw_tables(spark, warehouse, landing):
    landing.json("orders/a.json", order(1), order(1), order(2))
    landing.json("status/a.json", event(1, "placed"), event(1, "delivered"))
    # These files omit most product columns, so those columns are read as null.
    landing.parquet("products/wave=1/a.parquet", product_id=[7], price=[2.0])
    landing.parquet("products/wave=2/a.parquet", product_id=[7], price=[3.0])
    warehouse.refresh(ORDERS_BRONZE, STATUS_BRONZE, PRODUCTS_STREAM_LOAD)

    assert_rows(reports.duplicate_orders(spark, warehouse.root), [(1, 2, 1, 1, 2)])
    assert_rows(
        reports.product_price_changes(spark, warehouse.root), [(7, 2, 2.0, 3.0, 0.5)]
    )
    with pytest.raises(LookupError, match="customers_bronze_raw"):
        reports.orphan_keys(spark, warehouse.root)
