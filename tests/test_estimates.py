"""Check the approximate reports against exact results."""

import math

import pytest

from tests.helpers import run_sql, collect_tuples
from tillstream import reports
from tillstream.reports.audits_sql import EXACT_ID_COUNTS
from tillstream.reports.fulfilment_sql import SORTED_DELIVERY_HOURS
from tillstream.reports.sales_sql import EXACT_ACTIVE_CUSTOMERS


def test_approx_distinct_customers_are_within_five_percent(spark, archive):
    exact = {
        row[:3]: row[3:]
        for row in collect_tuples(run_sql(archive, EXACT_ACTIVE_CUSTOMERS))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(reports.approx_active_customers(spark, archive))
    }
    assert actual == {
        group: (orders, pytest.approx(customers, rel=0.05, abs=2))
        for group, (orders, customers) in exact.items()
    }


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, archive):
    exact = dict(collect_tuples(run_sql(archive, SORTED_DELIVERY_HOURS)))
    actual = collect_tuples(reports.approx_delivery_percentiles(spark, archive))
    assert {row[:2] for row in actual} == {
        (region, len(hours)) for region, hours in exact.items()
    }
    for region, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lo = max(math.floor((quantile - 0.005) * count), 1)
            hi = min(math.ceil((quantile + 0.005) * count), count)
            assert exact[region][lo - 1] <= estimate <= exact[region][hi - 1]


def test_hot_ids_includes_all_frequent_ids_and_excludes_rare_ids(spark, archive):
    exact = {
        row[:2]: row[2:] for row in collect_tuples(run_sql(archive, EXACT_ID_COUNTS))
    }
    actual = {
        row[:2]: row[2:] for row in collect_tuples(reports.hot_ids(spark, archive))
    }
    assert (
        actual.keys()
        >= {
            key
            for key, (row_count, total) in exact.items()
            if row_count >= 0.01 * total
        }
        != set()
    )
    for key, counts in actual.items():
        row_count, total = exact[key]
        assert row_count >= 0.005 * total
        assert counts == (pytest.approx(row_count, abs=0.005 * total), total)
