"""Tests for reports and models: empty input, layer publishing and purging of deleted customers."""

import pytest
from tillstream import models, reports


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", [*reports.__all__, *models.__all__])
def test_empty_archive_returns_only_static_rows(spark, empty_archive, name):
    static_row_counts = {
        "rule_results": 10,
        "text_profiles": 12,
        "publish_order_layers": 3,
        "catalog_history": 1,
    }
    report = getattr(reports if name in reports.__all__ else models, name)
    assert len(report(spark, empty_archive).collect()) == static_row_counts.get(name, 0)


def test_layers_are_published_without_name_prefix(spark, awkward_archive):
    reports.publish_order_layers(spark, awkward_archive)
    assert all(
        map(spark.catalog.databaseExists, ["landing_zone", "bronze", "silver", "gold"])
    )
    assert not spark.table("gold.orders_by_date").isEmpty()


def test_purge_leaves_no_stale_data_files(spark, awkward_archive, tmp_path):
    purged_df = reports.purge_deleted_customers(spark, awkward_archive, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(purged_df.inputFiles())
