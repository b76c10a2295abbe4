from dataclasses import replace

import pytest

from tests.helpers import assert_rows
from tillstream.plans import products
from tillstream.plans.feeds import PRODUCTS
from tillstream.plans.operations import list_pending_files
from tillstream.plans.price_catalog import (
    PRODUCTS_CATALOG,
    BatchOutcome,
    update_catalog,
)
from tillstream.sources.files import list_wave_folders
from tillstream.sources.load_once import load_new_files
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import SchemaConflict

HEADER = "product_id,product_name,price,status"


@pytest.fixture
def table(warehouse):
    return warehouse.table(products.PRODUCTS_LOAD_ONCE)


@pytest.fixture
def folder(warehouse):
    return warehouse.landing_folder(PRODUCTS)


def test_full_load_overwrites_table_and_ignores_other_file_types(warehouse, landing):
    landing.parquet("products/a.parquet", product_id=[1, 1])
    landing.text("products/prices.csv", HEADER)
    products.rebuild_products(warehouse)
    landing.parquet("products/b.parquet", product_id=[None, 2])
    products.rebuild_products(warehouse)
    products_df = warehouse.read(products.PRODUCTS_FULL_LOAD)
    assert_rows(
        products_df.filter("ingestion_time IS NOT NULL"), [1, 1, None, 2], "product_id"
    )


def test_full_load_reports_preview_row_count_and_metadata(warehouse, landing):
    landing.parquet("products/a.parquet", product_id=list(range(50)))
    report = products.rebuild_products(warehouse)
    assert (
        len({row.product_id for row in report.preview} & set(range(50)))
        == len(report.preview)
        == 10
    )
    assert (report.row_count, report.description.comment) == (
        50,
        products.PRODUCTS_FULL_LOAD.comment,
    )
    assert report.description.schema.names == ["product_id", "ingestion_time"]


def test_incremental_load_reads_only_latest_version(
    table, folder, landing, monkeypatch
):
    for product_id in range(3):
        landing.parquet(f"products/{product_id}.parquet", product_id=[product_id])
        load_new_files(table, PRODUCTS, folder)
    original_read, versions_read = Journal.read, set()
    monkeypatch.setattr(
        Journal,
        "read",
        lambda journal, number: versions_read.add(number)
        or original_read(journal, number),
    )
    assert load_new_files(table, PRODUCTS, folder).total_rows == 3
    assert versions_read == {3}


def test_incremental_load_appends_only_new_files_from_any_folder(table, landing):
    first_dir = landing.parquet(
        "products/part-00000.parquet", product_id=list(range(50))
    ).parent
    second_dir = landing.parquet(
        "more products/part-00000.parquet", product_id=list(range(15))
    ).parent
    loads = [
        load_new_files(table, PRODUCTS, str(folder))
        for folder in (first_dir, second_dir, second_dir)
    ]
    assert [(load.rows_inserted, load.total_rows) for load in loads] == [
        (50, 50),
        (15, 65),
        (0, 65),
    ]


def test_empty_folder_creates_table_with_empty_schema(table, folder):
    assert load_new_files(table, PRODUCTS, folder).total_rows == 0
    assert table.position() == 1 and table.read().columns == []


def test_file_names_with_special_characters_load_once_within_files_per_version_limit(
    table, folder, landing
):
    for product_id, name in enumerate(["a b", "50%25", "a+b", "[x]", "{y,z}", "año#*"]):
        landing.parquet(f"products/{name}.parquet", product_id=[product_id])
    assert (
        load_new_files(table, replace(PRODUCTS, pattern="a?b.*"), folder).rows_inserted
        == 2
    )
    assert (
        len(load_new_files(table, PRODUCTS, folder, files_per_version=2).versions) == 2
    )
    assert load_new_files(table, PRODUCTS, folder).versions == []
    assert_rows(table.read(), range(6))


def test_load_interrupted_before_commit_reruns_without_duplicates(
    table, folder, landing, monkeypatch
):
    def fail_write(*_):
        raise OSError("cut off")

    table.create_if_missing()
    landing.parquet("products/a.parquet", product_id=[1, 2])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "write", fail_write)
        load_new_files(table, PRODUCTS, folder)
    assert load_new_files(table, PRODUCTS, folder).rows_inserted == 2
    assert_rows(table.read(), [1, 2])


def test_load_evolves_schema_and_leaves_file_with_type_conflict_pending(
    spark, warehouse, table, folder, landing
):
    landing.parquet("products/wave=1/a.parquet", product_id=[1])
    landing.parquet("products/wave=2/a.parquet", product_id=[2], description=["new"])
    schema_history_df = products.load_waves_tracking_schema(
        table, list_wave_folders(spark, folder).items()
    )
    expected = [("product_id", 1, 1), ("product_id", 2, 2), ("description", 2, 1)]
    assert_rows(schema_history_df, expected, "column_name", "wave", "filled_rows")

    conflicting_file = landing.parquet(
        "products/wave=3/a.parquet", product_id=["three"]
    )
    with pytest.raises(SchemaConflict):
        load_new_files(table, PRODUCTS, folder)
    pending_df = list_pending_files(warehouse, [products.PRODUCTS_LOAD_ONCE])
    assert_rows(
        pending_df, [("products", 3, "a.parquet", conflicting_file.stat().st_size)]
    )


def test_stream_ingests_each_file_once_and_evolves_schema(warehouse, landing):
    dataset = products.PRODUCTS_STREAM_LOAD
    assert warehouse.refresh(dataset) == {dataset.name: []}
    landing.parquet("products/wave=1/a b.parquet", product_id=[1])
    landing.text("products/wave=1/prices.csv", HEADER)
    warehouse.refresh(dataset)
    landing.parquet(
        "products/wave=2/a b.parquet",
        product_id=[2],
        description=["new"],
        file_name=["theirs"],
    )
    warehouse.refresh(dataset)
    assert warehouse.refresh(dataset) == {dataset.name: []}
    products_df = warehouse.read(dataset).drop("ingestion_time", "source_landed_at")
    assert_rows(
        products_df,
        [(1, "a b.parquet", 1, None, None), (2, "a b.parquet", 2, "new", "theirs")],
    )

    landing.parquet("products/wave=3/a b.parquet", product_id=["three"])
    with pytest.raises(SchemaConflict):
        warehouse.refresh(dataset)
    assert_rows(list_pending_files(warehouse, [dataset]), [3], "wave")


def test_stream_reports_rows_added_per_refresh(warehouse, landing):
    dataset = products.PRODUCTS_STREAM_LOAD
    rows_added = []
    for count in (50, 15, 15):
        landing.parquet(f"products/{count}.parquet", product_id=list(range(count)))
        rows_added.append(
            [batch.rows_added for batch in warehouse.refresh(dataset)[dataset.name]]
        )
    assert (rows_added, warehouse.read(dataset).count()) == ([[50], [15], []], 65)


def test_merge_reports_updated_deleted_and_inserted_counts(warehouse, landing):
    base_file = landing.text(
        "price_lists/base.csv",
        HEADER,
        *(f"{product_id},Thing,10,current" for product_id in range(1, 9)),
    )
    changes = ["2,,9,update", "5,,8,update", "7,,,delete", "9,A,1,new", "10,B,2,new"]
    update_catalog(
        warehouse,
        str(base_file),
        {1: str(landing.text("price_lists/1.csv", HEADER, *changes))},
    )
    version = warehouse.table(PRODUCTS_CATALOG).latest()
    assert (
        version.rows_updated,
        version.rows_deleted,
        version.rows_inserted,
        version.total_rows,
    ) == (2, 1, 2, 9)


def test_catalog_applies_valid_batches_once_and_rejects_conflicting_batches(
    warehouse, landing
):
    base_lines = ['1," A, ""b"" ",1.5,current', "2,B,2,current", "3,C,3,current"]
    base_file = landing.text("price_lists/base.csv", HEADER, *base_lines)
    batches = {
        1: landing.text(
            "price_lists/1.csv", HEADER, "1,Renamed,9,update", "2,,,delete"
        ),
        2: landing.text(
            "price_lists/2.csv", HEADER, "3,,4,update", "3,,5,update", "8,Lost,1,new"
        ),
        3: landing.text(
            "price_lists/3.csv", "status,price,product_name,product_id", "new,,007,"
        ),
    }
    paths = {batch_no: str(path) for batch_no, path in batches.items()}
    results = update_catalog(warehouse, str(base_file), paths)

    assert [result.batch_no for result in results if result.refusal] == [2]
    rerun_results = update_catalog(warehouse, None, paths)
    assert [result.outcome for result in rerun_results] == [
        BatchOutcome.SKIPPED,
        BatchOutcome.REFUSED,
        BatchOutcome.SKIPPED,
    ]
    expected = [
        (1, ' A, "b" ', 9.0, "update"),
        (3, "C", 3.0, "current"),
        (None, "007", None, "new"),
    ]
    assert_rows(warehouse.read(PRODUCTS_CATALOG), expected)

    landing.text("price_lists/2.csv", HEADER, "3,,5,update")
    batches[1].unlink()
    corrected_results = update_catalog(warehouse, None, paths)
    assert [result.outcome for result in corrected_results] == [
        BatchOutcome.SKIPPED,
        BatchOutcome.APPLIED,
        BatchOutcome.SKIPPED,
    ]
    assert_rows(warehouse.read(PRODUCTS_CATALOG), [9.0, 5.0, None], "price")
