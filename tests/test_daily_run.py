import pytest

from tests.helpers import assert_rows, customer, event, order, collect_tuples
from tillstream.cli import EXIT_BAD_DATA, main
from tillstream.plans import daily_run
from tillstream.plans.daily_run import (
    RUN_SUMMARY,
    TABLES,
    pin_new_files,
    check_new_files,
    run_all,
)
from tillstream.plans.orders import ORDERS_BRONZE


@pytest.fixture
def folders(warehouse):
    return ["--warehouse", warehouse.root, "--landing", warehouse.landing_root]


def test_run_processes_pending_data_and_is_idempotent(spark, warehouse, landing):
    landing.json("orders/a.json", order(1))
    warehouse.refresh(ORDERS_BRONZE)
    landing.json("orders/b.json", order(2), order(3), order(4), order(5, time=None))
    landing.json("status/a.json", event(1, "placed"), event(1, "delivered"))
    landing.json("customers/a.json", customer(1, 100), customer(2, 100, "DELETE"))
    landing.parquet("products/a.parquet", product_id=[1, 2, 3])

    first_run = run_all(spark, warehouse.landing_root, warehouse.root)
    row_counts = dict(collect_tuples(first_run.summary, "table_name", "row_count"))
    assert (first_run.new_files, first_run.stopped_by, len(row_counts)) == (4, [], 16)
    expected = {
        "orders_silver": 4,
        "delivered_orders": 1,
        "customers_current": 1,
        "current_employees": 0,
    }
    assert row_counts.items() >= {**expected, "products_load_once": 3}.items()

    positions = [warehouse.position(dataset) for dataset in (*TABLES, RUN_SUMMARY)]
    second_run = run_all(spark, warehouse.landing_root, warehouse.root)
    assert second_run.new_files == 0
    assert [
        warehouse.position(dataset) for dataset in (*TABLES, RUN_SUMMARY)
    ] == positions
    assert_rows(second_run.summary, collect_tuples(first_run.summary))


def test_failed_quality_check_aborts_run_before_ingestion(
    warehouse, landing, folders, capsys
):
    landing.json("orders/a.json", order(1))
    landing.json(
        "status/odd.json", event(1, "placed"), event(1, "delivered"), event(1, "lost")
    )
    assert main(["run", *folders]) == EXIT_BAD_DATA
    assert_rows(warehouse.read(RUN_SUMMARY), [0] * 16, "row_count")
    assert main(["pending", *folders]) == 0
    assert "odd.json" in capsys.readouterr().out


def test_quality_check_aggregates_per_feed_across_file_pages(warehouse, landing):
    landing.json("orders/a.json", order(1, time=None))
    landing.json("orders/b.json", order(2), order(3), order(4, notifications=None))
    landing.json("orders/c.json", order(5, notifications=None))
    landing.parquet("products/a.parquet", product_id=[1])
    check_result = check_new_files(
        warehouse, pin_new_files(warehouse), files_per_page=1
    )
    assert check_result == (4, [("orders", "valid_notifications", 0.4)])


def test_files_arriving_after_quality_check_are_deferred_to_next_run(
    spark, warehouse, landing, monkeypatch
):
    def check_then_add_late_files(*args):
        check_result = check_new_files(*args)
        landing.json("orders/wave=2/a b.json", order(8, time=None))
        landing.json("customers/late.json", customer(1, 100))
        landing.text("employees/late.csv", "employee_id,process_date", "1,2026-03-01")
        landing.parquet("products/late.parquet", product_id=[1])
        return check_result

    file_names = ["wave=1/a b", "a,b", "50%25", "[x]", "{y,z}", "año#*", "back\\slash"]
    for order_id, name in enumerate(file_names):
        landing.json(f"orders/{name}.json", order(order_id))
    with monkeypatch.context() as patch:
        patch.setattr(daily_run, "check_new_files", check_then_add_late_files)
        summary_df = run_all(spark, warehouse.landing_root, warehouse.root).summary
    assert_rows(
        summary_df.filter("layer = 'bronze' AND row_count > 0"),
        [("bronze", "orders_bronze", len(file_names))],
    )
    next_run = run_all(spark, warehouse.landing_root, warehouse.root)
    assert (next_run.new_files, next_run.stopped_by) == (
        4,
        [("orders", "valid_date", 1.0)],
    )


def test_cli_refreshes_and_inspects_tables(warehouse, landing, folders, capsys):
    landing.json("orders/a.json", order(1))
    assert main(["refresh", "orders_by_date", *folders]) == 0
    commands = {
        "show orders_by_date": "North",
        "history orders_by_date": "upsert",
        "history orders_by_date --version 0": "2026-03-01",
        "describe orders_bronze": "reset_allowed: false",
        "events": "valid_date",
        "verify orders_silver orders_by_date": "surplus_rows",
    }
    for command, expected_output in commands.items():
        assert main([*command.split(), "--warehouse", warehouse.root]) == 0
        assert expected_output in capsys.readouterr().out


def test_cli_refresh_exits_with_error_until_table_is_unblocked(landing, folders):
    landing.json("customers/a.json", customer(1, 100), customer(None, 100))
    assert main(["refresh", "customers_bronze_clean", *folders]) == EXIT_BAD_DATA
    assert main(["unblock", "customers_bronze_clean", *folders]) == 0
    assert main(["refresh", "customers_bronze_clean", *folders]) == 0


def test_cli_setup_creates_landing_folder_per_feed(spark, tmp_path):
    assert (
        main(
            [
                "set-up",
                "--warehouse",
                str(tmp_path / "tables"),
                "--landing",
                str(tmp_path / "new"),
            ]
        )
        == 0
    )
    feeds = {folder.name for folder in (tmp_path / "new").iterdir()}
    assert feeds == {"orders", "status", "customers", "employees", "products"}


def test_cli_loads_products_by_glob_and_queries_them(warehouse, landing, capsys):
    landing.parquet("extra/a.parquet", product_id=[1, 2], category=["Toys", "Tools"])
    folder = str(
        landing.parquet("extra/b.parquet", product_id=[40], category=["Toys"]).parent
    )
    for pattern in ("a.*", "*.parquet", "*.parquet"):
        assert (
            main(
                [
                    "load-products",
                    folder,
                    "--pattern",
                    pattern,
                    "--warehouse",
                    warehouse.root,
                ]
            )
            == 0
        )
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "1",
        "0",
    ]

    query = "SELECT sum(product_id) FROM products_load_once WHERE category = :kind"
    assert (
        main(
            ["sql", query, "--parameter", "kind", "Toys", "--warehouse", warehouse.root]
        )
        == 0
    )
    assert "41|" in capsys.readouterr().out


def test_cli_exits_with_error_on_rejected_catalog_batch(warehouse, landing):
    prices_path = str(
        landing.text(
            "prices.csv",
            "product_id,product_name,price,status",
            "1,A,1,update",
            "1,A,2,update",
        )
    )
    args = ["merge-catalog", "--warehouse", warehouse.root]
    assert main([*args, "--price-list", prices_path]) == 0
    assert main([*args, "--batch", "1", prices_path]) == EXIT_BAD_DATA


def test_cli_writes_report(spark, awkward_archive, tmp_path):
    assert (
        main(
            [
                "report",
                "rule_results",
                "--archive",
                awkward_archive,
                "--to",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
