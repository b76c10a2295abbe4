import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.helpers import assert_rows, settings
from tillstream.operators.keyed import add_up, get_latest_per_key
from tillstream.operators.merge import MergeConflictError, delete, insert, update
from tillstream.session import create_small_df
from tillstream.tables.catalog import LAYERS, Catalog, TableMetadata
from tillstream.tables.export import read_with_row_numbers, write_sorted
from tillstream.tables.filesystem import FileSystem, unique_name
from tillstream.tables.journal import Journal
from tillstream.tables.schemas import SchemaConflict, resolve_column_name_collisions
from tillstream.tables.versioned import VersionedTable

KEY_VALUE_SCHEMA = "key bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "a table"))
    versioned_table.replace(
        create_small_df(spark, [(1, "a"), (2, "b")], "key int, value string")
    )
    return versioned_table


@pytest.fixture
def catalog(spark, tmp_path):
    temp_catalog = Catalog(spark, f"test_{unique_name()}_")
    assert temp_catalog.missing_layers() == list(LAYERS)
    temp_catalog.create_layers(str(tmp_path / "catalog"))
    return temp_catalog


def test_journal_counts_entries_and_rejects_duplicate_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_number in range(12):
        assert len(journal) == entry_number
        journal.write(entry_number, {"number": entry_number})
    with pytest.raises(FileExistsError):
        journal.write(11, {})
    assert journal.latest() == {"number": 11}


def test_self_referencing_overwrite_keeps_previous_version_readable(table):
    table.replace(table.read().selectExpr("key * 10 AS tens"))
    assert_rows(table.read(), [10, 20], "tens")
    assert_rows(table.read(0), [(1, "a"), (2, "b")])
    with pytest.raises(LookupError):
        table.read(2)


def test_failed_write_does_not_commit_version(spark, table):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('lost'), int(id)) AS key"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df)
    assert table.position() == 1
    assert_rows(table.read(), [1, 2], "key")


def test_append_allows_new_columns_and_rejects_type_changes(spark, table):
    table.append(create_small_df(spark, [(True, 3)], "extra boolean, key int"))
    with pytest.raises(SchemaConflict, match="key"):
        table.append(create_small_df(spark, [(4,)], "key bigint"))
    assert_rows(table.read(), [(1, "a", None), (2, "b", None), (3, None, True)])
    assert table.unused_paths(keep_versions=1) == []


def test_upsert_merges_batch_keys_and_preserves_other_rows(spark, as_if_large, table):
    batch_df = create_small_df(spark, [(2, "c"), (3, "d")], "key int, value string")
    table.upsert(batch_df, lambda df: get_latest_per_key(df, ["key"], ["value"]))
    assert_rows(table.read(), [(1, "a"), (2, "c"), (3, "d")])
    assert table.row_count() == 3


def test_random_upserts_and_merges_match_reference_dict(spark, as_if_large, table):
    table.replace(
        spark.range(40_000, numPartitions=4).selectExpr("id AS key", "1L AS value")
    )
    rng, expected = random.Random(0), dict.fromkeys(range(40_000), 1)
    for step in range(6):
        start = rng.choice([0, 9_995, 25_000, 39_995])
        keys = rng.sample(range(start, start + 12), 8)
        if step % 2:
            table.merge(
                create_small_df(spark, [(key, None) for key in keys], KEY_VALUE_SCHEMA),
                ["key"],
                [delete()],
            )
        else:
            increments_df = create_small_df(
                spark, [(key, 1) for key in 2 * [*keys, None]], KEY_VALUE_SCHEMA
            )
            table.upsert(increments_df, partial(add_up, keys=["key"]))
            expected |= {key: expected.get(key, 0) + 2 for key in [*keys, None]}
        expected = {
            key: value
            for key, value in expected.items()
            if not (step % 2 and key in keys)
        }
        assert table.row_count() == len(expected)
    assert_rows(table.read(), expected.items())
    assert table.read(1).filter("value = 1").count() == 40_000


def test_appends_keep_location_and_version_file_size_constant(table):
    location = table.location()
    initial_df = table.read()
    for _ in range(3):
        table.append(initial_df)
    assert table.location() == location
    assert (
        len(
            {
                Path(table.folder, f"versions/{version:08d}.json").stat().st_size
                for version in (1, 2, 3)
            }
        )
        == 1
    )
    assert [table.read(version).count() for version in range(4)] == [2, 4, 6, 8]


def test_append_interrupted_after_commit_is_recovered_on_next_read(table, monkeypatch):
    original_move = FileSystem.move

    def fail_on_data_move(fs, source, target):
        if "/data/" in source:
            raise OSError("cut off")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move", fail_on_data_move)
        table.append(table.read())
    assert table.read().count() == table.row_count() == 4


def test_purge_hides_earlier_versions_and_deletes_only_files_from_current_run(
    spark, table
):
    previous_run_path = table.location()
    reopened_table = VersionedTable(spark, table.folder)
    reopened_table.replace(table.read())
    current_run_path = reopened_table.location()
    reopened_table.purge(reopened_table.read().filter("key = 1"))
    reopened_table.append(reopened_table.read())

    assert_rows(table.read(2), [(1, "a")])
    for version in (0, 1):
        with pytest.raises(LookupError):
            table.read(version)
    assert not Path(current_run_path).exists()
    assert (
        table.unused_paths(keep_versions=9) == [previous_run_path]
        and Path(previous_run_path).exists()
    )


def test_history_records_merge_metrics_and_omits_rejected_merges(spark, table):
    clauses = [
        delete("source.value IS NULL"),
        update({"value": "source.value"}),
        insert({"key": "source.key"}),
    ]
    changes_df = create_small_df(
        spark, [(1, None), (2, "b"), (3, "c"), (4, "d")], "key int, value string"
    )
    table.merge(changes_df, ["key"], clauses, {"ticket": 17})
    with pytest.raises(MergeConflictError):
        table.merge(changes_df.union(changes_df), ["key"], clauses)

    history_df = (
        table.history()
        .withColumn("notes", col("notes")["ticket"])
        .filter("written_at <= now()")
    )
    assert_rows(
        history_df.drop("written_at"),
        [(0, "create", 2, 0, 0, 2, None), (1, "merge", 2, 1, 1, 3, "17")],
    )


def test_unused_paths_lists_folders_not_referenced_by_retained_versions(table):
    initial_location = table.location()
    table.replace(table.read())
    assert table.unused_paths(keep_versions=2) == []
    assert table.unused_paths(keep_versions=1) == [initial_location]


def test_colliding_field_names_get_unique_column_names():
    assert resolve_column_name_collisions(["id", "ID", "wave", ""], ["Wave"]) == {
        "id": "id",
        "ID": "ID_",
        "wave": "wave_",
        "": "_",
    }


def test_registered_table_reflects_appends_and_schema_changes(spark, catalog, table):
    def register_and_read():
        catalog.register(
            "gold",
            "things",
            table.location(),
            TableMetadata("It's ours", {"team": "us"}, table.schema()),
        )
        return spark.table(catalog.name("gold", "things"))

    assert register_and_read().count() == 2
    table.append(table.read())
    assert register_and_read().count() == 4
    table.replace(table.read().select("value").distinct())
    assert_rows(register_and_read(), ["a", "b"])
    assert catalog.describe("gold", "things") == TableMetadata(
        "It's ours", {"team": "us"}, table.schema()
    )


def test_register_does_not_overwrite_managed_table_with_same_name(
    spark, catalog, table
):
    spark.range(3).write.saveAsTable(catalog.name("gold", "things"))
    with pytest.raises(RuntimeError, match="left alone"):
        catalog.register(
            "gold", "things", table.location(), TableMetadata("", {}, table.schema())
        )
    assert spark.table(catalog.name("gold", "things")).count() == 3


def test_export_is_globally_sorted_with_consecutive_row_numbers(spark, tmp_path):
    folder = str(tmp_path / "export")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sorted(
            spark.range(500).selectExpr("(id * 7) % 500 - 100 AS key"), ["key"], folder
        )
    files = sorted(Path(folder).glob("*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == list(range(-100, 400))
    assert_rows(
        read_with_row_numbers(spark, folder),
        [(key + 101, key) for key in range(-100, 400)],
    )
