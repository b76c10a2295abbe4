import pytest

from tests.helpers import assert_rows
from tillstream.operators.merge import (
    EFFECT,
    MATCHED,
    MergeConflictError,
    delete,
    insert,
    merge,
    naming_conflict,
    preview_merge,
    update,
)
from tillstream.session import create_small_df

TARGET = [
    (1, "one", 10),
    (2, "two", 20),
    (3, "three", 30),
    (3, "twin", 31),
    (None, "no key", 0),
]
CLAUSES = (
    update({"price": "source.price"}, when="source.op = 'update'"),
    delete(when="source.op = 'delete'"),
    insert({"key": "source.key", "price": "source.price"}, when="source.op = 'new'"),
)


@pytest.fixture(params=["small", "large"])
def sides(request, spark):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    target_df = create_small_df(spark, TARGET, "key bigint, name string, price int")
    return lambda *changes: (
        target_df,
        create_small_df(spark, changes, "key bigint, price int, op string"),
    )


def test_merge_applies_updates_deletes_and_inserts(sides):
    changes = [
        (1, None, "update"),
        (2, None, "delete"),
        (3, 5, "update"),
        (4, 40, "new"),
        (4, 40, "new"),
    ]
    expected = [
        (1, "one", None),
        (3, "three", 5),
        (3, "twin", 5),
        (None, "no key", 0),
        (4, None, 40),
        (4, None, 40),
    ]
    assert_rows(merge(*sides(*changes), ["key"], CLAUSES), expected)


def test_source_rows_matching_no_clause_are_ignored(sides):
    changes = [
        (1, 0, "new"),
        (2, 0, None),
        (8, 0, "update"),
        (8, 1, "update"),
        (9, 0, "delete"),
    ]
    assert_rows(merge(*sides(*changes), ["key"], CLAUSES), TARGET)


def test_null_keys_never_match(sides):
    merged_df = merge(*sides((None, 1, "delete"), (None, 2, "new")), ["key"], CLAUSES)
    assert_rows(merged_df, [*TARGET, (None, None, 2)])


def test_first_matching_clause_applies_and_can_reference_source_and_target(sides):
    clauses = [
        delete(when="source.price < target.price"),
        update({"price": "target.price + source.price"}),
    ]
    merged_df = merge(*sides((1, 5, None), (2, 25, None)), ["key"], clauses)
    assert_rows(merged_df.filter("key < 3"), [(2, "two", 45)])


def test_multiple_source_matches_raise_conflict_regardless_of_operation(sides):
    with pytest.raises(MergeConflictError, match='{"key":2}'), naming_conflict():
        merge(*sides((2, 1, "update"), (2, None, None)), ["key"], CLAUSES).count()


def test_preview_merge_reports_effect_of_each_source_row(sides):
    preview_df = preview_merge(
        *sides((3, 0, "update"), (2, 0, "new"), (4, 0, "new")), ["key"], CLAUSES
    )
    assert_rows(
        preview_df,
        [(3, True, "updated"), (2, True, None), (4, False, "inserted")],
        "key",
        MATCHED,
        EFFECT,
    )


def test_merge_rejects_assignment_to_unknown_column(sides):
    with pytest.raises(ValueError, match="cost"):
        merge(*sides(), ["key"], [update({"cost": "1"})])
