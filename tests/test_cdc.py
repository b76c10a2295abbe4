from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows
from tillstream.operators.cdc import (
    END_AT,
    START_AT,
    ChangeSpec,
    full_history,
    latest_state,
    mark_deletes,
    drop_tombstones,
)
from tillstream.session import create_small_df

SPEC = ChangeSpec(
    keys=("key",),
    sequence_by="time",
    delete_when="op = 'D'",
    content=("value",),
    exclude=("op",),
)

change_strategy = st.tuples(
    st.integers(0, 2),
    st.sampled_from([0, 1, 2, 3600, 90_000]),
    st.sampled_from([None, "", "a", "b"]),
    st.sampled_from(["U", "U", "D", None]),
)
change_batches_strategy = st.lists(
    st.lists(change_strategy, max_size=8), min_size=1, max_size=3
)


def apply_change_batches(spark, merge_fn, *batches):
    """Apply CDC batches in order with `merge_fn` and return the final rows without tombstones."""
    schema = "key int, time bigint, value string, op string"
    batch_dfs = [
        mark_deletes(create_small_df(spark, batch, schema), SPEC) for batch in batches
    ]

    def merge_batch(state_df, batch_df):
        return merge_fn(state_df.unionByName(batch_df, allowMissingColumns=True), SPEC)

    return drop_tombstones(
        reduce(merge_batch, batch_dfs[1:], merge_fn(batch_dfs[0], SPEC))
    )


def reference_scd2_history(changes):
    def tiebreak_key(row):
        return row[3] == "D", row[2] is not None, row[2] or ""

    deduplicated = {row[:2]: row for row in sorted(changes, key=tiebreak_key)}
    return [
        (
            key,
            value,
            time,
            min(
                (
                    other_time
                    for other_key, other_time in deduplicated
                    if other_key == key and other_time > time
                ),
                default=None,
            ),
        )
        for key, time, value, operation in deduplicated.values()
        if operation != "D"
    ]


def test_only_newer_change_restores_deleted_key(spark):
    deletes = [(1, 5, None, "D"), (2, 5, None, "D")]
    state_df = apply_change_batches(
        spark, latest_state, deletes, [(1, 4, "old", "U"), (2, 6, "new", "U")]
    )
    assert_rows(state_df, [(2, 6, "new")])


def test_upsert_replaces_entire_row_even_with_nulls(spark):
    assert_rows(
        apply_change_batches(
            spark, latest_state, [(1, 1, "a", "U")], [(1, 2, None, "d")]
        ),
        [(1, 2, None)],
    )


def test_late_change_splits_interval_and_delete_leaves_gap(spark):
    on_time_changes = [(1, 10, "a", "U"), (1, 30, None, "D"), (1, 40, "c", "U")]
    history_df = apply_change_batches(
        spark, full_history, on_time_changes, [(1, 20, "b", "U")]
    )
    assert_rows(
        history_df,
        [("a", 10, 20), ("b", 20, 30), ("c", 40, None)],
        "value",
        START_AT,
        END_AT,
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(batches=change_batches_strategy)
def test_state_and_history_are_invariant_to_batching_order_and_replay(spark, batches):
    expected_history = reference_scd2_history(
        [row for batch in batches for row in batch]
    )
    batches_with_replay = [*batches, batches[0]]
    assert_rows(
        apply_change_batches(spark, full_history, *batches_with_replay),
        expected_history,
        "key",
        "value",
        START_AT,
        END_AT,
    )
    expected_state = [
        (key, time, value) for key, value, time, end in expected_history if end is None
    ]
    assert_rows(
        apply_change_batches(spark, latest_state, *reversed(batches_with_replay)),
        expected_state,
    )
