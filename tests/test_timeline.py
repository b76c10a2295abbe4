import random

import pytest

from tests.helpers import assert_rows
from tillstream.operators.timeline import as_of_join, with_next_row
from tillstream.session import materialize, create_small_df


def random_epoch_seconds(rng: random.Random) -> int:
    """Return a random Unix timestamp from a few one-hour windows, covering pre-1970 values and long gaps."""
    return rng.choice([-2, 0, 1, 30, 31, 500]) * 3600 + rng.choice(
        [0, 1, 2, 1800, 3599]
    )


@pytest.mark.parametrize("seed", range(3))
def test_with_next_row_matches_per_key_sort(spark, seed):
    rng = random.Random(seed)
    rows = sorted(
        {
            (rng.choice([0, 0, rng.randrange(30)]), random_epoch_seconds(rng))
            for _ in range(200)
        }
    )
    next_times = [
        next_time if next_key == key else None
        for (key, _), (next_key, next_time) in zip(rows, [*rows[1:], (None, None)])
    ]

    with_next_df = with_next_row(
        create_small_df(spark, rows, "key int, time bigint"),
        ["key"],
        ["time"],
        ["time"],
    )
    actual_df = with_next_df.selectExpr("key", "time", "next.time AS later")
    assert_rows(
        actual_df, [(*row, next_time) for row, next_time in zip(rows, next_times)]
    )


@pytest.mark.parametrize("count", [300, 3000], ids=["too few to salt", "salted"])
def test_as_of_join_matches_brute_force_lookup(spark, as_if_large, count):
    rng = random.Random(count)
    keys = [None, 0, 0, 0, 1, 2, 3, 4]
    events = [(rng.choice(keys), random_epoch_seconds(rng)) for _ in range(count)] + [
        (0, None),
        (9, 0),
    ]
    changes = {(rng.choice(keys), random_epoch_seconds(rng)) for _ in range(30)}
    versions = [(key, time, f"{key}@{time}") for key, time in changes]

    def get_label_as_of(key, time):
        candidates = [
            row
            for row in versions
            if None not in (key, time) and row[0] == key and row[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    joined_df = as_of_join(
        materialize(
            create_small_df(spark, events, "key int, time bigint").repartition(4)
        ),
        create_small_df(spark, versions, "key int, since bigint, label string"),
        ["key"],
        "time",
        "since",
    )
    assert_rows(
        joined_df,
        [(key, time, get_label_as_of(key, time)) for key, time in events],
        "key",
        "time",
        "version.label",
    )
