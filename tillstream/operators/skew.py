"""Salting to spread skewed keys, such as a walk-in account or a catch-all order, across many tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillstream.session import get_shuffle_partitions, side_by_side, create_small_df

# The fraction of rows to sample, and the number of sampled rows that a key needs for each salt.
_SAMPLE_FRACTION = 0.02
_SAMPLED_ROWS_PER_SALT = 2


@dataclass(frozen=True)
class Salting:
    """The number of salts for each hot key. Keys are identified by hash, which handles nulls and composite keys.

    Sampling affects only how evenly work is distributed, never the results.
    """

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Sample the key columns to find every key that would fill more than half a shuffle partition."""
        return cls(keys, _find_hot_keys(df, keys))

    def spread(
        self, df: DataFrame, salt_column: str, stored: bool = False
    ) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is derived from the row's position, so exact duplicates within a file are spread too. Each partition
        is first sorted by key and content, so that a retried task assigns the same salts. Clustering rows by key also
        helps the shuffle and downstream files compress well. Set `stored` if the rows are read from files with no
        intervening shuffle. Their order is already deterministic, so this skips a sort that would spill on a full split.
        """
        if not self.salts:
            return df.withColumn(salt_column, lit(0))
        ordered_df = (
            df
            if stored
            else df.withColumn(salt_column, _content_hash(df)).sortWithinPartitions(
                *self.keys, salt_column
            )
        )
        indexed_df = ordered_df.withColumn(salt_column, monotonically_increasing_id())
        return (
            self._with_count(indexed_df)
            .withColumn(salt_column, pmod(F.hash(salt_column), "_salts"))
            .drop("_salts")
        )

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt of its key, so that it matches all that key's rows from `spread`."""
        if not self.salts:
            return df.withColumn(salt_column, lit(0))
        salt_values = explode(sequence(lit(0), col("_salts") - 1))
        return self._with_count(df).withColumn(salt_column, salt_values).drop("_salts")

    def _with_count(self, df: DataFrame) -> DataFrame:
        hot_keys_df = broadcast(
            create_small_df(
                df.sparkSession, self.salts.items(), "_hot_key bigint, _salts int"
            )
        )
        joined_df = df.join(
            hot_keys_df, xxhash64(*self.keys) == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salts", coalesce("_salts", lit(1))).drop(
            "_hot_key"
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti equi-join on `keys`, salting hot keys to avoid skewed tasks.

    Hot keys are salted on the left side, and for an inner join on the right side too. For a left join,
    aggregate the right side to one row per key first. An inner join can fan out, so its hot keys are
    repartitioned across tasks even if Spark then broadcasts one side. Set `stored` if both sides are read from
    files with no intervening shuffle; see `Salting.spread`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted.")
    validate_join_key_types(left, right, keys)
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()

    if how == "inner":
        left_salting, right_salting = side_by_side(
            left.sparkSession, Salting.measure, [(left, keys), (right, keys)]
        )
    else:
        left_salting = Salting.measure(left, keys)
        right_salting = Salting(keys, {})
    salt_columns = []
    if left_salting.salts:
        left, right = left_salting.spread(
            left, "_left_salt", stored
        ), left_salting.replicate(right, "_left_salt")
        salt_columns.append("_left_salt")
    if right_salting.salts:
        left, right = right_salting.replicate(
            left, "_right_salt"
        ), right_salting.spread(right, "_right_salt", stored)
        salt_columns.append("_right_salt")
    if salt_columns and how == "inner":
        partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            side.repartition(partitions, *keys, *salt_columns) for side in (left, right)
        )
    return left.join(right, [*keys, *salt_columns], how).drop(*salt_columns)


def validate_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `TypeError` if a join key's type differs between the sides, since equal values would hash differently."""
    for key in keys:
        types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"The key {key} must have one type on both sides, not {sorted(types)}."
            )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, with one salt per half partition that the key would fill.

    The number of hot keys cannot exceed twice the partition count, so only that many of the most frequent keys are
    needed. This bounds the data collected here and broadcast later.
    """
    num_half_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    observation = Observation()
    key_counts = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    most_common = (
        key_counts.observe(observation, F.sum("count").alias("size"))
        .orderBy(desc("count"))
        .take(num_half_partitions)
    )
    sample_size = observation.get["size"] if most_common else 0
    salt_counts = {
        key: min(
            math.ceil(num_half_partitions * count / sample_size),
            count // _SAMPLED_ROWS_PER_SALT,
        )
        for key, count in most_common
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _content_hash(df: DataFrame) -> Column:
    """Hash the whole row. Spark cannot hash maps or variants, so rows containing them are serialized to JSON first."""
    is_hashable = not any(
        "map<" in data_type or "variant" in data_type for _, data_type in df.dtypes
    )
    return xxhash64(struct("*") if is_hashable else to_json(struct("*")))
