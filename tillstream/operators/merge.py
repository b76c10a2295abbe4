"""Conditional merge of change rows into a table, for formats that have no MERGE statement.

Conditions and values are SQL expressions that refer to the two rows as `target` and `source`. The first
matching clause is applied, a row that matches no clause is a no-op, and null keys never match.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    get,
    lit,
    raise_error,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillstream.operators.skew import salted_join

EFFECT = "_effect"
MATCHED = "_matched"

_CONFLICT_MESSAGE = "Several source rows match one target row, at "
_CONFLICT_ERROR_PATTERN = re.compile(
    rf"\[USER_RAISED_EXCEPTION\] ({_CONFLICT_MESSAGE}\{{.*\}})"
)


class MergeAction(StrEnum):
    """The action that a merge clause applies to the target table."""

    UPDATED = "updated"
    DELETED = "deleted"
    INSERTED = "inserted"


@dataclass(frozen=True)
class MergeClause:
    """A WHEN clause of a merge. Create one with `update`, `delete` or `insert`."""

    effect: MergeAction
    condition: str
    values: Mapping[str, str] = field(default_factory=dict)


class MergeConflictError(Exception):
    """Raised when multiple source rows match one target row, which would make the result order-dependent."""


def update(values: Mapping[str, str], when: str = "true") -> MergeClause:
    """Build a clause that updates the given columns of a matched row and leaves the others unchanged."""
    return MergeClause(MergeAction.UPDATED, when, values)


def delete(when: str = "true") -> MergeClause:
    """Build a clause that deletes a matched row."""
    return MergeClause(MergeAction.DELETED, when)


def insert(values: Mapping[str, str], when: str = "true") -> MergeClause:
    """Build a clause that inserts a row for an unmatched source row. Unspecified columns are null."""
    return MergeClause(MergeAction.INSERTED, when, values)


def compute_merge_effects(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Return the target rows after the merge, including deleted rows, each with its `EFFECT` or null.

    Matched clauses use a left join, rather than a single outer join for all clauses, because adaptive query execution
    can then broadcast the source and split skewed keys. Inserts need only the target's keys. A conflict aborts the
    job that computes these rows; see `naming_conflict`.
    """
    packed_source = _pack_row_struct(source, keys, "source")
    source_by_key = packed_source.groupBy(*keys).agg(
        count("*").alias("_copies"), first("source").alias("source")
    )
    conflict_error = raise_error(concat(lit(_CONFLICT_MESSAGE), to_json(struct(*keys))))
    joined_df = _pack_row_struct(target, keys, "target").join(
        source_by_key, list(keys), "left"
    )
    existing_df = joined_df.filter(
        F.when(col("_copies") > 1, conflict_error).otherwise(True)
    ).drop("_copies")
    unmatched_df = packed_source.join(
        target.select(*keys).distinct(), list(keys), "left_anti"
    )
    pairs_df = existing_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).withColumn("_clause", _first_matching_clause(clauses))
    retained_df = pairs_df.filter("target IS NOT NULL OR _clause IS NOT NULL")
    return retained_df.select(
        *_build_merged_columns(target.schema, clauses), _effect_column(clauses)
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Merge `source` into `target` and return the resulting rows."""
    return get_merged_rows(compute_merge_effects(target, source, keys, clauses))


@contextmanager
def naming_conflict() -> Iterator[None]:
    """Re-raise a Spark error caused by a merge conflict as a `MergeConflictError`."""
    try:
        yield
    except Exception as error:
        if match := _CONFLICT_ERROR_PATTERN.search(str(error)):
            raise MergeConflictError(f"{match.group(1)}.") from error
        raise


def get_merged_rows(effects_df: DataFrame) -> DataFrame:
    """Drop the deleted rows and the `EFFECT` column from the output of `compute_merge_effects`."""
    return effects_df.filter(~col(EFFECT).eqNullSafe(MergeAction.DELETED.value)).drop(
        EFFECT
    )


def preview_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Dry-run a merge, returning each source row with a `MATCHED` flag and the `EFFECT` it would have, or null.

    In a preview, the only target columns that conditions may reference are the keys.
    """
    target_keys_df = _pack_row_struct(target.select(*keys).distinct(), keys, "target")
    pairs_df = salted_join(
        _pack_row_struct(source, keys, "source"), target_keys_df, keys, "left"
    )
    with_clause_df = pairs_df.withColumn("_clause", _first_matching_clause(clauses))
    return with_clause_df.select(
        "source.*", col("target").isNotNull().alias(MATCHED), _effect_column(clauses)
    )


def _pack_row_struct(df: DataFrame, keys: Sequence[str], struct_name: str) -> DataFrame:
    """Select the keys and the whole row as a struct, which is null after a join exactly when there is no match."""
    return df.select(*keys, struct("*").alias(struct_name))


def _first_matching_clause(clauses: Sequence[MergeClause]) -> Column:
    """Return the index of the first clause that applies to a target/source row pair."""
    matched = "target IS NOT NULL AND source IS NOT NULL"
    unmatched = "target IS NULL"
    branches = " ".join(
        f"WHEN {unmatched if clause.effect == MergeAction.INSERTED else matched} AND ({clause.condition}) "
        f"THEN {index}"
        for index, clause in enumerate(clauses)
    )
    return expr(f"CASE {branches} END")


def _effect_column(clauses: Sequence[MergeClause]) -> Column:
    return get(lit([clause.effect.value for clause in clauses]), "_clause").alias(
        EFFECT
    )


def _build_merged_columns(
    schema: StructType, clauses: Sequence[MergeClause]
) -> list[Column]:
    if unknown_columns := {name for clause in clauses for name in clause.values} - set(
        schema.names
    ):
        raise ValueError(f"The target has no columns named {sorted(unknown_columns)}.")
    columns = []
    for column in schema:
        value = col("target")[column.name]
        for index, clause in enumerate(clauses):
            if column.name in clause.values:
                new_value = expr(clause.values[column.name]).cast(column.dataType)
                value = F.when(col("_clause") == index, new_value).otherwise(value)
        columns.append(value.alias(column.name))
    return columns
