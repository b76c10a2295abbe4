"""Change data capture: build the current state or full history from a feed of full-row changes.

Both results keep deletes as tombstone rows, so a late-arriving older change cannot restore a deleted key.
Both can be merged with new changes and reduced again: duplicates and arrival order never affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstream.operators.keyed import get_latest_per_key
from tillstream.operators.quality import Action, Rule
from tillstream.operators.timeline import with_next_row

DELETED = "__DELETED"
START_AT = "__START_AT"
END_AT = "__END_AT"


@dataclass(frozen=True, kw_only=True)
class ChangeSpec:
    """Configuration for applying a change feed.

    Changes are ordered by `sequence_by`: a timestamp, a date or epoch seconds. On a tie, a delete wins,
    then the change with the greatest `content` columns. A delete sets those columns to null, and any
    other change is a full-row upsert. Columns in `exclude` are not stored.
    """

    keys: tuple[str, ...]
    sequence_by: str
    delete_when: str = "false"
    content: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    if_unplaceable: Action = Action.FAIL

    @property
    def rules(self) -> list[Rule]:
        """Data quality rules that require non-null key and sequence columns."""
        required_columns = (*self.keys, self.sequence_by)
        return [
            Rule(f"{name}_is_set", f"{name} IS NOT NULL", self.if_unplaceable)
            for name in required_columns
        ]


def mark_deletes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Convert deletes to tombstones and drop the excluded columns. The other functions expect rows in this form."""
    marked = changes.withColumn(DELETED, expr(f"({spec.delete_when}) IS TRUE")).drop(
        *spec.exclude
    )
    return marked.withColumns(
        {name: expr(f"if({DELETED}, NULL, {name})") for name in spec.content}
    )


def deduplicate_changes(marked: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keep one change per key and sequence value, breaking ties as described in `ChangeSpec`."""
    return get_latest_per_key(
        marked, [*spec.keys, spec.sequence_by], [DELETED, *spec.content]
    )


def latest_state(marked: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change for each key (SCD Type 1)."""
    return get_latest_per_key(
        marked, spec.keys, [spec.sequence_by, DELETED, *spec.content]
    )


def full_history(marked: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the deduplicated changes with their validity intervals (SCD Type 2).

    The start is inclusive. The end is exclusive, and null for a key's latest change. Existing bounds
    are recomputed, so a late-arriving change splits the interval it falls in.
    """
    deduplicated = deduplicate_changes(marked.drop(START_AT, END_AT), spec)
    with_next = with_next_row(
        deduplicated, spec.keys, [spec.sequence_by], [spec.sequence_by]
    )
    bounds = {START_AT: col(spec.sequence_by), END_AT: col("next")[spec.sequence_by]}
    return with_next.withColumns(bounds).drop("next")


def drop_tombstones(marked: DataFrame) -> DataFrame:
    """Drop tombstone rows and the delete flag to produce the reader-facing state or history."""
    return marked.filter(~col(DELETED)).drop(DELETED)
