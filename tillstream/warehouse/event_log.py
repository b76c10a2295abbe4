"""Persistent, queryable log of refresh events."""

import json
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import create_empty_df
from tillstream.streaming.runs import Batch
from tillstream.tables.filesystem import FileSystem, unique_name
from tillstream.warehouse.datasets import Dataset, ValidatedTable

EVENT_LOG_SCHEMA = (
    "run_id string, logged_at timestamp, layer string, table_name string, build string, attempt int, "
    "event string, batch_id bigint, rows_read bigint, rows_added bigint, rule string, action string, "
    "failed_rows bigint, duration_ms bigint, error string"
)


@dataclass(frozen=True)
class Attempt:
    """A single attempt to refresh a dataset build within a run. Attempts are numbered from 1."""

    run_id: str
    dataset: Dataset
    build: str
    number: int
    started: float = field(default_factory=time.monotonic)


class EventLog:
    """An event log stored as a directory of JSON Lines files.

    Each batch is logged on commit, with a `batch` event and one `rule` event per rule. An attempt's
    final event records its outcome: `updated`, `rebuilt`, `unchanged` or `failed`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def record_batch(self, attempt: Attempt, batch: Batch) -> None:
        """Log a batch that has just committed."""
        self._write(attempt, _generate_batch_events(attempt.dataset, batch))

    def record_end(
        self, attempt: Attempt, outcome: str, error: Exception | None = None
    ) -> None:
        """Log the outcome and duration of an attempt that has just ended."""
        end_event = {
            "event": outcome,
            "duration_ms": int((time.monotonic() - attempt.started) * 1000),
            "error": f"{type(error).__name__}: {error}" if error else None,
        }
        self._write(attempt, [end_event])

    def exists(self) -> bool:
        """Return whether any events have been logged."""
        return self._files.exists(self.folder)

    def read(self) -> DataFrame:
        """Return all logged events."""
        if not self.exists():
            return create_empty_df(self.spark, EVENT_LOG_SCHEMA)
        return self.spark.read.schema(EVENT_LOG_SCHEMA).json(self.folder)

    def _write(self, attempt: Attempt, events: Iterable[dict]) -> None:
        common_fields = {
            "run_id": attempt.run_id,
            "logged_at": datetime.now(UTC).isoformat(),
            "layer": attempt.dataset.layer,
            "table_name": attempt.dataset.name,
            "build": attempt.build,
            "attempt": attempt.number,
        }
        lines = "".join(json.dumps(common_fields | event) + "\n" for event in events)
        self._files.write_text(
            f"{self.folder}/{attempt.run_id}-{unique_name()}.json", lines
        )


def _generate_batch_events(dataset: Dataset, batch: Batch) -> Iterator[dict]:
    metrics = {"batch_id": batch.batch_id, "rows_read": batch.rows_read}
    yield {
        "event": "batch",
        **metrics,
        "rows_added": batch.rows_added,
        "duration_ms": batch.duration_ms,
    }
    for rule in dataset.rules if isinstance(dataset, ValidatedTable) else ():
        failed_rows = batch.violations.get(rule.name, 0)
        yield {
            "event": "rule",
            **metrics,
            "rule": rule.name,
            "action": rule.action,
            "failed_rows": failed_rows,
        }
