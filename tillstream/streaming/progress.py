"""Capture every streaming progress update as it is emitted, since a query only retains the most recent ones."""

import json
import threading
from collections.abc import Iterator
from queue import Empty, SimpleQueue
from weakref import WeakKeyDictionary

from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import JStreamingQueryListener

from tillstream.tables.filesystem import unique_name

# Maximum wait for pending progress updates after a query has terminated.
_PROGRESS_TIMEOUT_SECONDS = 60


class _ProgressListener(StreamingQueryListener):
    """Session-wide listener that queues each registered query's progress updates, followed by a None sentinel.

    It receives raw JVM events and parses each update from a single JSON string. PySpark would fetch the fields
    individually, which takes longer than processing a small micro-batch.
    """

    Java = JStreamingQueryListener.Java

    def __init__(self, spark: SparkSession):
        self.expected: dict[str, SimpleQueue] = {}
        self._running: dict[str, SimpleQueue] = {}
        ensure_callback_server_started(spark.sparkContext._gateway)
        self._jlistenerobj = spark._jvm.org.apache.spark.sql.streaming.PythonStreamingQueryListenerWrapper(
            self
        )

    def onQueryStarted(self, event) -> None:
        if progress_queue := self.expected.pop(event.name(), None):
            self._running[str(event.runId())] = progress_queue

    def onQueryProgress(self, event) -> None:
        progress = json.loads(event.progress().json())
        if progress_queue := self._running.get(progress["runId"]):
            progress_queue.put(progress)

    def onQueryTerminated(self, event) -> None:
        if progress_queue := self._running.pop(str(event.runId()), None):
            progress_queue.put(None)


_listeners: WeakKeyDictionary[SparkSession, _ProgressListener] = WeakKeyDictionary()
_listeners_lock = threading.Lock()


def run_with_progress(spark: SparkSession, writer: DataStreamWriter) -> Iterator[dict]:
    """Start a query and yield progress updates until it terminates. A query failure is raised after the last update."""
    with _listeners_lock:
        if spark not in _listeners:
            _listeners[spark] = _ProgressListener(spark)
            spark.streams.addListener(_listeners[spark])
    query_name = f"tillstream_{unique_name()}"
    progress_queue = SimpleQueue()
    _listeners[spark].expected[query_name] = progress_queue
    query = writer.queryName(query_name).start()
    try:
        while (progress := _wait_for_progress(progress_queue, query)) is not None:
            yield progress
        query.awaitTermination()
    finally:
        query.stop()


def _wait_for_progress(
    progress_queue: SimpleQueue, query: StreamingQuery
) -> dict | None:
    while True:
        was_active = query.isActive
        try:
            return progress_queue.get(timeout=_PROGRESS_TIMEOUT_SECONDS)
        except Empty:
            if not was_active:
                raise RuntimeError(
                    "Spark dropped progress reports, so the event log may lack batches."
                ) from None
