"""Streaming query lifecycle management.

Jobs only define their streams. This module either drains their backlog and stops, or runs them indefinitely on a
processing-time trigger. In both cases they resume from their checkpoints, and failures are always propagated.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from traceback import format_exception_only
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillhouse.operators.windows import format_interval
from tillhouse.session import overridden
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.recorder import BatchProgressRecorder

_POLL_SECONDS = 0.05
_STOP_GRACE_SECONDS = 60.0


@dataclass(frozen=True)
class StreamSpec:
    """A stream definition. Its name and checkpoint location are derived from its target table.

    `wait_limit` is the timeout for draining it, in seconds. `settings` are Spark config overrides for this stream only.
    """

    warehouse: Warehouse
    table: TableSpec
    writer: DataStreamWriter
    wait_limit: float | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The stream name used in logs and error messages."""
        return self.table.view_name

    def within(self, wait_limit: float | None) -> Self:
        """Return a copy with the given timeout, or with no timeout if `wait_limit` is None."""
        return replace(self, wait_limit=wait_limit)

    def open_batch(self) -> int | None:
        """Return the ID of the planned but uncommitted batch, if any, which Spark replays first on restart."""
        checkpoint_dir = HadoopPath(
            self.warehouse.spark, self.warehouse.progress_folder(self.table)
        )
        last_planned_id, last_committed_id = (
            max(
                (
                    int(entry.name)
                    for entry in checkpoint_dir.glob(f"{log_name}/[0-9]*")
                ),
                default=-1,
            )
            for log_name in ("offsets", "commits")
        )
        return last_planned_id if last_planned_id > last_committed_id else None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", self.warehouse.progress_folder(self.table)
        )
        # A query copies the session config when it starts.
        with overridden(self.warehouse.spark, self.settings):
            return writer.start()


@dataclass(frozen=True)
class StreamRun:
    """The batch progress and timeout status of one run of a stream."""

    stream: str
    batches: list[StreamingQueryProgress]
    hit_wait_limit: bool = False


class WaitLimitExceeded(TimeoutError):
    """Raised when a stream times out before draining its backlog. The next run resumes from the checkpoint."""

    def __init__(self, runs: list[StreamRun]) -> None:
        super().__init__(
            f"Stopped at the wait limit: {', '.join(run.stream for run in runs if run.hit_wait_limit)}"
        )
        self.runs = runs


def build_batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, str], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that calls `handler(batch, label)`. A replayed batch keeps its original label."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, f"batch-{batch_id}")
        except Py4JJavaError as error:
            # Strip the Java stack trace: the regex Spark uses to tell a stop from a failure overflows on it.
            lines = "".join(format_exception_only(error)).splitlines()
            raise RuntimeError(
                "\n".join(line for line in lines if not line.startswith("\t"))
            ) from None

    return df.writeStream.outputMode(mode).foreachBatch(process_batch)


def drain_streams(*streams: StreamSpec) -> list[StreamRun]:
    """Run the streams concurrently until each has processed its backlog.

    If one fails, the others are stopped and its error is raised. A stream that times out is stopped, and
    `WaitLimitExceeded` is raised once the others have finished. The next run's timeout starts only after it has
    committed the interrupted batch, however long that takes, so reruns eventually drain a backlog of any size.
    """
    if not streams:
        return []
    manager = streams[0].warehouse.spark.streams
    recorder = BatchProgressRecorder()
    drains: list[_DrainingQuery] = []
    manager.addListener(recorder)
    try:
        for stream in streams:
            drains.append(_DrainingQuery(stream))
        pending = drains
        while pending:
            pending = [drain for drain in pending if not drain.has_ended()]
        queries = [drain.query for drain in drains]
        recorder.await_ends(queries)
    finally:
        for drain in drains:
            drain.query.stop()
        manager.removeListener(recorder)
    batches_per_query = recorder.take(queries)
    runs = [
        StreamRun(drain.stream.name, batches, drain.overdue)
        for drain, batches in zip(drains, batches_per_query, strict=True)
    ]
    if any(run.hit_wait_limit for run in runs):
        raise WaitLimitExceeded(runs)
    return runs


class _DrainingQuery:
    """Runs a stream with the `availableNow` trigger and enforces its timeout."""

    def __init__(self, stream: StreamSpec) -> None:
        self.stream, self.overdue = stream, False
        self._replayed = stream.open_batch()
        self._since = time.monotonic()
        self.query = stream.start(availableNow=True)

    def has_ended(self) -> bool:
        """Poll for termination, stopping the query if it has timed out and has an uncommitted batch to replay."""
        if self.query.awaitTermination(_POLL_SECONDS):
            return True
        if (timeout := self.stream.wait_limit) is None:
            return False
        if self._replayed is not None:
            self._since = time.monotonic()
            self._replayed = (
                self._replayed if self.stream.open_batch() == self._replayed else None
            )
        elif (
            time.monotonic() - self._since > timeout
            and self.stream.open_batch() is not None
        ):
            self.query.stop()
            self.overdue = True
        return self.overdue


class RunningStreams:
    """A context manager that runs streams with a processing-time trigger of `interval` and stops them on exit."""

    def __init__(self, spark: SparkSession, interval: timedelta) -> None:
        self._manager = spark.streams
        self._interval = interval
        self._recorder = BatchProgressRecorder()
        self._queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        self._manager.addListener(self._recorder)
        return self

    def __exit__(self, *_: object) -> None:
        try:
            self.stop()
            self._recorder.await_ends(self._queries.values())
        finally:
            self._manager.removeListener(self._recorder)

    def start_layer(self, *streams: StreamSpec) -> None:
        """Start streams that depend only on upstream layers, and wait until they have caught up.

        Otherwise, after long downtime, one input's backlog could close windows before another's is processed.
        """
        for stream in streams:
            self._queries[stream.name] = stream.start(
                processingTime=format_interval(self._interval)
            )
        for stream in streams:
            _await_first_batch(self._queries[stream.name])

    def catch_up(self) -> None:
        """Block until every layer has processed all available data. Returns only once the topics are idle."""
        for query in self._queries.values():
            query.processAllAvailable()

    def watch(self, stop_event: threading.Event, duration: timedelta) -> None:
        """Block for `duration` or until `stop_event` is set. If a stream fails before that, raise its error."""
        deadline = time.monotonic() + duration.total_seconds()
        while not stop_event.is_set() and time.monotonic() < deadline:
            for query in self._queries.values():
                query.awaitTermination(_POLL_SECONDS)

    def new_batches(self) -> list[StreamRun]:
        """Return the progress of each stream that has completed batches since the last call."""
        stream_batches = zip(
            self._queries, self._recorder.take(self._queries.values()), strict=True
        )
        return [StreamRun(name, batches) for name, batches in stream_batches if batches]

    def stop(self) -> None:
        """Stop the streams in start order, letting in-flight batches finish within a shared grace period."""
        deadline = time.monotonic() + _STOP_GRACE_SECONDS
        for query in self._queries.values():
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and time.monotonic() < deadline
            ):
                time.sleep(_POLL_SECONDS)
            query.stop()


def _await_first_batch(query: StreamingQuery) -> None:
    """Wait until the query has processed its initial backlog or found no data.

    Waiting for all available data would block forever on a busy topic.
    """
    while query.lastProgress is None and not query.status["message"].startswith(
        "Waiting for"
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
