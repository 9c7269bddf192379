"""Records the progress of every micro-batch, since Spark retains only the last 100 updates per query."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)

_DELIVERY_TIMEOUT_SECONDS = 120


class BatchProgressRecorder(StreamingQueryListener):
    """Buffers batch progress for a session's streaming queries until `take` is called."""

    def __init__(self) -> None:
        self._batches: dict[str, list[StreamingQueryProgress]] = defaultdict(list)
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no progress."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Record a batch's progress, ignoring updates from idle triggers."""
        if "addBatch" in event.progress.durationMs:
            with self._changed:
                self._batches[str(event.progress.runId)].append(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """Mark the query as terminated, meaning all of its progress events have been delivered."""
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def await_ends(self, stopped_queries: Collection[StreamingQuery]) -> None:
        """Wait for the termination events of stopped queries, which Spark delivers asynchronously."""
        run_ids = {query.runId for query in stopped_queries}
        with self._changed:
            if not self._changed.wait_for(
                lambda: run_ids <= self._ended, _DELIVERY_TIMEOUT_SECONDS
            ):
                logger.warning(
                    "Spark dropped events of a stopped stream; its progress log may lack batches"
                )

    def take(
        self, queries: Collection[StreamingQuery]
    ) -> list[list[StreamingQueryProgress]]:
        """Return each query's batch progress since the last call, discarding that of all other queries."""
        run_ids = [query.runId for query in queries]
        with self._changed:
            batches_by_run_id, self._batches = self._batches, defaultdict(list)
        return [batches_by_run_id[run_id] for run_id in run_ids]
