"""A progress log of micro-batch metrics: input rows, state size and dropped late rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillhouse.operators.windows import ROWS_BY_WINDOW
from tillhouse.sources.tables import VersionedTable, create_literal_df
from tillhouse.streaming.runner import (
    StreamSpec,
    StreamRun,
    WaitLimitExceeded,
    drain_streams,
)

logger = logging.getLogger(__name__)

PROGRESS_LOG_SCHEMA = (
    "run_no int, stream string, batch_id bigint, input_rows bigint, watermark timestamp, state_rows bigint, "
    "state_bytes bigint, dropped_as_late bigint, started_at timestamp, duration_ms bigint, hit_wait_limit boolean"
)


def drain_and_log(log_table: VersionedTable, *streams: StreamSpec) -> None:
    """Drain the streams and append their batch metrics to `log_table`, even if the run times out."""
    try:
        runs = drain_streams(*streams)
    except WaitLimitExceeded as error:
        log_progress(log_table, error.runs)
        raise
    log_progress(log_table, runs)


def rerun_until_drained(log_table: VersionedTable, stream: StreamSpec) -> None:
    """Restart a stream whenever it times out, as a scheduler would, and log every run."""
    while True:
        with suppress(WaitLimitExceeded):
            return drain_and_log(log_table, stream)


def count_dropped_late_rows(run: StreamRun) -> int:
    """Count the input rows that the run dropped because their window had closed."""
    return sum(_iter_late_row_counts(run))


def log_progress(log_table: VersionedTable, runs: Sequence[StreamRun]) -> None:
    """Append the batch metrics of `runs` to `log_table` under the next run number."""
    if not runs:
        return
    run_no = len(log_table.writes()) + 1
    for run in runs:
        logger.info(
            "Run %d of %s: %d batches, %d late drops",
            run_no,
            run.stream,
            len(run.batches),
            count_dropped_late_rows(run),
        )
    rows = [
        (run_no, run.stream, *metrics, run.hit_wait_limit)
        for run in runs
        for metrics in _iter_batch_metrics(run)
    ]
    log_table.append(create_literal_df(log_table.spark, PROGRESS_LOG_SCHEMA, *rows))


def _iter_batch_metrics(run: StreamRun) -> Iterator[tuple]:
    """Yield the metrics of each batch, or one placeholder row if the run completed no batches."""
    if not run.batches:
        yield None, 0, None, None, None, 0, None, None
    for batch, late_row_count in zip(
        run.batches, _iter_late_row_counts(run), strict=True
    ):
        yield (
            batch.batchId,
            batch.numInputRows,
            _parse_watermark(batch),
            sum(state.numRowsTotal for state in batch.stateOperators),
            sum(state.memoryUsedBytes for state in batch.stateOperators),
            late_row_count,
            datetime.fromisoformat(batch.timestamp),
            batch.batchDuration,
        )


def _iter_late_row_counts(run: StreamRun) -> Iterator[int]:
    """Yield, for each batch, the number of input rows whose window had already closed.

    Spark's metric is counted after partial aggregation, so it only shows whether any rows were dropped. A batch drops
    late rows using the previous batch's watermark. A drained run's final watermark is the next run's initial one.
    """
    for previous_batch, batch in zip(
        [*run.batches[:1], *run.batches], run.batches, strict=False
    ):
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in batch.stateOperators
        )
        if dropped_count and ROWS_BY_WINDOW in batch.observedMetrics:
            watermark_ms = (
                _parse_watermark(previous_batch) - datetime.fromtimestamp(0, UTC)
            ) // timedelta(milliseconds=1)
            dropped_count = sum(
                row_count
                for window_end_ms, row_count in batch.observedMetrics[ROWS_BY_WINDOW][
                    "counts"
                ]
                if window_end_ms <= watermark_ms
            )
        yield dropped_count


def _parse_watermark(batch: StreamingQueryProgress) -> datetime | None:
    watermark = batch.eventTime.get("watermark")
    return None if watermark is None else datetime.fromisoformat(watermark)
