"""Entry points that orchestrate the jobs. Jobs exchange data only through stored tables.

A failed job fails its flow. Each job tracks its own progress, so the next run resumes from there.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from tillhouse import catalog
from tillhouse.jobs import bronze, gold, history, loads, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.progress import drain_and_log, log_progress
from tillhouse.streaming.runner import RunningStreams, StreamSpec, drain_streams

_INTERVALS_PER_LOG_ENTRY = 10


def run_stream_flow(
    warehouse: Warehouse,
    topics: Mapping[str, Topic],
    as_of: date,
    past_weeks: int = 1,
    wait_limit: float | None = None,
) -> None:
    """Process the four topics through the raw and clean tables into the employee history and all reports.

    `past_weeks` is the number of full weeks before `as_of` to recompute in the weekly history.
    `wait_limit` overrides the report streams' default timeouts, for runs with an unusual backlog.
    """
    run_streams(warehouse, topics, wait_limit)
    clean_dfs = [
        warehouse.by_name(spec)
        for spec in (catalog.SALES, catalog.EXPENSES, catalog.REGIONS)
    ]

    def refresh_past_weeks() -> None:
        for weeks_back in reversed(range(past_weeks)):
            gold.refresh_previous_week(
                warehouse, *clean_dfs, as_of - timedelta(weeks=weeks_back)
            )

    run_concurrently(
        warehouse.spark,
        [
            partial(gold.refresh_week_to_date, warehouse, *clean_dfs, as_of),
            refresh_past_weeks,
        ],
    )


def run_streams(
    warehouse: Warehouse, topics: Mapping[str, Topic], wait_limit: float | None = None
) -> None:
    """Run the streams of `run_stream_flow` layer by layer, without refreshing the weekly reports."""
    progress_table = warehouse.table(catalog.STREAM_PROGRESS)
    drain_and_log(progress_table, *bronze.ingestion_streams(warehouse, topics))
    warehouse.create(*catalog.STREAM_FLOW_TABLES)
    drain_and_log(progress_table, *_cleaning_streams(warehouse, topics))
    warehouse.create(catalog.EMPLOYEE_CHANGES)
    clean_tables = silver.get_clean_tables(warehouse)
    report_streams = [
        gold.hourly_sales_stream(warehouse, clean_tables),
        gold.hourly_expenses_stream(warehouse, clean_tables),
        gold.daily_sales_stream(warehouse, clean_tables),
        gold.hourly_profit_stream(warehouse, clean_tables),
        gold.daily_profit_stream(warehouse, clean_tables),
    ]
    if wait_limit is not None:
        report_streams = [stream.within(wait_limit) for stream in report_streams]
    drain_and_log(
        progress_table,
        history.history_stream(warehouse, clean_tables["employees"]),
        *report_streams,
    )


def run_batch_flow(
    warehouse: Warehouse, topics: Mapping[str, Topic], as_of: date
) -> None:
    """Ingest the four topics, run the incremental loads, and refresh the regions and the sales summary."""
    drain_streams(*bronze.ingestion_streams(warehouse, topics))
    warehouse.create(*catalog.BATCH_FLOW_TABLES)
    loads.load_topics(
        warehouse,
        {name: warehouse.read(spec) for name, spec in catalog.RAW_TABLES.items()},
    )
    loads.refresh_recent_sales(warehouse, warehouse.read(catalog.BATCH_SALES), as_of)


@contextmanager
def hourly_reports_running(
    warehouse: Warehouse, topics: Mapping[str, Topic], interval: timedelta
) -> Iterator[RunningStreams]:
    """Run ingestion, cleaning and the hourly reports concurrently, triggered every `interval`, until the block exits.

    The streams share checkpoints with `run_stream_flow`, so a deployment can switch between the two.
    """
    clean_tables = silver.get_clean_tables(warehouse)
    with RunningStreams(warehouse.spark, interval) as streams:
        streams.start_layer(*bronze.ingestion_streams(warehouse, topics))
        streams.start_layer(*_cleaning_streams(warehouse, topics))
        streams.start_layer(
            gold.hourly_sales_stream(warehouse, clean_tables),
            gold.hourly_expenses_stream(warehouse, clean_tables),
            gold.hourly_profit_stream(warehouse, clean_tables, wait_for_both=True),
        )
        yield streams
    log_progress(warehouse.table(catalog.STREAM_PROGRESS), streams.new_batches())


def run_hourly_reports(
    warehouse: Warehouse,
    topics: Mapping[str, Topic],
    interval: timedelta,
    stop_event: threading.Event,
) -> None:
    """Run the hourly reports and log micro-batch progress until `stop_event` is set."""
    with hourly_reports_running(warehouse, topics, interval) as streams:
        while not stop_event.is_set():
            streams.watch(stop_event, interval * _INTERVALS_PER_LOG_ENTRY)
            log_progress(
                warehouse.table(catalog.STREAM_PROGRESS), streams.new_batches()
            )


def _cleaning_streams(warehouse: Warehouse, topics: Iterable[str]) -> list[StreamSpec]:
    return silver.cleaning_streams(
        warehouse, {name: warehouse.table(catalog.RAW_TABLES[name]) for name in topics}
    )
