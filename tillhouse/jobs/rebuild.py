"""Reset tables in an existing warehouse and backfill them and their downstream dependants from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from tillhouse import catalog
from tillhouse.catalog import EMPLOYEE_CHANGES, EXPENSES, RAW_TABLES, REGIONS, SALES
from tillhouse.jobs import gold, history, silver
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.progress import drain_and_log
from tillhouse.streaming.runner import StreamSpec


class _StreamJob(NamedTuple):
    """A streaming job's target table, source tables and stream factory."""

    table: TableSpec
    reads: tuple[TableSpec, ...]
    stream: Callable[[Warehouse], StreamSpec]


def _single_source_job(
    table: TableSpec, source: TableSpec, stream: Callable[..., StreamSpec]
) -> _StreamJob:
    return _StreamJob(
        table, (source,), lambda warehouse: stream(warehouse, warehouse.table(source))
    )


def _report_job(
    table: TableSpec, stream: Callable[..., StreamSpec], *sources: TableSpec
) -> _StreamJob:
    return _StreamJob(
        table,
        sources,
        lambda warehouse: stream(warehouse, silver.get_clean_tables(warehouse)).within(
            None
        ),
    )


# Layers are in dependency order: each reads only tables written upstream of it.
_JOB_LAYERS = (
    (
        _single_source_job(SALES, RAW_TABLES["sales"], silver.sales_stream),
        _single_source_job(
            catalog.DEDUPLICATED_SALES,
            RAW_TABLES["sales"],
            silver.deduplicated_sales_stream,
        ),
        _single_source_job(EXPENSES, RAW_TABLES["expenses"], silver.expenses_stream),
        _single_source_job(REGIONS, RAW_TABLES["regions"], silver.regions_stream),
        _single_source_job(
            EMPLOYEE_CHANGES, RAW_TABLES["employees"], silver.employee_changes_stream
        ),
    ),
    (
        _single_source_job(
            catalog.EMPLOYEE_HISTORY, EMPLOYEE_CHANGES, history.history_stream
        ),
        _single_source_job(
            catalog.COLLAPSED_HISTORY,
            EMPLOYEE_CHANGES,
            history.collapsed_history_stream,
        ),
        _report_job(catalog.HOURLY_SALES, gold.hourly_sales_stream, SALES, REGIONS),
        _report_job(catalog.DAILY_SALES, gold.daily_sales_stream, SALES, REGIONS),
        _report_job(
            catalog.HOURLY_EXPENSES, gold.hourly_expenses_stream, EXPENSES, REGIONS
        ),
        _report_job(
            catalog.HOURLY_PROFIT, gold.hourly_profit_stream, SALES, EXPENSES, REGIONS
        ),
        _report_job(
            catalog.DAILY_PROFIT, gold.daily_profit_stream, SALES, EXPENSES, REGIONS
        ),
        _report_job(
            catalog.HOURLY_PROFIT_BY_ID,
            gold.hourly_profit_by_id_stream,
            SALES,
            EXPENSES,
        ),
        _report_job(
            catalog.LIVE_DAILY_PROFIT, gold.live_daily_profit_stream, SALES, EXPENSES
        ),
    ),
)


def rebuild(warehouse: Warehouse, *tables: TableSpec) -> set[str]:
    """Reset and backfill `tables` and any downstream jobs in use. Return the `home` of each rebuilt table.

    Stored data is replayed as a single backlog with no wait limit, so reports recover their late rows. Raw and
    unrelated tables keep their data and progress. Stop the streams before running this, and rerun it if it fails.
    """
    homes = reset_with_dependants(warehouse, *tables)
    for layer in _JOB_LAYERS:
        streams = [job.stream(warehouse) for job in layer if job.table.home in homes]
        drain_and_log(warehouse.table(catalog.STREAM_PROGRESS), *streams)
    if homes & {SALES.home, EXPENSES.home, REGIONS.home}:
        _refresh_stored_weeks(warehouse)
        homes |= {catalog.WEEK_TO_DATE_PROFIT.home, catalog.WEEKLY_PROFIT.home}
    return homes


def reset_with_dependants(warehouse: Warehouse, *tables: TableSpec) -> set[str]:
    """Reset the streams that write `tables` and all downstream streams that have run. Return each table's `home`."""
    jobs = [job for layer in _JOB_LAYERS for job in layer]
    homes = {table.home for table in tables}
    if unknown_homes := homes - {job.table.home for job in jobs}:
        raise ValueError(f"No stream fills {sorted(unknown_homes)} from stored tables")
    for job in jobs:
        if any(source.home in homes for source in job.reads) and warehouse.has_streamed(
            job.table
        ):
            homes.add(job.table.home)
    if catalog.EMPLOYEE_HISTORY.home in homes:
        history.reset_reader_offset(warehouse)
    # Reset downstream streams first, so a failure never leaves one with stale offsets into a recreated table.
    warehouse.reset(*[job.table for job in reversed(jobs) if job.table.home in homes])
    return homes


def _refresh_stored_weeks(warehouse: Warehouse) -> None:
    """Recompute the weekly reports for the dates they already contain."""
    clean_dfs = [warehouse.read(spec) for spec in (SALES, EXPENSES, REGIONS)]
    for (as_of,) in (
        warehouse.read(catalog.WEEK_TO_DATE_PROFIT)
        .select("as_of_date")
        .distinct()
        .collect()
    ):
        gold.refresh_week_to_date(warehouse, *clean_dfs, as_of)
    for (week_start,) in (
        warehouse.read(catalog.WEEKLY_PROFIT).select("week_start").distinct().collect()
    ):
        gold.refresh_previous_week(
            warehouse, *clean_dfs, week_start + timedelta(weeks=1)
        )
