"""Tests for gold report jobs: late data, restarts, crash recovery and weekly overwrites."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.builders import expense, jan_date, region, sale
from tests.support.failures import crash_on_writing
from tests.support.results import column, get_scanned_files, rows
from tests.support.sessions import get_executed_plan
from tillhouse import catalog
from tillhouse.jobs import gold, silver
from tillhouse.plans import reports
from tillhouse.streaming.progress import count_dropped_late_rows
from tillhouse.streaming.runner import drain_streams


@pytest.fixture
def arrive(warehouse, topics):
    """Return a helper that runs per-topic payloads through the cleaning streams and returns the silver tables."""

    def ingest(**payloads):
        for name, batch in payloads.items():
            topics[name].send(*batch)
        drain_streams(
            *silver.cleaning_streams(
                warehouse, {name: topics[name] for name in payloads}
            )
        )
        return silver.get_clean_tables(warehouse)

    ingest(regions=[region(1, "Northby")])
    return ingest


def make_sales_at(*clock_times):
    return [
        sale(int(time.replace(":", "")), f"2025-01-06 {time}:00")
        for time in clock_times
    ]


def test_late_rows_count_while_window_is_open_and_each_window_is_written_once(
    warehouse, arrive
):
    def run_batch(*clock_times):
        (stream_result,) = drain_streams(
            gold.hourly_sales_stream(
                warehouse, arrive(sales=make_sales_at(*clock_times))
            )
        )
        return rows(
            warehouse.read(catalog.HOURLY_SALES), "hour", "total_orders", "city"
        ), count_dropped_late_rows(stream_result)

    assert run_batch("10:00", "12:10") == ([(10, 1, "Northby")], 0)
    assert run_batch("10:05", "10:06", "10:59", "11:05", "12:11") == (
        [(10, 1, "Northby")],
        3,
    )
    arrive(regions=[region(1, "Renamed")])
    assert run_batch("20:00") == (
        [(10, 1, "Northby"), (11, 1, "Renamed"), (12, 2, "Renamed")],
        0,
    )


def test_backlog_writes_about_one_file_per_date(warehouse, arrive):
    days = range(1, 21)
    timestamps = [
        f"2025-01-{day:02} {hour:02}:00:00" for day in days for hour in range(24)
    ]
    drain_streams(
        gold.hourly_sales_stream(
            warehouse,
            arrive(sales=[sale(*sale_args) for sale_args in enumerate(timestamps, 1)]),
        )
    )
    assert (
        len(days)
        <= len(get_scanned_files(warehouse.read(catalog.HOURLY_SALES)))
        <= 1.5 * len(days)
    )


def test_longer_watermark_delay_keeps_windows_open(warehouse, arrive):
    long_delay_window = replace(reports.HOURLY_WINDOW, delay=timedelta(hours=2))
    for clock_times in [("10:00", "12:10"), ("10:05", "13:00")]:
        drain_streams(
            gold.hourly_sales_stream(
                warehouse, arrive(sales=make_sales_at(*clock_times)), long_delay_window
            )
        )
    assert rows(warehouse.read(catalog.HOURLY_SALES), "hour", "total_orders") == [
        (10, 2)
    ]


def test_windows_closed_during_crash_are_written_on_restart(warehouse, arrive):
    silver_tables = arrive(sales=make_sales_at("10:00", "12:00"), expenses=[expense(1)])
    with crash_on_writing(warehouse.table(catalog.HOURLY_PROFIT)):
        drain_streams(gold.hourly_profit_stream(warehouse, silver_tables))
    drain_streams(gold.hourly_profit_stream(warehouse, silver_tables))
    assert rows(warehouse.read(catalog.HOURLY_PROFIT), "hour", "profit") == [(10, 60)]


@pytest.mark.parametrize(
    ("wait", "profits"), [(False, [[60], [60], [60]]), (True, [[], [], [20]])]
)
def test_sales_advance_watermark_past_lagging_expenses_unless_waiting_for_both(
    warehouse, arrive, wait, profits
):
    batches = [
        {"sales": make_sales_at("10:00", "15:00"), "expenses": [expense(1)]},
        {"expenses": [expense(2), expense(3, "2025-01-06 15:00:00")]},
        {
            "sales": make_sales_at("15:01"),
            "expenses": [expense(4, "2025-01-06 15:01:00")],
        },
    ]
    for payloads, expected in zip(batches, profits, strict=True):
        drain_streams(
            gold.hourly_profit_stream(warehouse, arrive(**payloads), wait_for_both=wait)
        )
        assert column(warehouse.read(catalog.HOURLY_PROFIT), "profit") == expected


def test_live_daily_profit_counts_late_rows_exactly_once_after_crash(warehouse, arrive):
    drain_streams(
        gold.live_daily_profit_stream(
            warehouse, arrive(sales=[sale(1), sale(2, "2025-01-31 10:00:00")])
        )
    )
    silver_tables = arrive(expenses=[expense(1)])
    with crash_on_writing(warehouse.table(catalog.LIVE_DAILY_PROFIT)):
        drain_streams(gold.live_daily_profit_stream(warehouse, silver_tables))
    drain_streams(gold.live_daily_profit_stream(warehouse, silver_tables))
    live_profit_df = gold.live_daily_profit(warehouse, silver_tables["regions"].read())
    assert rows(live_profit_df, "date", "profit") == [
        (jan_date(6), 60),
        (jan_date(31), 100),
    ]


def test_weekly_refresh_overwrites_target_week_even_with_empty_result(
    warehouse, arrive
):
    next_week_start = "2025-01-13 00:00:00"
    silver_tables = arrive(
        sales=[sale(1), sale(2, next_week_start)],
        expenses=[expense(1), expense(2, next_week_start)],
    )
    sales_df, expenses_df, regions_df = (
        silver_tables[name].read() for name in ("sales", "expenses", "regions")
    )
    for day in (15, 22, 22):
        gold.refresh_previous_week(
            warehouse, sales_df, expenses_df, regions_df, jan_date(day)
        )
    assert column(warehouse.read(catalog.WEEKLY_PROFIT), "week_start") == [
        jan_date(6),
        jan_date(13),
    ]
    gold.refresh_previous_week(
        warehouse, sales_df.limit(0), expenses_df, regions_df, jan_date(22)
    )
    assert column(warehouse.read(catalog.WEEKLY_PROFIT), "week_start") == [jan_date(6)]


def test_weekly_report_prunes_partitions_and_columns(arrive):
    silver_tables = arrive(sales=[sale(1)], expenses=[expense(1)])
    plan = get_executed_plan(
        reports.week_to_date_profit(
            silver_tables["sales"].read(), silver_tables["expenses"].read(), jan_date(8)
        )
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    for scan in scans:
        assert ">= 2025-01-06" in scan.partition("PartitionFilters")[2]
        assert "employee_id" not in scan
