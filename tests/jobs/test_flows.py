"""End-to-end tests for flows: failure recovery, processing-time triggers and the CLI."""

import threading
import time
from datetime import timedelta

import pytest

from tests.support.builders import change, expense, jan_date, region, sale
from tests.support.failures import crash_on_writing
from tests.support.results import column, query_duckdb, rows
from tillhouse import catalog, cli
from tillhouse.jobs import flows
from tillhouse.queries import bookings, ingestion, loads


@pytest.fixture
def morning(topics):
    topics["regions"].send(region(1, "Northby"))
    topics["employees"].send(change("I", 1))
    topics["sales"].send(sale(1), sale(2, "2025-01-06 12:00:00"))
    topics["expenses"].send(expense(1), expense(2, "2025-01-06 12:00:00"))
    return topics


def test_job_failure_fails_flow_and_next_run_resumes(warehouse, morning):
    with crash_on_writing(warehouse.table(catalog.EXPENSES)):
        flows.run_stream_flow(warehouse, morning, jan_date(8))
    assert warehouse.read(catalog.HOURLY_PROFIT).isEmpty()
    flows.run_stream_flow(warehouse, morning, jan_date(8))
    assert column(warehouse.read(catalog.HOURLY_PROFIT), "profit") == [60]
    assert column(warehouse.read(catalog.WEEK_TO_DATE_PROFIT), "profit") == [120]
    assert column(warehouse.read(catalog.EMPLOYEE_HISTORY), "is_current") == [True]


def test_report_streams_process_new_messages_across_restarts(spark, warehouse, morning):
    for hour in (14, 16):
        with flows.hourly_reports_running(
            warehouse, morning, timedelta(milliseconds=200)
        ) as active_streams:
            morning["sales"].send(sale(1), sale(hour, f"2025-01-06 {hour}:00:00"))
            morning["expenses"].send(expense(hour, f"2025-01-06 {hour}:00:00"))
            active_streams.catch_up()
        assert spark.streams.active == []
    assert rows(warehouse.read(catalog.HOURLY_PROFIT), "hour", "profit") == [
        (10, 60),
        (12, 60),
        (14, 60),
    ]
    assert column(warehouse.read(catalog.HOURLY_SALES), "total_revenue") == [100] * 3
    assert column(warehouse.read(catalog.HOURLY_EXPENSES), "total_spent") == [40] * 3
    assert (
        sum(
            column(
                warehouse.read(catalog.STREAM_PROGRESS).filter(
                    "stream = 'bronze_sales'"
                ),
                "input_rows",
            )
        )
        == 6
    )


def test_report_streams_start_with_empty_sales_topic(warehouse, topics):
    topics["regions"].send(region(1, "Northby"))
    with flows.hourly_reports_running(
        warehouse, topics, timedelta(milliseconds=200)
    ) as active_streams:
        topics["sales"].send(sale(1), sale(2, "2025-01-07 12:00:00"), sale(3, None))
        active_streams.catch_up()
    assert column(warehouse.read(catalog.HOURLY_SALES), "total_revenue") == [100]


def test_report_streams_start_under_continuous_input_and_run_until_stopped(
    spark, warehouse, morning
):
    stop_event = threading.Event()
    deadline = time.monotonic() + 120

    def produce_sales_until_first_report():
        while (
            not warehouse.table(catalog.HOURLY_PROFIT).writes()
            and time.monotonic() < deadline
        ):
            morning["sales"].send(sale(2))
            time.sleep(0.2)
        stop_event.set()

    threading.Thread(target=produce_sales_until_first_report, daemon=True).start()
    flows.run_hourly_reports(warehouse, morning, timedelta(seconds=2), stop_event)
    assert time.monotonic() < deadline
    assert column(warehouse.read(catalog.HOURLY_PROFIT), "profit") == [60]
    assert spark.streams.active == []


def test_cli_queries_alters_repairs_and_rebuilds_warehouse(warehouse, morning, capsys):
    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root.path])
        return capsys.readouterr().out

    morning["sales"].send(
        sale(3, region_id=None), sale(4, quantity=None), sale(4, "2025-01-01 00:00:00")
    )
    morning["expenses"].send(expense(3, employee_id=None))
    flows.run_stream_flow(warehouse, morning, jan_date(8))
    dashboard_output = run_cli("dashboard", "--as-of", "2025-01-07")
    assert (
        dashboard_output.count("|2025-01-06 10:00:00|Northby|100  |40      |60    |")
        == 2
    )

    assert (
        run_cli("repair-sales", "regions")
        == run_cli("repair-sales", "resends")
        == "1 won back\n"
    )
    run_cli("add-column", "silver_sales", "quarter int", "--after", "sales_id")
    run_cli("backfill", "silver_sales", "quarter", "quarter(event_date)")
    run_cli("repair-sales", "weeks")
    sales_df = warehouse.read(catalog.SALES)
    assert rows(sales_df, *sales_df.columns[:2], "week_of_month") == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 1, 1),
    ]

    run_cli("replay-expenses", "--rules", "batch")
    assert column(warehouse.read(catalog.EXPENSES), "expense_id") == [1, 2, 3]
    sales_writes_before = warehouse.table(catalog.HOURLY_SALES).writes()
    assert "gold/hourly_expenses" in run_cli("rebuild", "silver_expenses")
    assert column(warehouse.read(catalog.HOURLY_EXPENSES), "total_spent") == [40]
    assert column(warehouse.read(catalog.WEEK_TO_DATE_PROFIT), "profit") == [220]
    assert warehouse.table(catalog.HOURLY_SALES).writes() == sales_writes_before
    assert "|3   |" in run_cli("sql", "SELECT count(*) AS rows FROM bronze_expenses")

    flows.run_stream_flow(warehouse, morning, jan_date(8))
    assert rows(warehouse.read(catalog.HOURLY_PROFIT), "date", "profit") == [
        (jan_date(1), 100),
        (jan_date(6), 160),
    ]
    with pytest.raises(ValueError, match="No stream fills"):
        run_cli("rebuild", "bronze_sales")


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        (
            ["stream-flow", "--as-of", "2025-02-05"],
            "silver_sales",
            ingestion.CLEAN_SALES_SQL,
        ),
        (["batch-flow"], "batch_sales", loads.LOADED_SALES_SQL),
        (["merge-bookings"], "bookings_sales", bookings.MERGED_BOOKINGS_SQL),
    ],
    ids=["stream", "batch", "bookings"],
)
def test_cli_flow_writes_tables_queryable_with_sql(
    warehouse, tiny_sample, capsys, command, table, statement
):
    warehouse_args = ["--warehouse", warehouse.root.path]
    cli.main([*command, "--input", tiny_sample, *warehouse_args])
    cli.main(["compact-sales", "--dates", "2025-01-06", *warehouse_args])
    cli.main(["sql", f"SELECT sum(amount) AS total FROM {table}", *warehouse_args])
    assert (
        f"|{sum(filter(None, column(query_duckdb(tiny_sample, statement), 'amount')))}|"
        in capsys.readouterr().out
    )


def test_cli_writes_named_query_result(spark, warehouse, tiny_sample, capsys):
    path_args = ["--input", tiny_sample, "--warehouse", warehouse.root.path]
    cli.main(["query", "ingestion.profile_hobbies", *path_args])
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert rows(result_df) == rows(query_duckdb(tiny_sample, ingestion.HOBBIES_SQL))
    with pytest.raises(SystemExit):
        cli.main(["query", "ingestion.missing", *path_args])
