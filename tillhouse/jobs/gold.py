"""Jobs that aggregate the clean tables into report tables.

Each stream reads from `clean`, a mapping of the `sales`, `expenses` and `regions` tables it needs. This is
normally `silver.get_clean_tables(warehouse)`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import month_start, get_previous_week_start
from tillhouse.operators.merge import upsert
from tillhouse.operators.windows import TumblingWindow
from tillhouse.plans import reports
from tillhouse.plans.reports import DAILY_WINDOW, HOURLY_WINDOW
from tillhouse.session import SHUFFLE_PARTITIONS_SETTING, cached, get_shuffle_partitions
from tillhouse.sources.tables import Table, VersionedTable
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.runner import StreamSpec, build_batch_writer

# Timeouts in seconds for a scheduled run to process its backlog. Profit reads two streams, so it gets longer.
WAIT_LIMIT = 200
PROFIT_WAIT_LIMIT = 250

# Tasks pre-aggregate the facts, and state holds one row per open window and region regardless of input volume.
STATE_PARTITIONS = 32


def hourly_sales_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = HOURLY_WINDOW,
    wait_limit: float | None = WAIT_LIMIT,
) -> StreamSpec:
    """Build a stream that appends hourly sales per region as each window closes."""
    report = reports.hourly_sales(clean["sales"].read_stream(), windows)
    return _build_report_stream(
        warehouse, catalog.HOURLY_SALES, report, clean["regions"], wait_limit
    )


def hourly_expenses_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = HOURLY_WINDOW,
    wait_limit: float | None = WAIT_LIMIT,
) -> StreamSpec:
    """Build a stream that appends hourly expenses per region as each window closes."""
    report = reports.hourly_expenses(clean["expenses"].read_stream(), windows)
    return _build_report_stream(
        warehouse, catalog.HOURLY_EXPENSES, report, clean["regions"], wait_limit
    )


def daily_sales_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = DAILY_WINDOW,
    wait_limit: float | None = WAIT_LIMIT,
) -> StreamSpec:
    """Build a stream that appends daily sales per region as each window closes."""
    report = reports.daily_sales(clean["sales"].read_stream(), windows)
    return _build_report_stream(
        warehouse, catalog.DAILY_SALES, report, clean["regions"], wait_limit
    )


def hourly_profit_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = HOURLY_WINDOW,
    wait_limit: float | None = PROFIT_WAIT_LIMIT,
    wait_for_both: bool = False,
) -> StreamSpec:
    """Build a stream that appends hourly profit per region as each window closes."""
    report = reports.hourly_profit(*_read_fact_streams(clean), windows, wait_for_both)
    return _build_report_stream(
        warehouse, catalog.HOURLY_PROFIT, report, clean["regions"], wait_limit
    )


def hourly_profit_by_id_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = HOURLY_WINDOW,
    wait_limit: float | None = None,
) -> StreamSpec:
    """Like `hourly_profit_stream`, but skip the region name lookup so that unknown regions are kept."""
    report = reports.hourly_profit(*_read_fact_streams(clean), windows)
    return _build_report_stream(
        warehouse, catalog.HOURLY_PROFIT_BY_ID, report, None, wait_limit
    )


def daily_profit_stream(
    warehouse: Warehouse,
    clean: Mapping[str, Table],
    windows: TumblingWindow = DAILY_WINDOW,
    wait_limit: float | None = PROFIT_WAIT_LIMIT,
) -> StreamSpec:
    """Build a stream that appends daily profit per region as each window closes."""
    report = reports.daily_profit(*_read_fact_streams(clean), windows)
    return _build_report_stream(
        warehouse, catalog.DAILY_PROFIT, report, clean["regions"], wait_limit
    )


def live_daily_profit_stream(
    warehouse: Warehouse, clean: Mapping[str, Table]
) -> StreamSpec:
    """Build a stream that upserts daily profit, including the current day and arbitrarily late data.

    State holds one row per day and region. Each micro-batch contains full totals for the days it changed
    rather than deltas, so the write is idempotent.
    """
    table = warehouse.table(catalog.LIVE_DAILY_PROFIT)
    totals = reports.with_profit(reports.daily_totals(*_read_fact_streams(clean)))
    report = totals.withColumnRenamed("event_date", "date").withColumn(
        "month_start", month_start("date")
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as updates:
            if months := table.partitions_of(updates):
                table.replace_partitions(
                    upsert(table.read(months), updates, ["date", "region_id"]),
                    months,
                    label,
                )

    writer = build_batch_writer(report, upsert_batch, mode="update")
    return StreamSpec(
        warehouse,
        catalog.LIVE_DAILY_PROFIT,
        writer,
        settings=_report_spark_conf(warehouse.spark),
    )


def live_daily_profit(warehouse: Warehouse, regions: DataFrame) -> DataFrame:
    """Read live daily profit joined to the current region names, so that renames also apply to earlier days."""
    return reports.with_city(
        warehouse.read(catalog.LIVE_DAILY_PROFIT).drop("month_start"), regions
    )


def refresh_week_to_date(
    warehouse: Warehouse,
    sales: DataFrame,
    expenses: DataFrame,
    regions: DataFrame,
    as_of: date,
) -> None:
    """Overwrite the week-to-date profit report."""
    report = reports.with_city(
        reports.week_to_date_profit(sales, expenses, as_of), regions
    )
    warehouse.table(catalog.WEEK_TO_DATE_PROFIT).overwrite(report)


def refresh_previous_week(
    warehouse: Warehouse,
    sales: DataFrame,
    expenses: DataFrame,
    regions: DataFrame,
    as_of: date,
) -> None:
    """Overwrite only the last full week's partition in the weekly history."""
    report = reports.with_city(
        reports.previous_week_profit(sales, expenses, as_of), regions
    )
    warehouse.table(catalog.WEEKLY_PROFIT).replace_partitions(
        report, [get_previous_week_start(as_of)]
    )


def _read_fact_streams(clean: Mapping[str, Table]) -> tuple[DataFrame, DataFrame]:
    return clean["sales"].read_stream(), clean["expenses"].read_stream()


def _build_report_stream(
    warehouse: Warehouse,
    spec: TableSpec[VersionedTable],
    report: DataFrame,
    regions: Table | None,
    wait_limit: float | None,
) -> StreamSpec:
    """Build a stream that appends closed windows to a table, adding city names if `regions` is given.

    Regions are reread for each micro-batch. A stream-static join would keep using the snapshot from query start.
    """
    table = warehouse.table(spec)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as closed_windows:
            # count() evaluates every partition, which is required for each to commit its state, even on a replay.
            if closed_windows.count():
                output_df = (
                    closed_windows
                    if regions is None
                    else reports.with_city(closed_windows, regions.read())
                )
                table.append(
                    output_df.withColumn("date", F.to_date("window_start")), label
                )

    return StreamSpec(
        warehouse,
        spec,
        build_batch_writer(report, append_batch),
        wait_limit,
        _report_spark_conf(warehouse.spark),
    )


def _report_spark_conf(spark: SparkSession) -> dict[str, str]:
    return {
        # Each state store partition writes a file per micro-batch.
        SHUFFLE_PARTITIONS_SETTING: str(
            min(get_shuffle_partitions(spark), STATE_PARTITIONS)
        ),
        # A task falls back to sort-based aggregation at this many sketches (default 128). Each is at most 4 KB.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    }
