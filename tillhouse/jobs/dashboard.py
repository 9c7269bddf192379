"""Read-only dashboard queries that use only the stored report tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import week_start
from tillhouse.operators.joins import union_with_label
from tillhouse.plans import reports
from tillhouse.sources.warehouse import Warehouse


def build_panels(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return `sales`, `expenses` and `profit` by `panel`, `period_start` and `city`, for closed windows only.

    `sales_vs_expenses` reconciles the two hourly reports, `recent_hours` shows hourly profit starting the day
    before `as_of`, and `sunday_weeks` rolls daily profit up into weeks starting on Sunday. Regions with the same
    name are aggregated together, and unnamed regions are excluded.
    """
    specs = (
        catalog.HOURLY_SALES,
        catalog.HOURLY_EXPENSES,
        catalog.HOURLY_PROFIT,
        catalog.DAILY_PROFIT,
    )
    hourly_sales, hourly_expenses, hourly_profit, daily_profit = (
        warehouse.locate(spec).read() for spec in specs
    )
    hour = F.col("window_start")
    week = week_start("date", "sunday").cast("timestamp")
    panels = {
        "sales_vs_expenses": _aggregate_by_city(
            reports.reconcile_hourly_reports(hourly_sales, hourly_expenses),
            hour,
            "total_revenue",
            "total_spent",
        ),
        "recent_hours": _aggregate_by_city(
            reports.recent_hours(hourly_profit, as_of),
            hour,
            "total_sales",
            "total_expenses",
        ),
        "sunday_weeks": _aggregate_by_city(
            daily_profit, week, "total_sales", "total_expenses"
        ),
    }
    return union_with_label(panels, "panel").withColumn(
        "profit", F.col("sales") - F.col("expenses")
    )


def _aggregate_by_city(
    report: DataFrame, period: Column, sales_col: str, expenses_col: str
) -> DataFrame:
    grouped = report.dropna(subset=["city"]).groupBy(
        period.alias("period_start"), "city"
    )
    return grouped.agg(
        F.sum(sales_col).alias("sales"), F.sum(expenses_col).alias("expenses")
    )
