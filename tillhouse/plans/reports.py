"""Hourly, daily and weekly reports of sales, expenses and profit per region.

The hourly and daily reports accept clean facts as batch or streaming DataFrames. All reports aggregate by
`region_id`; `with_city` then adds region names to the small result, avoiding a join on the fact tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    WeekOfMonthRule,
    day_name,
    is_weekend,
    get_previous_week_start,
    week_of_month,
)
from tillhouse.functions.measures import distinct_count, profit_columns, safe_ratio
from tillhouse.operators.joins import join_totals, join_dimension
from tillhouse.operators.periods import (
    previous_week,
    trailing_days,
    week_to_date,
    with_week_start,
)
from tillhouse.operators.windows import TumblingWindow

HOURLY_WINDOW = TumblingWindow(size=timedelta(hours=1), delay=timedelta(minutes=30))
DAILY_WINDOW = TumblingWindow(size=timedelta(days=1), delay=timedelta(days=1))

REGION_KEYS = ["region_id"]


def with_city(report: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region name as a `city` column after `region_id`, dropping rows with no matching region."""
    city_index = report.columns.index("region_id") + 1
    joined = join_dimension(
        report,
        regions.select("region_id", F.col("region_name").alias("city")),
        "region_id",
    )
    return joined.select(
        *report.columns[:city_index], "city", *report.columns[city_index:]
    )


def ledger(sales: DataFrame, expenses: DataFrame, *columns: str) -> DataFrame:
    """Union sales and expenses into one DataFrame with `columns`, `earned` and `spent`.

    Aggregating the union avoids joining two aggregates and preserves groups found in only one input.
    """
    zero = F.lit(0).cast("bigint")
    return sales.select(
        *columns, F.col("amount").alias("earned"), zero.alias("spent")
    ).unionByName(
        expenses.select(
            *columns, zero.alias("earned"), F.col("expense_amount").alias("spent")
        )
    )


def ledger_totals() -> list[Column]:
    """Return the `total_sales` and `total_expenses` aggregate expressions for a ledger."""
    return [
        F.sum("earned").alias("total_sales"),
        F.sum("spent").alias("total_expenses"),
    ]


def with_profit(totals: DataFrame) -> DataFrame:
    """Add profit and margin columns derived from `total_sales` and `total_expenses`."""
    return totals.withColumns(profit_columns("total_sales", "total_expenses"))


def hourly_sales(
    sales: DataFrame, windows: TumblingWindow = HOURLY_WINDOW
) -> DataFrame:
    """Aggregate revenue, units, orders and distinct products per closed hourly window and region."""
    measures = _sales_measures()
    return windows.aggregate(windows.watermarked(sales), REGION_KEYS, measures).select(
        "window_start",
        "window_end",
        F.hour("window_start").alias("hour"),
        "region_id",
        *measures,
        safe_ratio("total_revenue", "total_orders").alias("aov"),
        safe_ratio("total_units_sold", "uniq_prods_sold").alias("avg_units_per_prod"),
    )


def daily_sales(sales: DataFrame, windows: TumblingWindow = DAILY_WINDOW) -> DataFrame:
    """Aggregate sales measures per closed daily window and region, adding calendar columns."""
    measures = _sales_measures()
    return windows.aggregate(windows.watermarked(sales), REGION_KEYS, measures).select(
        F.to_date("window_start").alias("window_start"),
        F.to_date("window_end").alias("window_end"),
        week_of_month("window_start", WeekOfMonthRule.SALES).alias("week_of_month"),
        day_name("window_start").alias("day"),
        is_weekend("window_start").alias("is_weekend"),
        "region_id",
        *measures,
        safe_ratio("total_units_sold", "uniq_prods_sold").alias("avg_units_per_prod"),
    )


def hourly_expenses(
    expenses: DataFrame, windows: TumblingWindow = HOURLY_WINDOW
) -> DataFrame:
    """Aggregate total spend, average expense and distinct employees per closed hourly window and region."""
    measures = {
        "total_spent": F.sum("expense_amount"),
        "avg_spent_per_event": F.avg("expense_amount"),
        "uniq_employees": distinct_count("employee_id"),
    }
    return windows.aggregate(
        windows.watermarked(expenses), REGION_KEYS, measures
    ).select(
        "window_start",
        "window_end",
        F.hour("window_start").alias("hour"),
        "region_id",
        *measures,
        safe_ratio("total_spent", "uniq_employees").alias("amt_spent_per_emp"),
    )


def hourly_profit(
    sales: DataFrame,
    expenses: DataFrame,
    windows: TumblingWindow = HOURLY_WINDOW,
    wait_for_both: bool = False,
) -> DataFrame:
    """Compute sales, expenses, profit and margin per closed hourly window and region found in either input.

    By default, the latest event from either input advances the watermark. With `wait_for_both`, a window closes
    only once both watermarks pass it, so the faster stream cannot make the slower one's rows late. Spark
    checkpoints only the minimum watermark, so advancing it after a restart requires a new row from each input.
    """
    if wait_for_both:
        entries = ledger(
            windows.watermarked(sales),
            windows.watermarked(expenses),
            "region_id",
            "event_time",
        )
    else:
        entries = windows.watermarked(
            ledger(sales, expenses, "region_id", "event_time")
        )
    measures = {"total_sales": F.sum("earned"), "total_expenses": F.sum("spent")}
    totals = windows.aggregate(entries, REGION_KEYS, measures).select(
        "window_start",
        "window_end",
        F.to_date("window_start").alias("date"),
        F.hour("window_start").alias("hour"),
        "region_id",
        *measures,
    )
    return with_profit(totals)


def daily_profit(
    sales: DataFrame, expenses: DataFrame, windows: TumblingWindow = DAILY_WINDOW
) -> DataFrame:
    """Compute sales, expenses, profit and margin per closed daily window and region found in either input."""
    return hourly_profit(sales, expenses, windows).drop("hour")


def daily_totals(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sum sales and expenses per `event_date` and region, including days whose window is still open."""
    entries = ledger(sales, expenses, "event_date", "region_id").dropna(
        subset=["event_date"]
    )
    return entries.groupBy("event_date", "region_id").agg(*ledger_totals())


def hourly_sum(
    facts: DataFrame, amount: str, name: str, windows: TumblingWindow = HOURLY_WINDOW
) -> DataFrame:
    """Sum `amount` as `name` per closed hourly window and region, skipping the full report's costlier measures."""
    return windows.aggregate(
        windows.watermarked(facts), REGION_KEYS, {name: F.sum(amount)}
    )


def reconcile_hourly_reports(
    sales_report: DataFrame, expense_report: DataFrame
) -> DataFrame:
    """Join revenue and spend per hour and city, filling missing totals with 0. Both reports must have `city`."""
    join_keys = ["window_start", "window_end", "city"]

    def sum_by_city(report: DataFrame, amount: str) -> DataFrame:
        return (
            report.dropna(subset=["city"])
            .groupBy(*join_keys)
            .agg(F.sum(amount).alias(amount))
        )

    revenue = sum_by_city(sales_report, "total_revenue")
    spend = sum_by_city(expense_report, "total_spent")
    return join_totals(
        revenue, spend, join_keys, ["total_revenue", "total_spent"], "full"
    )


def filter_recent_days(
    df: DataFrame, as_of: date, days: int = 2, date_column: str = "event_date"
) -> DataFrame:
    """Keep rows from the last `days` days ending on `as_of`, plus any later rows."""
    return trailing_days(df, as_of, days, date_column, inclusive=False)


def recent_hours(profit_report: DataFrame, as_of: date, days: int = 2) -> DataFrame:
    """Return recent hourly profit rows for the dashboard, by default from the day before `as_of` onward."""
    return filter_recent_days(profit_report, as_of, days, "date").drop(
        "window_end", "hour"
    )


def week_to_date_profit(
    sales: DataFrame, expenses: DataFrame, as_of: date, how: str = "inner"
) -> DataFrame:
    """Summarize week-to-date profit through `as_of` for regions in both inputs, or in either if `how="full"`."""
    summary = _regional_summary(
        week_to_date(sales, as_of), week_to_date(expenses, as_of), how
    )
    rounded = summary.withColumn("avg_exp_amount", F.round("avg_exp_amount", 2))
    return rounded.select(F.lit(as_of).alias("as_of_date"), "*")


def previous_week_profit(
    sales: DataFrame, expenses: DataFrame, as_of: date, how: str = "inner"
) -> DataFrame:
    """Summarize the last full week before `as_of` for regions in both inputs, or in either if `how="full"`."""
    summary = _regional_summary(
        previous_week(sales, as_of), previous_week(expenses, as_of), how
    )
    return with_week_start(summary, get_previous_week_start(as_of))


def recent_sales_summary(sales: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Summarize sales since `as_of` minus `days` by region, week of month and weekday, with exact product counts."""
    week = week_of_month("event_date", WeekOfMonthRule.BATCH).alias("week_of_month")
    return (
        trailing_days(sales, as_of, days)
        .groupBy("region_id", week, day_name("event_date").alias("day"))
        .agg(
            F.count("*").alias("total_orders"),
            distinct_count("product_id", exact=True).alias("unique_prods_sold"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("amount").alias("net_revenue"),
        )
        .withColumn("aov", safe_ratio("net_revenue", "total_orders"))
    )


def _sales_measures() -> dict[str, Column]:
    return {
        "total_revenue": F.sum("amount"),
        "total_units_sold": F.sum("quantity"),
        "uniq_prods_sold": distinct_count("product_id"),
        "total_orders": F.count("*"),
        "max_order_val": F.max("amount"),
        "min_order_val": F.min("amount"),
    }


def _regional_summary(sales: DataFrame, expenses: DataFrame, how: str) -> DataFrame:
    sales_by_region = sales.groupBy("region_id").agg(
        *[measure.alias(name) for name, measure in _sales_measures().items()]
    )
    expenses_by_region = expenses.groupBy("region_id").agg(
        F.sum("expense_amount").alias("total_expenses"),
        F.avg("expense_amount").alias("avg_exp_amount"),
    )
    total_columns = [
        "total_orders",
        "total_units_sold",
        "uniq_prods_sold",
        "total_revenue",
        "total_expenses",
    ]
    summary = join_totals(
        sales_by_region, expenses_by_region, REGION_KEYS, total_columns, how
    ).select(
        "region_id",
        F.col("total_orders").alias("total_sales_orders"),
        "total_units_sold",
        "uniq_prods_sold",
        "max_order_val",
        "min_order_val",
        "avg_exp_amount",
        "total_revenue",
        "total_expenses",
    )
    return summary.withColumns(profit_columns("total_revenue", "total_expenses"))
