"""Weekly and monthly profit and expense trends.

Window functions run over aggregates (one row per region per day or week), never over fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.measures import total
from tillhouse.operators.dedup import keep_first_arrivals
from tillhouse.plans.cleaning import EXPENSE_RULES, SALE_RULES, deduplicate_sales
from tillhouse.plans.reports import with_profit
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import materialize


def sunday_weeks(daily_totals: DataFrame) -> DataFrame:
    """Roll up `reports.daily_totals` into weeks that start on Sunday."""
    weekly_totals = daily_totals.groupBy(
        week_start("event_date", "sunday").alias("week_start"), "region_id"
    ).agg(
        F.count("*").alias("active_days"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_expenses").alias("total_expenses"),
    )
    return with_profit(weekly_totals)


def week_over_week(daily_totals: DataFrame) -> DataFrame:
    """Compare each region's weekly profit with the previous week's, which is null if that week had no activity."""
    weekly_totals = daily_totals.groupBy(
        week_start("event_date").alias("week_start"), "region_id"
    ).agg(
        F.sum("total_sales").alias("total_revenue"),
        F.sum("total_expenses").alias("total_expenses"),
    )
    previous_week_window = (
        Window.partitionBy("region_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_totals.withColumn(
            "profit", F.col("total_revenue") - F.col("total_expenses")
        )
        .withColumn("previous_profit", F.first("profit").over(previous_week_window))
        .withColumn("profit_change", F.col("profit") - F.col("previous_profit"))
        .withColumn(
            "change_percent",
            F.try_divide(F.col("profit_change") * 100.0, F.abs("previous_profit")),
        )
    )


def running_weekly_totals(daily_totals: DataFrame) -> DataFrame:
    """Compute week-to-date totals for each region and active day, resetting on Mondays."""
    week_to_date_window = Window.partitionBy("region_id", "week_start").orderBy(
        "event_date"
    )
    running_totals = daily_totals.withColumn(
        "week_start", week_start("event_date")
    ).select(
        "region_id",
        "event_date",
        "week_start",
        (F.col("total_sales") - F.col("total_expenses")).alias("day_profit"),
        F.sum("total_sales").over(week_to_date_window).alias("total_sales"),
        F.sum("total_expenses").over(week_to_date_window).alias("total_expenses"),
    )
    return with_profit(running_totals)


def expense_mix(expenses: DataFrame) -> DataFrame:
    """Aggregate clean expenses by month, region and type, with each type's share of the region's monthly total."""
    month_region_keys = ["month_start", "region_id"]
    totals_by_type = materialize(
        expenses.dropna(subset=["event_date"])
        .groupBy(
            month_start("event_date").alias("month_start"), "region_id", "expense_type"
        )
        .agg(
            F.count("*").alias("expenses"), F.sum("expense_amount").alias("total_spent")
        )
    )
    # Expense types are free text with unbounded cardinality, so join the monthly totals instead of using a window.
    monthly_totals = totals_by_type.groupBy(*month_region_keys).agg(
        F.sum("total_spent").alias("month_spent")
    )
    shares = totals_by_type.join(monthly_totals, month_region_keys).withColumn(
        "share", F.try_divide("total_spent", "month_spent")
    )
    return shares.drop("month_spent")


def restate_weekly_profit(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Restate weekly regional profit from parsed messages, adjusting for quarantined and duplicate records.

    Cleaning quarantines refunds and expenses without an employee, and double-counts redelivered expenses.
    Duplicate spend is computed as total clean spend minus deduplicated spend, avoiding a join back to the messages.
    """
    sale_amount = F.col("amount")
    expense_amount = F.col("expense_amount")
    sales_and_refunds = (
        SALE_RULES.without("amount")
        .valid(deduplicate_sales(sales))
        .dropna(subset=["amount"])
    )
    deduplicated_expenses = EXPENSE_RULES.without("employee_id").valid(
        keep_first_arrivals(expenses, "expense_id", ARRIVAL_ORDER_COLUMNS)
    )
    has_employee = F.col("employee_id").isNotNull()

    def to_ledger_entries(facts: DataFrame, **amounts: Column) -> DataFrame:
        return facts.withColumns(amounts).select("event_time", "region_id", *amounts)

    ledger_dfs = [
        to_ledger_entries(
            sales_and_refunds,
            earned=F.when(sale_amount >= 0, sale_amount),
            refund=F.when(sale_amount < 0, sale_amount),
        ),
        to_ledger_entries(EXPENSE_RULES.valid(expenses), spent=expense_amount),
        to_ledger_entries(
            deduplicated_expenses,
            spent_once=F.when(has_employee, expense_amount),
            unassigned=F.when(~has_employee, expense_amount),
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), ledger_dfs
        )
        .dropna(subset=["event_time"])
        .groupBy(week_start("event_time").alias("week_start"), "region_id")
        .agg(
            (total("earned") - total("spent")).alias("reported_profit"),
            total("refund").alias("refunds"),
            total("unassigned").alias("unassigned_expenses"),
            (total("spent") - total("spent_once")).alias("repeated_expenses"),
            (
                total("earned")
                + total("refund")
                - total("spent_once")
                - total("unassigned")
            ).alias("restated_profit"),
        )
    )
