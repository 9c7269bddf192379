"""Monthly salaries calculated from the employee history and reconciled against recorded payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import integer_divide
from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import join_totals, join_dimension

SALARY_TYPE = "Salary"
PAY_DAY = 30

# Defaults for a missing annual salary and a missing regional pay percentage.
DEFAULT_SALARY = 80_000
PAR_PERCENT = 100


def pay_dates_between(first_day: date, last_day: date) -> list[date]:
    """Return the 30th of each month in the inclusive date range. February has no pay date."""
    days = (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    )
    return [day for day in days if day.day == PAY_DAY]


def salaries_due(
    history: DataFrame, pay_rates: DataFrame, pay_dates: Sequence[date]
) -> DataFrame:
    """Generate one salary expense per pay date for each employee active at the start of that day.

    The amount is the annual salary divided by 12 and scaled by the regional pay rate, truncating at each step.
    """

    def is_effective_on(day: Column) -> Column:
        midnight = day.cast("timestamp")
        return (F.col("valid_from") <= midnight) & (
            F.col("valid_to").isNull() | (midnight < F.col("valid_to"))
        )

    pay_date_array = F.lit(sorted(set(pay_dates))).cast("array<date>")
    active_employees = history.withColumn(
        "pay_date", F.explode(F.filter(pay_date_array, is_effective_on))
    )
    monthly_salary = integer_divide(
        F.coalesce("salary", F.lit(DEFAULT_SALARY)), 12
    ).cast("decimal(19, 0)")
    adjusted_salary = integer_divide(
        monthly_salary * F.coalesce("pay_percent", F.lit(PAR_PERCENT)), 100
    )
    return join_dimension(
        active_employees, pay_rates, "region_id", "left", broadcast=True
    ).select(
        "pay_date",
        "employee_id",
        "region_id",
        F.lit(SALARY_TYPE).alias("expense_type"),
        adjusted_salary.alias("expense_amount"),
    )


def reconcile_salaries(
    expected_salaries: DataFrame, expenses: DataFrame, pay_dates: Sequence[date]
) -> DataFrame:
    """Compare `salaries_due` with each pay date's salary payments, including duplicates, and add a `status`."""
    amounts_paid = (
        expenses.withColumn("pay_date", F.to_date("event_time"))
        .filter(
            F.col("pay_date").isin(list(pay_dates))
            & (normalize_label("expense_type") == SALARY_TYPE.lower())
        )
        .dropna(subset=["employee_id", "expense_amount"])
        .groupBy("pay_date", "employee_id")
        .agg(F.sum("expense_amount").alias("paid"), F.count("*").alias("payments"))
    )
    amounts_due = expected_salaries.select(
        "pay_date", "employee_id", F.col("expense_amount").alias("due")
    )
    status = (
        F.when(F.col("paid").isNull(), "unpaid")
        .when(F.col("due").isNull(), "not_due")
        .when(F.col("paid") == F.col("due"), "ok")
        .otherwise("differs")
    )
    return join_totals(
        amounts_due, amounts_paid, ["pay_date", "employee_id"], ["payments"], "full"
    ).withColumn("status", status)
