"""Validation and cleaning for sales and expenses. Streams and cursor-based loads use different rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import WeekOfMonthRule, calendar_columns
from tillhouse.functions.text import title_case_columns
from tillhouse.operators.dedup import keep_first_arrivals, keep_latest
from tillhouse.operators.quality import RuleSet
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS

SALE_RULES = RuleSet(
    sales_id="sales_id IS NOT NULL",
    employee_id="employee_id IS NOT NULL",
    region_id="region_id IS NOT NULL",
    quantity="quantity IS NOT NULL",
    amount="amount >= 0",
)
EXPENSE_RULES = RuleSet(
    employee_id="employee_id IS NOT NULL",
    region_id="region_id IS NOT NULL",
    expense_type="expense_type IS NOT NULL",
    expense_amount="expense_amount >= 0",
)

BATCH_SALE_RULES = RuleSet(
    sales_id="sales_id IS NOT NULL",
    employee_id="employee_id IS NOT NULL",
    region_id="region_id IS NOT NULL",
    product_id="product_id IS NOT NULL",
    quantity="quantity > 0",
    amount="amount > 0",
)
BATCH_EXPENSE_RULES = RuleSet(expense_amount="expense_amount > 0")


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the first message per sale and all rows with a null ID. An invalid first copy masks a valid later one."""
    return keep_first_arrivals(sales, "sales_id", ARRIVAL_ORDER_COLUMNS)


def with_sale_calendar(sales: DataFrame) -> DataFrame:
    """Add calendar columns using the sales week-of-month rule."""
    return sales.withColumns(calendar_columns("event_time", WeekOfMonthRule.SALES))


def with_expense_calendar(expenses: DataFrame) -> DataFrame:
    """Add calendar columns using the expenses week-of-month rule."""
    return expenses.withColumns(
        calendar_columns("event_time", WeekOfMonthRule.EXPENSES)
    )


def normalised_expenses(expenses: DataFrame) -> DataFrame:
    """Prepare valid expenses for storage by adding calendar columns and title-casing `expense_type`."""
    return with_expense_calendar(expenses).withColumns(
        title_case_columns(["expense_type"])
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Return the batch equivalent of the sales stream's clean output."""
    return with_sale_calendar(SALE_RULES.valid(deduplicate_sales(sales)))


def clean_expenses(expenses: DataFrame) -> DataFrame:
    """Return the batch equivalent of the expense stream's clean output. Duplicates are kept."""
    return normalised_expenses(EXPENSE_RULES.valid(expenses))


def get_current_regions(regions: DataFrame) -> DataFrame:
    """Return the latest record per region, so resent regions cannot cause join fan-out in reports."""
    return keep_latest(
        regions.dropna(subset=["region_id"]), ["region_id"], ARRIVAL_ORDER_COLUMNS
    )


def loadable_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate and validate one increment of sales for a cursor-based load, adding `event_date`."""
    return BATCH_SALE_RULES.valid(deduplicate_sales(sales)).withColumn(
        "event_date", F.to_date("event_time")
    )


def loadable_expenses(expenses: DataFrame) -> DataFrame:
    """Return valid expenses for a cursor-based load, lowercasing `expense_type` and adding `event_date`."""
    derived_columns = {
        "expense_type": F.lower("expense_type"),
        "event_date": F.to_date("event_time"),
    }
    return BATCH_EXPENSE_RULES.valid(expenses).withColumns(derived_columns)


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Return sales that fail batch validation, including duplicates, with a `verdict` column.

    The verdict is `bad` for a missing ID or a negative quantity or amount, and otherwise `empty` (zero or null).
    """
    has_ids = BATCH_SALE_RULES.without("quantity", "amount").passes()
    rejection_reason = F.when(
        ~has_ids | (F.least("quantity", "amount") < 0), "bad"
    ).otherwise("empty")
    return BATCH_SALE_RULES.quarantined(sales).withColumn("verdict", rejection_reason)


def rejected_expenses(expenses: DataFrame) -> DataFrame:
    """Return expenses that fail batch validation, with a `verdict` of `bad` if negative, otherwise `empty`."""
    rejection_reason = F.when(F.col("expense_amount") < 0, "bad").otherwise("empty")
    return BATCH_EXPENSE_RULES.quarantined(expenses).withColumn(
        "verdict", rejection_reason
    )
