"""Aggregates and ratios shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**12 registers give a standard error of 1.6%, and near-exact counts up to a few hundred distinct values.
_SKETCH_LG_K = 12


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` over rows matching `condition`, returning 0 instead of null if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )


def distinct_count(column: Column | str, exact: bool = False) -> Column:
    """Count distinct non-null integers or strings, approximately unless `exact` is set.

    Streaming queries need the approximate count, which keeps a bounded-size HLL sketch per group. The sketch is
    a single binary value; at this accuracy `approx_count_distinct` would add hundreds of columns to the state store.
    """
    return (
        F.count_distinct(column)
        if exact
        else F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_LG_K))
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round half away from zero to two decimal places. Division by zero returns null."""
    return F.round(F.try_divide(numerator, denominator), 2)


def integer_divide(numerator: Column, denominator: int) -> Column:
    """Divide using exact arithmetic, truncating toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def margin_percent(profit: Column, revenue: Column | str) -> Column:
    """Return profit as a percentage of revenue to two decimal places, or 0 if revenue is zero or null."""
    return F.coalesce(safe_ratio(profit * 100.0, revenue), F.lit(0.0))


def profit_columns(revenue_col: str, expenses_col: str) -> dict[str, Column]:
    """Return the `profit` and `profit_margin` columns, for `DataFrame.withColumns`."""
    profit = F.col(revenue_col) - F.col(expenses_col)
    return {"profit": profit, "profit_margin": margin_percent(profit, revenue_col)}
