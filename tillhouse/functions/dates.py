"""Calendar attributes and week arithmetic."""

from __future__ import annotations

from datetime import date, timedelta
from enum import Enum
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array lookup is much cheaper than formatting the date.
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTH_NAMES = "January February March April May June July August September October November December".split()


class WeekOfMonthRule(Enum):
    """Week-of-month numbering rules.

    `CALENDAR` numbers Monday-based weeks from the week containing the 1st, and always returns 1 to 6. The
    other rules match existing tables and dashboards. They subtract the ISO week number of an anchor date,
    so they produce negative values around New Year.
    """

    CALENDAR = "calendar"
    BATCH = "batch"  # anchored on the 1st
    SALES = "sales"  # anchored two days before the 1st
    EXPENSES = "expenses"  # same as SALES, but the last day of the month is anchored on the previous day


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(_DAY_NAMES), F.weekday(date_col))


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.get(F.lit(_MONTH_NAMES), F.month(date_col) - 1)


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(date_col) >= 5


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(date_col, "month")


def week_start(
    date_col: Column | str, first_day: Literal["monday", "sunday"] = "monday"
) -> Column:
    """Return the date of the Monday or Sunday on or before a date or timestamp."""
    days_into_week = {
        "monday": F.weekday(date_col),
        "sunday": F.dayofweek(date_col) - 1,
    }[first_day]
    return F.date_sub(date_col, days_into_week)


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


def get_previous_week_start(day: date) -> date:
    """Return the Monday of the last full week before `day`."""
    return get_week_start(day) - timedelta(weeks=1)


def week_of_month(
    date_col: Column | str, rule: WeekOfMonthRule = WeekOfMonthRule.CALENDAR
) -> Column:
    """Return a date's week number within its month, using the given rule."""
    date_col = F.to_date(date_col)
    first_of_month = month_start(date_col)
    if rule is WeekOfMonthRule.CALENDAR:
        return (F.datediff(date_col, week_start(first_of_month)) / 7).cast("int") + 1
    anchor = (
        first_of_month
        if rule is WeekOfMonthRule.BATCH
        else F.date_sub(first_of_month, 2)
    )
    if rule is WeekOfMonthRule.EXPENSES:
        anchor = F.when(
            date_col == F.last_day(date_col), F.date_sub(date_col, 1)
        ).otherwise(anchor)
    return F.weekofyear(date_col) - F.weekofyear(anchor) + 1


def calendar_columns(
    time_col: Column | str, rule: WeekOfMonthRule = WeekOfMonthRule.CALENDAR
) -> dict[str, Column]:
    """Return the calendar columns stored on each fact row, for `DataFrame.withColumns`."""
    date_col = F.to_date(time_col)
    return {
        "hour": F.hour(time_col),
        "event_date": date_col,
        "month": month_name(date_col),
        "day": day_name(date_col),
        "day_of_week": F.dayofweek(date_col),
        "is_weekend": is_weekend(date_col),
        "week_of_month": week_of_month(date_col, rule),
        "year": F.year(date_col),
    }
