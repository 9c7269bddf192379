"""Filters for reporting periods. Bounds are literals to enable date partition pruning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import get_week_start, get_previous_week_start


def with_week_start(df: DataFrame, as_of: date) -> DataFrame:
    """Prepend a `week_start` column set to the Monday of the week containing `as_of`."""
    return df.select(F.lit(get_week_start(as_of)).alias("week_start"), "*")


def week_to_date(df: DataFrame, as_of: date, column: str = "event_date") -> DataFrame:
    """Return rows dated from Monday of the `as_of` week through `as_of`, inclusive."""
    return df.filter(F.col(column).between(get_week_start(as_of), as_of))


def previous_week(df: DataFrame, as_of: date, column: str = "event_date") -> DataFrame:
    """Return rows dated in the last full Monday-to-Sunday week before `as_of`."""
    week_start = get_previous_week_start(as_of)
    return df.filter(F.col(column).between(week_start, week_start + timedelta(days=6)))


def trailing_days(
    df: DataFrame,
    as_of: date,
    days: int,
    column: str = "event_date",
    *,
    inclusive: bool = True,
    allow_future: bool = True,
) -> DataFrame:
    """Return rows in the lookback period starting `days` days before `as_of`.

    `inclusive` includes the start date, and `allow_future` includes dates after `as_of`.
    """
    start_date = as_of - timedelta(days=days if inclusive else days - 1)
    return df.filter(
        F.col(column) >= start_date
        if allow_future
        else F.col(column).between(start_date, as_of)
    )
