"""Tests for reporting period boundaries."""

from functools import partial

import pytest

from tests.support.builders import frame, jan_date
from tests.support.results import column
from tillhouse.operators import periods


@pytest.mark.parametrize(
    ("period", "as_of", "first", "last"),
    [
        (periods.week_to_date, 15, 13, 15),
        (periods.week_to_date, 13, 13, 13),
        (periods.previous_week, 19, 6, 12),
        (partial(periods.trailing_days, days=7), 15, 8, 31),
        (partial(periods.trailing_days, days=2, inclusive=False), 15, 14, 31),
        (partial(periods.trailing_days, days=7, allow_future=False), 15, 8, 15),
    ],
)
def test_period_filter_selects_exact_date_range(spark, period, as_of, first, last):
    january_df = frame(
        spark, "event_date date", [None], *[[jan_date(day)] for day in range(1, 32)]
    )
    assert column(period(january_df, jan_date(as_of)), "event_date") == [
        jan_date(day) for day in range(first, last + 1)
    ]
