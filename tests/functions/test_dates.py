"""Tests for calendar columns and week arithmetic."""

import calendar
from datetime import date, timedelta

from tests.support.builders import at, frame, jan_date
from tests.support.results import rows
from tillhouse.functions import dates
from tillhouse.functions.dates import WeekOfMonthRule


def test_calendar_columns_derive_from_timestamp_and_propagate_nulls(spark):
    timestamps_df = frame(
        spark, "time timestamp", [at("2025-01-05 23:59:59.999999")], [None]
    )
    assert rows(
        timestamps_df.withColumns(dates.calendar_columns("time")).drop("time")
    ) == [
        (None,) * 8,
        (23, jan_date(5), "January", "Sunday", 1, True, 1, 2025),
    ]


def test_calendar_columns_match_stdlib_over_leap_cycle(spark):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    calendar_df = frame(spark, "day date", *zip(days)).select(
        "day",
        dates.day_name("day"),
        dates.month_name("day"),
        dates.week_of_month("day"),
        dates.week_start("day"),
    )
    for day, day_name, month_name, week, week_start in rows(calendar_df):
        assert (day_name, month_name) == (
            calendar.day_name[day.weekday()],
            calendar.month_name[day.month],
        )
        assert day.day in calendar.monthcalendar(day.year, day.month)[week - 1]
        assert (
            week_start
            == dates.get_week_start(day)
            == date.fromisocalendar(*day.isocalendar()[:2], 1)
        )


def test_week_of_month_rules_differ_at_month_and_year_boundaries(spark):
    expected = [
        (date(2021, 1, 4), 2, -51, -51, -51),
        (date(2024, 1, 15), 3, 3, -48, -48),
        (date(2024, 1, 31), 5, 5, -46, 1),
        (date(2024, 4, 1), 1, 1, 2, 2),
        (date(2024, 5, 15), 3, 3, 3, 3),
    ]
    days_df = frame(spark, "day date", *[row[:1] for row in expected])
    rules = [
        WeekOfMonthRule.CALENDAR,
        WeekOfMonthRule.BATCH,
        WeekOfMonthRule.SALES,
        WeekOfMonthRule.EXPENSES,
    ]
    assert (
        rows(
            days_df.select(
                "day",
                *[dates.week_of_month("day", rule).alias(rule.value) for rule in rules]
            )
        )
        == expected
    )


def test_sunday_based_week_starts_at_sunday_midnight(spark):
    timestamps_df = frame(
        spark, "time timestamp", [at("2025-01-11 23:59:59")], [at("2025-01-12")]
    )
    assert rows(timestamps_df.select(dates.week_start("time", "sunday"))) == [
        (jan_date(5),),
        (jan_date(12),),
    ]


def test_previous_week_start_rolls_over_on_monday():
    assert [dates.get_previous_week_start(jan_date(day)) for day in (13, 19, 20)] == [
        jan_date(6),
        jan_date(6),
        jan_date(13),
    ]
