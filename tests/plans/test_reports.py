"""Tests for the regional reports against manually calculated values."""

import pytest

from tests.support.builders import expense, frame, jan_date, messages, sale
from tests.support.results import column, rows
from tillhouse.plans import cleaning, rankings, records, reports, trends


def clean_sales(spark, *payloads):
    return cleaning.clean_sales(records.parse_sales(messages(spark, *payloads)))


@pytest.fixture
def sales(spark):
    """Sales for regions 1 and 2; only region 1 also has expenses. The last sale closes the 10:00 window."""
    return clean_sales(
        spark,
        sale(1, sales_amount=100),
        sale(
            2, "2025-01-06 10:59:59.999999", sales_amount=200, product_id=4, quantity=3
        ),
        sale(3, region_id=2, product_id=None),
        sale(4, "2025-01-06 11:30:00", region_id=2),
    )


@pytest.fixture
def expenses(spark):
    """Expenses for regions 1 and 3; region 3 has no sales."""
    messages_df = messages(
        spark, expense(1, expense_amount=100), expense(2, region_id=3)
    )
    return cleaning.clean_expenses(records.parse_expenses(messages_df))


def test_hourly_units_per_product_is_null_without_products(sales):
    assert rows(reports.hourly_sales(sales).drop("window_start", "window_end")) == [
        (10, 1, 300, 5, 2, 2, 200, 100, 150.0, 2.5),
        (10, 2, 100, 2, 0, 1, 100, 100, 100.0, None),
    ]


def test_hourly_window_stays_open_until_watermark_delay_elapses(spark):
    assert reports.hourly_sales(
        clean_sales(spark, sale(1), sale(2, "2025-01-06 11:29:59.999999"))
    ).isEmpty()


def test_hourly_profit_keeps_regions_with_only_sales_or_expenses(sales, expenses):
    report_df = reports.hourly_profit(sales, expenses)
    assert rows(report_df, "region_id", "profit", "profit_margin") == [
        (1, 200, 66.67),
        (2, 100, 100.0),
        (3, -40, 0.0),
    ]


@pytest.mark.parametrize(
    ("report", "as_of"),
    [(reports.week_to_date_profit, 8), (reports.previous_week_profit, 15)],
)
def test_weekly_profit_keeps_unmatched_regions_only_with_full_join(
    sales, expenses, report, as_of
):
    assert rows(report(sales, expenses, jan_date(as_of)), "region_id", "profit") == [
        (1, 200)
    ]
    assert rows(
        report(sales, expenses, jan_date(as_of), "full"), "region_id", "profit"
    ) == [(1, 200), (2, 200), (3, -40)]


def test_city_lookup_drops_unknown_regions_and_keeps_null_names(spark, sales, expenses):
    regions_df = frame(
        spark, "region_id int, region_name string", (1, "Northby"), (2, None)
    )
    assert column(
        reports.with_city(reports.daily_totals(sales, expenses), regions_df), "city"
    ) == [None, "Northby"]


def test_week_over_week_compares_only_consecutive_weeks(spark):
    daily_rows = [
        (jan_date(1), 1, 0, 50),
        (jan_date(6), 1, 25, 0),
        (jan_date(20), 1, 0, 0),
        (jan_date(27), 1, 10, 0),
    ]
    daily_df = frame(
        spark,
        "event_date date, region_id int, total_sales bigint, total_expenses bigint",
        *daily_rows
    )
    assert rows(
        trends.week_over_week(daily_df), "profit", "previous_profit", "change_percent"
    ) == [
        (-50, None, None),
        (0, None, None),
        (10, 0, None),
        (25, -50, 150.0),
    ]


def test_pareto_core_cutoff_is_exactly_80_percent(spark):
    payloads = [
        sale(product, product_id=product, sales_amount=amount)
        for product, amount in enumerate([10, 70, 10, 10])
    ]
    ranked_df = rankings.product_pareto(clean_sales(spark, *payloads))
    expected = [(1, 1, True), (2, 0, True), (3, 2, False), (4, 3, False)]
    assert rows(ranked_df, "product_rank", "product_id", "is_core") == expected
