"""Tests for the order forecast, evaluated on held-out hours."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.support.builders import at, frame, jan_date
from tests.support.results import column, query_duckdb, from_spark, rows
from tillhouse.models.forecast import forecast_orders
from tillhouse.queries import estimates, ingestion


@pytest.mark.parametrize(("dataset", "share"), [("sample", 0.85), ("tiny_sample", 1.1)])
def test_held_out_error_is_bounded_relative_to_mean_baseline(
    spark, request, dataset, share
):
    forecast = estimates.hourly_orders_forecast(spark, request.getfixturevalue(dataset))
    actual, baseline, predicted = np.array(
        rows(forecast, "actual_orders", "baseline_orders", "predicted_orders")
    ).T
    assert np.sum((predicted - actual) ** 2) <= share * np.sum((baseline - actual) ** 2)


def test_forecast_has_actuals_and_baseline_for_every_trained_region_and_hour(
    spark, folder
):
    sales = rows(
        query_duckdb(folder, ingestion.CLEAN_SALES_SQL), "region_id", "event_time"
    )
    orders = Counter(
        (region, time.replace(minute=0, second=0, microsecond=0))
        for region, time in sales
        if time
    )
    training_counts = Counter(
        region
        for region, hour in orders.elements()
        if at("2024-12-16") <= hour < at("2025-01-27")
    )
    hours = [at("2025-01-27") + timedelta(hours=offset) for offset in range(11 * 24)]
    forecast = from_spark(estimates.hourly_orders_forecast(spark, folder))
    assert rows(forecast.drop(["predicted_orders"])) == [
        (region, hour, orders[region, hour], training_counts[region] / (42 * 24))
        for region in sorted(training_counts)
        for hour in hours
    ]
    assert all(
        0 <= predicted < np.inf for predicted in column(forecast, "predicted_orders")
    )


def test_learns_seasonality_from_training_window_only(spark):
    noon_sales = [(1, at(f"{jan_date(day)} 12:00")) for day in range(6, 20)] * 100

    def predict(sales):
        forecast = forecast_orders(
            frame(spark, "region_id int, event_time timestamp", *sales),
            jan_date(20),
            jan_date(20),
            2,
        )
        return dict(rows(forecast, "window_start", "predicted_orders"))

    predictions = predict(noon_sales)
    assert predictions[at("2025-01-20 12:00")] == pytest.approx(100, rel=0.1)
    assert (
        predict(
            [
                *noon_sales,
                (1, None),
                (2, at("2025-01-20")),
                *[(1, at("2025-01-20 03:00"))] * 500,
            ]
        )
        == predictions
    )
