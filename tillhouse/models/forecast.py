"""Hourly order forecasts per region, based on daily and weekly seasonality.

A forecast is the region's order count in a typical week, multiplied by the weekday share and the hourly
share. The median week is used as the typical week to exclude seasonal peaks. Low-volume regions have too
few orders to estimate their own seasonality, so regional shares are shrunk toward the chain-wide shares,
which are in turn shrunk toward a uniform distribution.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.session import materialize

_HOUR = timedelta(hours=1)

# Prior weights for smoothing, as pseudo-counts of orders per weekday or hour.
_CHAIN_PRIOR_ORDERS = 5
_REGION_PRIOR_ORDERS = 100


def forecast_orders(
    sales: DataFrame, first_day: date, last_day: date, training_weeks: int
) -> DataFrame:
    """Forecast hourly orders from `first_day` through `last_day`, training on the preceding `training_weeks`.

    Returns one row per hour for each region with sales in the training period. Each row also has the
    actual orders so far and, as a baseline, the region's hourly mean over the training period.
    """
    first_hour = datetime.combine(first_day, time(0), UTC)
    last_hour = datetime.combine(last_day, time(23), UTC)
    training_period = timedelta(weeks=training_weeks)
    hour = F.col("window_start")
    hourly_counts = materialize(
        sales.withColumn("window_start", F.date_trunc("hour", "event_time"))
        .filter(hour.between(first_hour - training_period, last_hour))
        .groupBy("region_id", "window_start")
        .agg(F.count("*").alias("actual_orders"))
    )
    training_counts = hourly_counts.filter(hour < first_hour)
    week_number = F.floor(F.datediff(hour, F.lit(first_day - training_period)) / 7)
    profiles = [
        _count_orders_by_slot(F.hour(hour), 24).alias("by_hour"),
        _count_orders_by_slot(F.weekday(hour), 7).alias("by_weekday"),
    ]

    chain_totals = training_counts.agg(
        *profiles, _count_orders_by_slot(week_number, training_weeks).alias("by_week")
    ).first()
    region_totals = training_counts.groupBy("region_id").agg(
        *profiles, F.sum("actual_orders").alias("orders")
    )
    prediction = (
        F.col("orders")
        * _median_week_share(chain_totals.by_week)
        * _smoothed_regional_share(
            "by_weekday", F.weekday(hour), chain_totals.by_weekday
        )
        * _smoothed_regional_share("by_hour", F.hour(hour), chain_totals.by_hour)
    )
    hours = F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour), F.lit(_HOUR)))
    forecast = region_totals.withColumn("window_start", hours).select(
        "region_id",
        "window_start",
        (F.col("orders") / (training_period // _HOUR)).alias("baseline_orders"),
        prediction.alias("predicted_orders"),
    )
    actual_orders = F.zeroifnull("actual_orders").alias("actual_orders")
    return forecast.join(hourly_counts, ["region_id", "window_start"], "left").select(
        "region_id",
        "window_start",
        actual_orders,
        "baseline_orders",
        "predicted_orders",
    )


def _count_orders_by_slot(slot: Column, num_slots: int) -> Column:
    """Aggregate order counts into an array indexed by zero-based slot."""
    return F.array(
        *[total("actual_orders", slot == index) for index in range(num_slots)]
    )


def _median_week_share(weekly_counts: Sequence[int]) -> float:
    """Return the median week's share of all orders, ignoring weeks with no orders."""
    nonzero_counts = [orders for orders in weekly_counts if orders]
    return median(nonzero_counts) / sum(nonzero_counts) if nonzero_counts else 0.0


def _smoothed_regional_share(
    profile_column: str, slot: Column, chain_counts: Sequence[int]
) -> Column:
    smoothed_counts = [orders + _CHAIN_PRIOR_ORDERS for orders in chain_counts]
    chain_shares = [orders / sum(smoothed_counts) for orders in smoothed_counts]
    prior_weight = _REGION_PRIOR_ORDERS * len(chain_counts)
    return (
        F.get(profile_column, slot) + F.get(F.lit(chain_shares), slot) * prior_weight
    ) / (F.col("orders") + prior_weight)
