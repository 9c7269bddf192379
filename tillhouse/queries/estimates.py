"""Estimates and models: distinct counts, quantiles, outliers, productivity, forecasts and segments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.models import expense_types, forecast, outliers, productivity, segments
from tillhouse.plans import estimates
from tillhouse.plans.cleaning import EXPENSE_RULES
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.warehouse import Warehouse


def distinct_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct product and seller counts per day, week and month from persisted daily sketches."""
    sketches = Warehouse.for_one_run(spark).table(catalog.DAILY_SKETCHES)
    sketches.overwrite(estimates.daily_sketches(Inputs(spark, folder).clean_sales()))
    return estimates.roll_up_distinct_counts(sketches.read())


EXACT_DISTINCT_ROLLUP_SQL = sql.build_query("""
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, region_id, count(*) AS total_orders,
       count(DISTINCT product_id) AS uniq_products, count(DISTINCT employee_id) AS uniq_sellers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM clean_sales WHERE event_date IS NOT NULL)
GROUP BY GROUPING SETS ((grain, period_start, region_id), (grain, period_start))
""")


def order_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per week and region, with the min and max."""
    return estimates.order_value_quantiles(Inputs(spark, folder).clean_sales())


SORTED_ORDER_VALUES_SQL = sql.build_query("""
SELECT date_trunc('week', event_date)::DATE AS week_start, region_id, list(amount ORDER BY amount) AS amounts
FROM clean_sales WHERE event_date IS NOT NULL GROUP BY ALL
""")


def arrival_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the delay between event time and broker arrival, per topic and day."""
    inputs = Inputs(spark, folder)
    return estimates.arrival_delay_quantiles(
        {topic: inputs.records(topic) for topic in ("sales", "expenses", "employees")}
    )


SORTED_ARRIVAL_DELAYS_SQL = sql.build_query("""
SELECT source, msg_timestamp::DATE AS arrival_date,
       list_sort(list((epoch_us(msg_timestamp) - epoch_us(event_time)) // 1000000)) AS delays
FROM (SELECT 'sales' AS source, msg_timestamp, event_time FROM sales
      UNION ALL SELECT 'expenses', msg_timestamp, event_time FROM expenses
      UNION ALL SELECT 'employees', msg_timestamp, event_time FROM employee_events)
WHERE event_time IS NOT NULL GROUP BY source, arrival_date
""")


def heavy_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find seller, product and region keys that appear in at least 1% of sale messages and can skew joins."""
    return estimates.find_heavy_hitters(
        Inputs(spark, folder).records("sales"),
        ["employee_id", "product_id", "region_id"],
    )


HEAVY_HITTERS_SQL = sql.build_query("""
SELECT field, key_value, count(*) AS messages
FROM (UNPIVOT (SELECT employee_id, product_id, region_id FROM sales) ON * INTO NAME field VALUE key_value)
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM sales)
""")


def expense_outliers_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely data entry errors in expense amounts using iterative 3-sigma clipping per expense type."""
    return outliers.find_clipped_outliers(
        EXPENSE_RULES.valid(Inputs(spark, folder).records("expenses"))
    )


CLIPPED_OUTLIERS_SQL = sql.build_query("""
SELECT * EXCLUDE (removed) FROM (
    WITH RECURSIVE clipping AS (
        SELECT msg_partition, msg_offset, expense_id, lower(trim(expense_type, ' ')) AS expense_type, expense_amount,
               0 AS removed_in_round, false AS removed
        FROM clean_expenses
        UNION ALL
        SELECT msg_partition, msg_offset, expense_id, expense_type, expense_amount, removed_in_round + 1,
               (n * expense_amount - total) * (n * expense_amount - total) > 9 * (n * squares - total * total)
        FROM (SELECT *, (count(*) OVER kind)::HUGEINT AS n, sum(expense_amount) OVER kind AS total,
                     sum(expense_amount::HUGEINT * expense_amount) OVER kind AS squares
              FROM clipping WHERE NOT removed AND removed_in_round < 20 WINDOW kind AS (PARTITION BY expense_type))
    )
    FROM clipping
) WHERE removed
""")


def seller_productivity_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each seller's order rate, controlling for regional demand on the days they sold."""
    return productivity.fit_seller_factors(Inputs(spark, folder).clean_sales())


SELLER_FACTORS_SQL = sql.build_query("""
SELECT employee_id, sum(orders)::BIGINT AS total_orders, count(*) AS markets, any_value(factor) AS factor FROM (
    WITH RECURSIVE fitting AS (
        SELECT employee_id, region_id, event_date, count(*) AS orders, 1::DOUBLE AS factor, 0 AS step
        FROM clean_sales WHERE event_date IS NOT NULL GROUP BY employee_id, region_id, event_date
        UNION ALL
        SELECT employee_id, region_id, event_date, orders, sum(orders) OVER seller / sum(level) OVER seller, step + 1
        FROM (SELECT *, sum(orders) OVER market / sum(factor) OVER market AS level
              FROM fitting WHERE step < 10 WINDOW market AS (PARTITION BY region_id, event_date))
        WINDOW seller AS (PARTITION BY employee_id)
    )
    FROM fitting
) WHERE step = 10 GROUP BY employee_id
""")


def hourly_orders_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each region's hourly orders after the training period from its daily and weekly seasonality."""
    forecast_start = schedule.TRAINING_END.date()
    training_weeks = (forecast_start - schedule.FIRST_DAY) // timedelta(weeks=1)
    last_full_day = schedule.LAST_DAY - timedelta(days=1)
    return forecast.forecast_orders(
        Inputs(spark, folder).clean_sales(),
        forecast_start,
        last_full_day,
        training_weeks,
    )


def expense_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the type of each expense that is unlabelled or falls after the training period."""
    inputs = Inputs(spark, folder)
    return expense_types.suggest_types(
        inputs.records("expenses"), inputs.employee_history(), schedule.TRAINING_END
    )


TYPE_EXAMPLES_SQL = sql.build_query("""
SELECT msg_partition, msg_offset, expense_amount, nullif(lower(trim(expense_type, ' ')), '') AS actual_type,
       actual_type IS NOT NULL AND event_time < '2025-01-27' AS is_training
FROM expenses WHERE expense_amount > 0 AND event_time IS NOT NULL
""")


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sellers into four segments by sales volume and order size."""
    return segments.segment_sellers(Inputs(spark, folder).clean_sales())


SELLER_MEASURES_SQL = sql.build_query("""
SELECT employee_id, count(*) AS total_orders, avg(amount) AS avg_amount, avg(abs(quantity::BIGINT)) AS avg_quantity
FROM clean_sales GROUP BY employee_id
""")
