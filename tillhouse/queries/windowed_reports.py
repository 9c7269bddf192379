"""Hourly and daily windowed reports.

To run a report stream in isolation, the archived messages are cleaned in a single batch and only the
columns used by the reports are staged. `tillhouse.jobs.flows` runs the same streams on the silver tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import gold
from tillhouse.plans import audits, reports
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.session import run_concurrently
from tillhouse.sources.replay import stage_backlog, replay_increments
from tillhouse.sources.tables import ParquetTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.progress import rerun_until_drained
from tillhouse.streaming.runner import drain_streams

_REPORT_COLUMNS = {
    "sales": ("event_time", "region_id", "product_id", "quantity", "amount"),
    "expenses": ("event_time", "region_id", "employee_id", "expense_amount"),
    "regions": ("region_id", "region_name"),
}

_SALES_AGGREGATES_SQL = """
    sum(amount)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_units_sold,
    count(DISTINCT product_id) AS uniq_prods_sold, count(*) AS total_orders,
    max(amount) AS max_order_val, min(amount) AS min_order_val"""
_HOURLY_WINDOW_SQL = "date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end"
_LEDGER_TOTALS_SQL = (
    "sum(earned)::BIGINT AS total_sales, sum(spent)::BIGINT AS total_expenses"
)


def _stage_clean_backlog(
    spark: SparkSession, folder: str, *fact_topics: str
) -> tuple[Warehouse, dict[str, ParquetTable]]:
    """Create a warehouse and stage the regions and the given clean facts as sources for a report stream."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    loaders = {
        "sales": inputs.clean_sales,
        "expenses": inputs.clean_expenses,
        "regions": inputs.regions,
    }
    dfs = {
        topic: loaders[topic]().select(*_REPORT_COLUMNS[topic])
        for topic in (*fact_topics, "regions")
    }
    return warehouse, stage_backlog(dfs, warehouse.root / "inbox")


def _replay_clean_increments(
    warehouse: Warehouse, inputs: Inputs, cuts: Sequence[datetime]
) -> Iterator[dict[str, ParquetTable]]:
    """Replay clean sales and expense amounts into source tables incrementally, in arrival order."""
    common_columns = ("msg_timestamp", "event_time", "event_date", "region_id")
    dfs = {
        "sales": inputs.clean_sales().select(*common_columns, "amount"),
        "expenses": inputs.clean_expenses().select(*common_columns, "expense_amount"),
    }
    return replay_increments(dfs, warehouse.root / "inbox", cuts)


def hourly_sales_stream(
    spark: SparkSession, folder: str, wait_limit: float | None = gold.WAIT_LIMIT
) -> DataFrame:
    """Stream clean sales into revenue, units, orders and approximate distinct products per closed hour and region."""
    warehouse, clean_tables = _stage_clean_backlog(spark, folder, "sales")
    drain_streams(
        gold.hourly_sales_stream(warehouse, clean_tables, wait_limit=wait_limit)
    )
    return warehouse.read(catalog.HOURLY_SALES).drop("date")


EXACT_HOURLY_SALES_SQL = sql.build_query(
    totals=f"SELECT {_HOURLY_WINDOW_SQL}, region_id, {_SALES_AGGREGATES_SQL} FROM clean_sales GROUP BY ALL",
    select=f"""
SELECT window_start, window_end, hour(window_start)::INTEGER AS hour, region_id, city, total_revenue,
       total_units_sold, uniq_prods_sold, total_orders, max_order_val, min_order_val,
       {sql.rounded_divide("total_revenue", "total_orders")} AS aov,
       {sql.rounded_divide("total_units_sold", "uniq_prods_sold")} AS avg_units_per_prod
FROM totals JOIN cities USING (region_id) WHERE {sql.is_window_closed("window_end", "30 MINUTES", "clean_sales")}
""",
)


def hourly_expenses_stream(
    spark: SparkSession, folder: str, wait_limit: float | None = gold.WAIT_LIMIT
) -> DataFrame:
    """Stream clean expenses into spend and approximate distinct employees per closed hour and region."""
    warehouse, clean_tables = _stage_clean_backlog(spark, folder, "expenses")
    drain_streams(
        gold.hourly_expenses_stream(warehouse, clean_tables, wait_limit=wait_limit)
    )
    return warehouse.read(catalog.HOURLY_EXPENSES).drop("date")


EXACT_HOURLY_EXPENSES_SQL = sql.build_query(
    totals=f"""
SELECT {_HOURLY_WINDOW_SQL}, region_id, sum(expense_amount)::BIGINT AS total_spent,
       avg(expense_amount) AS avg_spent_per_event, count(DISTINCT employee_id) AS uniq_employees
FROM clean_expenses GROUP BY ALL
""",
    select=f"""
SELECT window_start, window_end, hour(window_start)::INTEGER AS hour, region_id, city, total_spent,
       avg_spent_per_event, uniq_employees, {sql.rounded_divide("total_spent", "uniq_employees")} AS amt_spent_per_emp
FROM totals JOIN cities USING (region_id) WHERE {sql.is_window_closed("window_end", "30 MINUTES", "clean_expenses")}
""",
)


def daily_sales_stream(
    spark: SparkSession, folder: str, wait_limit: float | None = gold.WAIT_LIMIT
) -> DataFrame:
    """Stream clean sales into sales metrics and calendar attributes per closed day and region."""
    warehouse, clean_tables = _stage_clean_backlog(spark, folder, "sales")
    drain_streams(
        gold.daily_sales_stream(warehouse, clean_tables, wait_limit=wait_limit)
    )
    return warehouse.read(catalog.DAILY_SALES)


EXACT_DAILY_SALES_SQL = sql.build_query(
    totals=f"SELECT event_date, region_id, {_SALES_AGGREGATES_SQL} FROM clean_sales GROUP BY ALL",
    select=f"""
SELECT event_date AS window_start, event_date + 1 AS window_end,
       {sql.week_number("event_date", "sales")} AS week_of_month, dayname(event_date) AS day,
       isodow(event_date) >= 6 AS is_weekend, region_id, city, total_revenue, total_units_sold, uniq_prods_sold,
       total_orders, max_order_val, min_order_val,
       {sql.rounded_divide("total_units_sold", "uniq_prods_sold")} AS avg_units_per_prod
FROM totals JOIN cities USING (region_id) WHERE {sql.is_window_closed("event_date + 1", "1 DAY", "clean_sales")}
""",
)


def hourly_profit_stream(
    spark: SparkSession, folder: str, wait_limit: float | None = gold.PROFIT_WAIT_LIMIT
) -> DataFrame:
    """Stream clean sales and expenses together into profit and margin per closed hour and region."""
    warehouse, clean_tables = _stage_clean_backlog(spark, folder, "sales", "expenses")
    drain_streams(
        gold.hourly_profit_stream(warehouse, clean_tables, wait_limit=wait_limit)
    )
    return warehouse.read(catalog.HOURLY_PROFIT)


def hourly_profit_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the hourly profit report from all messages in one batch, including late rows."""
    inputs = Inputs(spark, folder)
    return reports.with_city(
        reports.hourly_profit(inputs.clean_sales(), inputs.clean_expenses()),
        inputs.regions(),
    )


_CLOSED_HOURS_SQL = f"""
SELECT window_start, window_end, window_start::DATE AS date, hour(window_start)::INTEGER AS hour, region_id, city,
       total_sales, total_expenses, {sql.profit_and_margin_columns()}
FROM (SELECT {_HOURLY_WINDOW_SQL}, region_id, {_LEDGER_TOTALS_SQL} FROM ledger GROUP BY ALL) JOIN cities USING (region_id)
WHERE {sql.is_window_closed("window_end", "30 MINUTES", "ledger")}
"""
HOURLY_PROFIT_SQL = sql.build_query(_CLOSED_HOURS_SQL)


def daily_profit_stream(
    spark: SparkSession, folder: str, wait_limit: float | None = gold.PROFIT_WAIT_LIMIT
) -> DataFrame:
    """Stream clean sales and expenses together into profit and margin per closed day and region."""
    warehouse, clean_tables = _stage_clean_backlog(spark, folder, "sales", "expenses")
    drain_streams(
        gold.daily_profit_stream(warehouse, clean_tables, wait_limit=wait_limit)
    )
    return warehouse.read(catalog.DAILY_PROFIT)


_DAILY_TOTALS_SQL = f"""
SELECT event_date AS date, region_id, {_LEDGER_TOTALS_SQL} FROM ledger WHERE date IS NOT NULL GROUP BY ALL
"""
DAILY_PROFIT_SQL = sql.build_query(
    totals=_DAILY_TOTALS_SQL,
    select=f"""
SELECT date::TIMESTAMP AS window_start, (date + 1)::TIMESTAMP AS window_end, date, region_id, city,
       total_sales, total_expenses, {sql.profit_and_margin_columns()}
FROM totals JOIN cities USING (region_id) WHERE {sql.is_window_closed("date + 1", "1 DAY", "ledger")}
""",
)


def live_daily_profit_stream(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = (schedule.MID_PERIOD,)
) -> DataFrame:
    """Stream clean facts incrementally into a daily profit table that includes the current day and all late rows."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    for clean_tables in _replay_clean_increments(warehouse, inputs, cuts):
        drain_streams(gold.live_daily_profit_stream(warehouse, clean_tables))
    return gold.live_daily_profit(warehouse, inputs.regions())


LIVE_DAILY_PROFIT_SQL = sql.build_query(
    totals=_DAILY_TOTALS_SQL,
    select=f"""
SELECT date, region_id, city, total_sales, total_expenses, {sql.profit_and_margin_columns()}
FROM totals JOIN cities USING (region_id)
""",
)


def hourly_profit_resumed(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = schedule.NOON_CUTOFFS
) -> DataFrame:
    """Compute hourly profit over scheduled runs that share a checkpoint, dropping late rows for closed windows."""
    warehouse, _ = _simulate_scheduled_runs(spark, folder, cuts)
    return warehouse.read(catalog.HOURLY_PROFIT_BY_ID).drop("date")


_SCHEDULED_RUN_CTES = {
    "entries": f"""
SELECT {_HOURLY_WINDOW_SQL}, *,
       (msg_timestamp >= '2025-01-06 12:00')::INTEGER + (msg_timestamp >= '2025-01-20 12:00')::INTEGER AS run
FROM (SELECT msg_timestamp, region_id, event_time, amount AS earned, 0 AS spent FROM clean_sales
      UNION ALL SELECT msg_timestamp, region_id, event_time, 0, expense_amount FROM clean_expenses)
""",
    "runs": """
SELECT run, max(max(event_time)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 30 MINUTES AS watermark
FROM entries GROUP BY run
""",
}
RESUMED_HOURLY_PROFIT_SQL = sql.build_query(
    **_SCHEDULED_RUN_CTES,
    select=f"""
SELECT *, {sql.profit_and_margin_columns()}
FROM (SELECT window_start, region_id, {_LEDGER_TOTALS_SQL} FROM entries JOIN runs USING (run)
      WHERE coalesce(window_end > watermark, true) AND {sql.is_window_closed("window_end", "30 MINUTES", "entries")}
      GROUP BY ALL)
""",
)


def stream_progress_log(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime] = schedule.NOON_CUTOFFS,
    wait_limit: float | None = gold.PROFIT_WAIT_LIMIT,
) -> DataFrame:
    """Return input rows, watermark, state size and dropped late rows per batch of the scheduled hourly profit stream.

    A run that exceeds `wait_limit` is logged as timed out and followed by another run. The stored log also includes
    each batch's start time, duration and state memory, which are nondeterministic and omitted here.
    """
    warehouse, _ = _simulate_scheduled_runs(spark, folder, cuts, wait_limit)
    return warehouse.read(catalog.STREAM_PROGRESS).drop(
        "started_at", "duration_ms", "state_bytes"
    )


LATE_ROWS_SQL = sql.build_query(
    "SELECT run + 1, count(*) FROM entries JOIN runs USING (run) WHERE window_end <= watermark GROUP BY run",
    **_SCHEDULED_RUN_CTES,
)


def hourly_profit_shortfall(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = schedule.NOON_CUTOFFS
) -> DataFrame:
    """Return the hours for which scheduled runs dropped late rows, with the amounts needed to restate them."""
    warehouse, clean_tables = _simulate_scheduled_runs(spark, folder, cuts)
    recomputed_df = reports.hourly_profit(
        clean_tables["sales"].read(), clean_tables["expenses"].read()
    )
    return audits.find_profit_shortfalls(
        warehouse.read(catalog.HOURLY_PROFIT_BY_ID).drop("date"), recomputed_df
    )


PROFIT_SHORTFALL_SQL = sql.build_query(
    hours=f"SELECT {_HOURLY_WINDOW_SQL}, region_id, sum(earned) AS earned, sum(spent) AS spent FROM ledger GROUP BY ALL",
    select=f"""
SELECT window_start, region_id, coalesce(profit, 0) AS published_profit,
       (earned - coalesce(total_sales, 0))::BIGINT AS missed_sales,
       (spent - coalesce(total_expenses, 0))::BIGINT AS missed_expenses, (earned - spent)::BIGINT AS restated_profit
FROM hours LEFT JOIN ({RESUMED_HOURLY_PROFIT_SQL}) USING (window_start, region_id)
WHERE {sql.is_window_closed("window_end", "30 MINUTES", "ledger")} AND (missed_sales <> 0 OR missed_expenses <> 0)
""",
)


def _simulate_scheduled_runs(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime],
    wait_limit: float | None = None,
) -> tuple[Warehouse, dict[str, ParquetTable]]:
    """Drain the hourly profit stream once per increment and return the warehouse and the source fact tables."""
    warehouse = Warehouse.for_one_run(spark)
    progress_table = warehouse.table(catalog.STREAM_PROGRESS)
    for clean_tables in _replay_clean_increments(
        warehouse, Inputs(spark, folder), cuts
    ):
        rerun_until_drained(
            progress_table,
            gold.hourly_profit_by_id_stream(
                warehouse, clean_tables, wait_limit=wait_limit
            ),
        )
    return warehouse, clean_tables


def hourly_sales_expense_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the hourly sales and expense reports per city, keeping hours present in only one of them."""
    inputs = Inputs(spark, folder)
    aggregations = [
        partial(reports.hourly_sum, inputs.clean_sales(), "amount", "total_revenue"),
        partial(
            reports.hourly_sum, inputs.clean_expenses(), "expense_amount", "total_spent"
        ),
    ]
    sales_df, expenses_df = run_concurrently(spark, aggregations)
    regions_df = inputs.regions()
    return reports.reconcile_hourly_reports(
        reports.with_city(sales_df, regions_df),
        reports.with_city(expenses_df, regions_df),
    )


HOURLY_RECONCILIATION_SQL = sql.build_query(f"""
SELECT window_start, window_end, city, sum(earned)::BIGINT AS total_revenue, sum(spent)::BIGINT AS total_spent
FROM (SELECT {_HOURLY_WINDOW_SQL}, *, max(event_time) OVER (PARTITION BY source) AS newest FROM ledger)
JOIN cities USING (region_id)
WHERE city IS NOT NULL AND window_end + INTERVAL 30 MINUTES <= newest GROUP BY ALL
""")


def recent_hourly_profit(
    spark: SparkSession, folder: str, as_of: date = schedule.AS_OF
) -> DataFrame:
    """Return the dashboard view of hourly profit, starting from the day before `as_of`."""
    inputs = Inputs(spark, folder)
    # Filtering first is safe: if any rows remain, they include the latest event, which sets the watermark.
    recent_dfs = [
        reports.filter_recent_days(df, as_of)
        for df in (inputs.clean_sales(), inputs.clean_expenses())
    ]
    return reports.recent_hours(
        reports.with_city(reports.hourly_profit(*recent_dfs), inputs.regions()), as_of
    )


RECENT_HOURLY_PROFIT_SQL = sql.build_query(
    report=_CLOSED_HOURS_SQL,
    select="SELECT * EXCLUDE (window_end, hour) FROM report WHERE date > '2025-02-03'",
)
