"""Weekly reports, monthly reports and rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import get_previous_week_start
from tillhouse.inputs import Inputs
from tillhouse.jobs import gold
from tillhouse.plans import rankings, reports, staff, trends
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Run dates for last week and this week, followed by an idempotent rerun of this week.
WEEKLY_RUNS = (schedule.AS_OF - timedelta(weeks=1), schedule.AS_OF, schedule.AS_OF)

_WEEK_START_SQL = "date_trunc('week', event_date)::DATE AS week_start"


def _weekly_summary_sql(
    start_date: str, end_date: str, period_expr: str, avg_expense_expr: str
) -> str:
    filter_and_group_sql = (
        f"WHERE event_date BETWEEN '{start_date}' AND '{end_date}' GROUP BY ALL"
    )
    return sql.build_query(
        sold=f"""
SELECT {_WEEK_START_SQL}, region_id, count(*) AS total_sales_orders, sum(quantity)::BIGINT AS total_units_sold,
       count(DISTINCT product_id) AS uniq_prods_sold, max(amount) AS max_order_val, min(amount) AS min_order_val,
       sum(amount)::BIGINT AS total_revenue
FROM clean_sales {filter_and_group_sql}
""",
        spent=f"""
SELECT {_WEEK_START_SQL}, region_id, count(*) AS bills, sum(expense_amount)::BIGINT AS total_expenses
FROM clean_expenses {filter_and_group_sql}
""",
        select=f"""
SELECT {period_expr}, region_id, city, total_sales_orders, total_units_sold, uniq_prods_sold, max_order_val, min_order_val,
       {avg_expense_expr} AS avg_exp_amount, total_revenue, total_expenses, {sql.profit_and_margin_columns("total_revenue")}
FROM sold JOIN spent USING (week_start, region_id) JOIN cities USING (region_id)
""",
    )


def week_to_date_profit(
    spark: SparkSession, folder: str, as_of: date = schedule.AS_OF
) -> DataFrame:
    """Refresh and return week-to-date sales, expenses and profit for each region with both sales and expenses."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    gold.refresh_week_to_date(
        warehouse,
        inputs.clean_sales(),
        inputs.clean_expenses(),
        inputs.regions(),
        as_of,
    )
    return warehouse.read(catalog.WEEK_TO_DATE_PROFIT)


EXACT_WEEK_TO_DATE_SQL = _weekly_summary_sql(
    "2025-02-03",
    "2025-02-05",
    "DATE '2025-02-05' AS as_of_date",
    sql.rounded_divide("total_expenses", "bills"),
)


def previous_week_profit(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = WEEKLY_RUNS
) -> DataFrame:
    """Write the last full week's regional summary as of each run date, and return the weekly history."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)

    def filter_to_report_weeks(facts_df: DataFrame, *measures: str) -> DataFrame:
        start_date = get_previous_week_start(min(run_dates))
        end_date = get_previous_week_start(max(run_dates)) + timedelta(days=6)
        return facts_df.filter(
            F.col("event_date").between(start_date, end_date)
        ).select("event_date", "region_id", *measures)

    sales_df = filter_to_report_weeks(
        inputs.clean_sales(), "product_id", "quantity", "amount"
    )
    expenses_df = filter_to_report_weeks(inputs.clean_expenses(), "expense_amount")
    materialized_dfs = run_concurrently(
        spark,
        [partial(materialize, df) for df in (sales_df, expenses_df, inputs.regions())],
    )
    for as_of in run_dates:
        gold.refresh_previous_week(warehouse, *materialized_dfs, as_of)
    return warehouse.read(catalog.WEEKLY_PROFIT)


EXACT_WEEKLY_HISTORY_SQL = _weekly_summary_sql(
    "2025-01-20", "2025-02-02", "week_start", "total_expenses / bills"
)


def sunday_week_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return profit and active days per region and week, with weeks starting on Sunday."""
    inputs = Inputs(spark, folder)
    return reports.with_city(
        trends.sunday_weeks(_daily_totals(inputs)), inputs.regions()
    )


SUNDAY_WEEKS_SQL = sql.build_query(f"""
SELECT week_start, region_id, city, active_days, total_sales, total_expenses, {sql.profit_and_margin_columns()}
FROM (SELECT event_date - dayofweek(event_date)::INTEGER AS week_start, region_id,
             count(DISTINCT event_date) AS active_days,
             sum(earned)::BIGINT AS total_sales, sum(spent)::BIGINT AS total_expenses
      FROM ledger WHERE event_date IS NOT NULL GROUP BY ALL)
JOIN cities USING (region_id)
""")


def weekly_profit_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly profit per region with its week-over-week change."""
    inputs = Inputs(spark, folder)
    return reports.with_city(
        trends.week_over_week(_daily_totals(inputs)), inputs.regions()
    )


WEEK_OVER_WEEK_SQL = sql.build_query(
    weeks=f"""
SELECT {_WEEK_START_SQL}, region_id, sum(earned)::BIGINT AS total_revenue, sum(spent)::BIGINT AS total_expenses,
       sum(earned - spent)::BIGINT AS profit
FROM ledger WHERE event_date IS NOT NULL GROUP BY ALL
""",
    select="""
SELECT week_start, region_id, city, total_revenue, total_expenses, profit, previous_profit,
       profit - previous_profit AS profit_change,
       100 * (profit - previous_profit) / nullif(abs(previous_profit), 0) AS change_percent
FROM weeks JOIN cities USING (region_id)
LEFT JOIN (SELECT week_start + 7 AS week_start, region_id, profit AS previous_profit FROM weeks)
USING (week_start, region_id)
""",
)


def running_week_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative week-to-date profit for each region and day."""
    return trends.running_weekly_totals(_daily_totals(Inputs(spark, folder)))


RUNNING_WEEKLY_TOTALS_SQL = sql.build_query(
    days=f"""
SELECT region_id, event_date, {_WEEK_START_SQL}, sum(earned) AS earned, sum(spent) AS spent
FROM ledger WHERE event_date IS NOT NULL GROUP BY ALL
""",
    select=f"""
SELECT *, {sql.profit_and_margin_columns()}
FROM (SELECT region_id, event_date, week_start, (earned - spent)::BIGINT AS day_profit,
             (sum(earned) OVER so_far)::BIGINT AS total_sales, (sum(spent) OVER so_far)::BIGINT AS total_expenses
      FROM days WINDOW so_far AS (PARTITION BY region_id, week_start ORDER BY event_date))
""",
)


def profit_with_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Restate weekly regional profit to include refunds and unassigned expenses and exclude duplicate expenses."""
    inputs = Inputs(spark, folder)
    return trends.restate_weekly_profit(
        inputs.records("sales"), inputs.records("expenses")
    )


RESTATED_WEEKS_SQL = sql.build_query(
    entries="""
SELECT event_date, region_id, earned - spent AS reported, 0 AS refund, 0 AS unassigned, 0 AS repeated FROM ledger
UNION ALL
SELECT event_date, region_id, 0, amount, 0, 0 FROM sales
WHERE NOT is_repeat AND amount < 0
  AND sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND quantity IS NOT NULL
UNION ALL
SELECT event_date, region_id, 0, 0, expense_amount, 0 FROM expenses
WHERE NOT is_repeat AND employee_id IS NULL
  AND region_id IS NOT NULL AND expense_type IS NOT NULL AND expense_amount >= 0
UNION ALL
SELECT event_date, region_id, 0, 0, 0, expense_amount FROM clean_expenses WHERE is_repeat
""",
    select=f"""
SELECT {_WEEK_START_SQL}, region_id, sum(reported)::BIGINT AS reported_profit, sum(refund)::BIGINT AS refunds,
       sum(unassigned)::BIGINT AS unassigned_expenses, sum(repeated)::BIGINT AS repeated_expenses,
       sum(reported + refund - unassigned + repeated)::BIGINT AS restated_profit
FROM entries WHERE event_date IS NOT NULL GROUP BY ALL
""",
)


def expense_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's monthly spend by expense type, with each type's share of the monthly total."""
    inputs = Inputs(spark, folder)
    return reports.with_city(
        trends.expense_mix(inputs.clean_expenses()), inputs.regions()
    )


EXPENSE_MIX_SQL = sql.build_query(f"""
SELECT month_start, region_id, city, kind AS expense_type, expenses, total_spent,
       total_spent / nullif(sum(total_spent) OVER (PARTITION BY month_start, region_id), 0) AS share
FROM (SELECT date_trunc('month', event_date)::DATE AS month_start, region_id, {sql.title_case("expense_type")} AS kind,
             count(*) AS expenses, sum(expense_amount)::BIGINT AS total_spent
      FROM clean_expenses WHERE event_date IS NOT NULL GROUP BY ALL)
JOIN cities USING (region_id)
""")


def top_sellers_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sellers by revenue for each region and week, with their current names."""
    inputs = Inputs(spark, folder)
    return rankings.top_sellers(
        inputs.clean_sales(), staff.build_roster(inputs.records("employees"))
    )


TOP_SELLERS_SQL = sql.build_query(f"""
SELECT week_start, region_id,
       (row_number() OVER (PARTITION BY week_start, region_id ORDER BY total_revenue DESC, employee_id))::INTEGER
           AS seller_rank,
       employee_id, employee_name, total_revenue, total_orders
FROM (SELECT {_WEEK_START_SQL}, region_id, employee_id, sum(amount)::BIGINT AS total_revenue, count(*) AS total_orders
      FROM clean_sales WHERE event_date IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT employee_id, employee_name FROM versions WHERE valid_to IS NULL) USING (employee_id)
QUALIFY seller_rank <= 10
""")


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each region's products by revenue, flagging those that make up the first 80% of cumulative revenue."""
    return rankings.product_pareto(Inputs(spark, folder).clean_sales())


PRODUCT_PARETO_SQL = sql.build_query("""
SELECT *, (row_number() OVER ranking)::INTEGER AS product_rank,
       sum(total_revenue) OVER ranking / nullif(sum(total_revenue) OVER whole, 0) AS cumulative_share,
       5 * (sum(total_revenue) OVER ranking - total_revenue) < 4 * sum(total_revenue) OVER whole AS is_core
FROM (SELECT region_id, product_id, sum(amount)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_units_sold
      FROM clean_sales WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW whole AS (PARTITION BY region_id), ranking AS (PARTITION BY region_id ORDER BY total_revenue DESC, product_id)
""")


def newest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest clean sales by ID and the five latest by arrival, with the total clean sales count."""
    sales_df = (
        Inputs(spark, folder)
        .clean_sales()
        .select("sales_id", "amount", "event_time", *ARRIVAL_ORDER_COLUMNS)
    )
    return rankings.get_latest_sales(materialize(sales_df))


LATEST_SALES_SQL = sql.build_query(f"""
SELECT listing, row_no::INTEGER AS row_no, sales_id, amount, event_time,
       (SELECT count(*) FROM clean_sales) AS total_rows
FROM (SELECT 'by_id' AS listing, row_number() OVER (ORDER BY sales_id DESC) AS row_no, * FROM clean_sales
      UNION ALL SELECT 'by_arrival', row_number() OVER (ORDER BY {sql.ARRIVAL_ORDER_DESC}), * FROM clean_sales)
WHERE row_no <= 5
""")


def _daily_totals(inputs: Inputs) -> DataFrame:
    return reports.daily_totals(inputs.clean_sales(), inputs.clean_expenses())
