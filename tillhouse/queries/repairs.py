"""Table repairs: replaying from bronze, backfilling a column and recovering quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import WeekOfMonthRule, week_of_month
from tillhouse.functions.measures import total
from tillhouse.inputs import Inputs
from tillhouse.jobs import maintenance
from tillhouse.operators.joins import union_with_label
from tillhouse.plans.cleaning import BATCH_EXPENSE_RULES
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.ingestion import QUARANTINED_SALES_SQL, build_silver_warehouse
from tillhouse.schemas import MESSAGE_POSITION_COLUMNS


def replay_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the expenses, replay them with the batch rules, and compare daily row counts and spend."""
    warehouse = build_silver_warehouse(spark, folder, "expenses")
    before_df = warehouse.read(catalog.EXPENSES)
    maintenance.replay_expenses(
        warehouse, Inputs(spark, folder).topic("expenses"), BATCH_EXPENSE_RULES
    )
    snapshots = {"before": before_df, "after": warehouse.read(catalog.EXPENSES)}
    agg_exprs = []
    for state in snapshots:
        matches_state = F.col("state") == state
        agg_exprs += [
            F.count_if(matches_state).alias(f"rows_{state}"),
            total("expense_amount", matches_state).alias(f"spent_{state}"),
        ]
    return union_with_label(snapshots, "state").groupBy("event_date").agg(*agg_exprs)


REPLAY_DIFFERENCE_SQL = sql.build_query("""
SELECT event_date, count(*) FILTER (is_valid) AS rows_before,
       coalesce(sum(expense_amount) FILTER (is_valid), 0)::BIGINT AS spent_before,
       count(*) FILTER (expense_amount > 0) AS rows_after, sum(expense_amount)::BIGINT AS spent_after
FROM expenses WHERE is_valid OR expense_amount > 0 GROUP BY event_date
""")


def week_of_month_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill silver sales with calendar week numbers and compare them with the three legacy formulas by date."""
    sales_table = build_silver_warehouse(spark, folder, "sales").table(catalog.SALES)
    maintenance.repair_week_of_month(sales_table)
    daily_counts_df = (
        sales_table.read()
        .dropna(subset=["event_date"])
        .groupBy("event_date", "week_of_month")
        .count()
    )
    variant_columns = [
        week_of_month("event_date", rule).alias(f"{rule.value}_variant")
        for rule in (
            WeekOfMonthRule.BATCH,
            WeekOfMonthRule.SALES,
            WeekOfMonthRule.EXPENSES,
        )
    ]
    return daily_counts_df.select(
        "event_date",
        F.col("count").alias("sales_rows"),
        *variant_columns,
        "week_of_month",
    )


WEEK_NUMBERS_SQL = sql.build_query(f"""
SELECT event_date, count(*) AS sales_rows, {sql.week_number("event_date", "batch")} AS batch_variant,
       {sql.week_number("event_date", "sales")} AS sales_variant,
       {sql.week_number("event_date", "expenses")} AS expenses_variant,
       ((day(event_date) + isodow(date_trunc('month', event_date)) - 2) // 7 + 1)::INTEGER AS week_of_month
FROM clean_sales WHERE event_date IS NOT NULL GROUP BY event_date
""")


def quarantine_region_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover quarantined sales missing only a region, using the seller's region at event time; return all attempts."""
    warehouse = build_silver_warehouse(spark, folder, "sales")
    attempts_df = maintenance.repair_missing_regions(
        warehouse, Inputs(spark, folder).employee_history()
    )
    return attempts_df.select(
        "sales_id", "employee_id", "event_time", "amount", "region_id", "repaired"
    )


REGION_REPAIRS_SQL = sql.build_query(f"""
SELECT sales_id, fact.employee_id, event_time, amount, versions.region_id, versions.region_id IS NOT NULL AS repaired
FROM sales fact {sql.EMPLOYEE_AS_OF_JOIN}
WHERE sales_id IS NOT NULL AND NOT is_repeat AND fact.region_id IS NULL
  AND fact.employee_id IS NOT NULL AND quantity IS NOT NULL AND amount >= 0
""")


def quarantine_resend_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover quarantined sales from valid resends and return them with their original rejection reasons."""
    warehouse = build_silver_warehouse(spark, folder, "sales")
    repaired_df = maintenance.repair_from_resends(
        warehouse, Inputs(spark, folder).topic("sales").read()
    )
    return repaired_df.select(
        "sales_id",
        *MESSAGE_POSITION_COLUMNS,
        "region_id",
        "amount",
        "event_time",
        "reasons",
    )


RESEND_REPAIRS_SQL = sql.build_query(f"""
SELECT sales_id, msg_partition, msg_offset, region_id, amount, event_time, reasons
FROM sales JOIN (SELECT sales_id, reasons FROM ({QUARANTINED_SALES_SQL})) USING (sales_id) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
""")
