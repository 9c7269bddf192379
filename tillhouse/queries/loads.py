"""Cursor-based incremental batch loads and their control tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import control, history, loads
from tillhouse.operators.cursors import with_last_id
from tillhouse.plans import cleaning
from tillhouse.plans.records import TOPICS
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.sources.warehouse import Warehouse

_STORAGE_COLUMNS = (*ARRIVAL_ORDER_COLUMNS, "event_date", "processed_time")

_TITLE_CASED_IMAGE_SQL = f"""
       {sql.title_case("after_employee_name")} AS employee_name, {sql.title_case("after_role")} AS role,
       {sql.title_case("after_department")} AS department, after_region_id AS region_id,
       after_joining_date AS joining_date, after_salary AS salary"""
_LOADABLE_SALE_SQL = (
    "is_valid AND product_id IS NOT NULL AND quantity > 0 AND amount > 0"
)


def _after_cursor_sql(topic: str) -> str:
    cursor_sql = (
        f"(SELECT last_ingestion_time FROM time_cursors WHERE topic_name = '{topic}')"
    )
    return f"ingestion_time > coalesce({cursor_sql}, '-infinity')"


def _init_warehouse_with_cursors(
    spark: SparkSession, folder: str
) -> tuple[Inputs, Warehouse]:
    """Return the input tables and a new warehouse seeded with their load cursors."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    warehouse.seed(catalog.LOAD_CURSORS, inputs.read("load_cursors"))
    return inputs, warehouse


def batch_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales newer than the cursor using the strict batch validation rules and return the loaded table."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    loads.load_sales(warehouse, inputs.topic("sales").read())
    return warehouse.read(catalog.BATCH_SALES).drop(*_STORAGE_COLUMNS)


LOADED_SALES_SQL = sql.build_query(f"""
SELECT sales_id, employee_id, region_id, product_id, quantity, amount, event_time
FROM sales WHERE {_after_cursor_sql("sales")}
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
    AND {_LOADABLE_SALE_SQL}
""")


def batch_expenses_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load positive expenses newer than the cursor, lowercasing their types, and return the loaded table."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    loads.load_expenses(warehouse, inputs.topic("expenses").read())
    return warehouse.read(catalog.BATCH_EXPENSES).drop(*_STORAGE_COLUMNS)


LOADED_EXPENSES_SQL = sql.build_query(f"""
SELECT expense_id, employee_id, region_id, lower(expense_type) AS expense_type, expense_amount, event_time
FROM expenses WHERE {_after_cursor_sql("expenses")} AND expense_amount > 0
""")


def batch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales and expense loads and return the rejected records, classified as `bad` or `empty`."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    loads.load_topics(warehouse, inputs.messages("sales", "expenses"))
    return loads.get_rejected_records(warehouse)


REJECTS_SQL = sql.build_query(f"""
SELECT * FROM (
    SELECT 'sales' AS source, msg_partition, msg_offset, sales_id AS record_id, employee_id, region_id, amount,
           event_time,
           CASE WHEN sales_id IS NULL OR employee_id IS NULL OR region_id IS NULL OR product_id IS NULL
                     OR quantity < 0 OR amount < 0 THEN 'bad'
                WHEN coalesce(quantity, 0) = 0 OR coalesce(amount, 0) = 0 THEN 'empty' END AS verdict
    FROM sales WHERE {_after_cursor_sql("sales")}
    UNION ALL
    SELECT 'expenses', msg_partition, msg_offset, expense_id, employee_id, region_id, expense_amount, event_time,
           CASE WHEN expense_amount < 0 THEN 'bad' WHEN coalesce(expense_amount, 0) = 0 THEN 'empty' END
    FROM expenses WHERE {_after_cursor_sql("expenses")}
) WHERE verdict IS NOT NULL
""")


def batch_employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build employee history in two loads split at the cursor, each applying inserts, updates, then deletes."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    loads.load_employees(warehouse, inputs.topic("employees").read())
    return _read_loaded_history(warehouse)


LOADED_HISTORY_SQL = sql.build_query(
    kept=f"""
SELECT *, 3 * ({_after_cursor_sql("employees")})::INTEGER + list_position(['I', 'U', 'D'], operation) AS step
FROM employee_events
WHERE operation IN ('I', 'U', 'D') AND employee_id IS NOT NULL AND event_time IS NOT NULL AND ingestion_time IS NOT NULL
""",
    steps=f"""
SELECT * FROM kept
QUALIFY row_number() OVER (PARTITION BY employee_id, step ORDER BY event_time DESC, {sql.ARRIVAL_ORDER_DESC}) = 1
""",
    closers="""
SELECT employee_id, step, event_time::DATE AS to_date, operation = 'D' AS deletes FROM steps WHERE operation <> 'I'
""",
    select=f"""
SELECT steps.employee_id, {_TITLE_CASED_IMAGE_SQL}, event_time::DATE AS from_date, to_date,
       to_date IS NULL AS is_current, coalesce(deletes, false) AS is_deleted
FROM steps ASOF LEFT JOIN closers ON steps.employee_id = closers.employee_id AND steps.step < closers.step
WHERE operation <> 'D'
""",
)


def employee_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an empty history table from insert messages, keeping the first insert per employee."""
    warehouse = Warehouse.for_one_run(spark)
    history.seed_history(
        warehouse.table(catalog.BATCH_EMPLOYEE_HISTORY),
        Inputs(spark, folder).records("employees"),
    )
    return _read_loaded_history(warehouse).drop("is_deleted")


INITIAL_HISTORY_SQL = sql.build_query(f"""
SELECT employee_id, {_TITLE_CASED_IMAGE_SQL}, event_time::DATE AS from_date, NULL::DATE AS to_date, true AS is_current
FROM employee_events WHERE operation = 'I' AND employee_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY after_joining_date NULLS LAST, msg_timestamp, msg_partition, msg_offset) = 1
""")


def batch_regions_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the region-to-city table from the regions topic and return it."""
    warehouse = Warehouse.for_one_run(spark)
    loads.refresh_regions(warehouse, Inputs(spark, folder).topic("regions").read())
    return warehouse.read(catalog.BATCH_REGIONS)


LOADED_REGIONS_SQL = sql.build_query(
    "SELECT region_id, city, announced AS ingestion_time FROM cities"
)


def recent_sales_summary(
    spark: SparkSession, folder: str, as_of: date = schedule.AS_OF
) -> DataFrame:
    """Refresh and return the last seven days' sales by region, week of month and weekday."""
    warehouse = Warehouse.for_one_run(spark)
    loads.refresh_recent_sales(
        warehouse,
        cleaning.loadable_sales(Inputs(spark, folder).records("sales")),
        as_of,
    )
    return warehouse.read(catalog.RECENT_SALES)


RECENT_SALES_SQL = sql.build_query(f"""
SELECT *, {sql.rounded_divide("net_revenue", "total_orders")} AS aov
FROM (SELECT region_id, {sql.week_number("event_date", "batch")} AS week_of_month, dayname(event_date) AS day,
             count(*) AS total_orders, count(DISTINCT product_id) AS unique_prods_sold,
             sum(quantity)::BIGINT AS total_units_sold, sum(amount)::BIGINT AS net_revenue
      FROM sales WHERE NOT is_repeat AND {_LOADABLE_SALE_SQL} AND event_date >= '2025-01-29' GROUP BY ALL)
""")


def id_counters_upsert(
    spark: SparkSession, folder: str, now: datetime = schedule.CLOSING_RUN
) -> DataFrame:
    """Upsert each topic's maximum business key and return the counters with their previous values."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    previous_df = inputs.read("id_counters")
    warehouse.seed(catalog.ID_COUNTERS, previous_df)
    control.record_max_ids(
        warehouse,
        {topic: inputs.records(topic) for topic in control.BUSINESS_KEY_COLUMNS},
        now,
    )
    counters_df = with_last_id(
        warehouse.read(catalog.ID_COUNTERS), previous_df, "previous_id"
    )
    return counters_df.select("topic", "previous_id", "last_id", "updated_at")


ID_COUNTERS_SQL = sql.build_query(f"""
SELECT topic, coalesce(last_id, 0) AS previous_id, coalesce(mark, last_id) AS last_id,
       if(mark IS NULL, updated_at, TIMESTAMP '2025-02-08') AS updated_at
FROM (SELECT * REPLACE ({sql.to_utc("updated_at")}) FROM id_counters)
FULL JOIN (SELECT 'sales' AS topic, coalesce(max(sales_id), 0) AS mark FROM sales
           UNION ALL SELECT 'expenses', coalesce(max(expense_id), 0) FROM expenses
           UNION ALL SELECT 'employees', coalesce(max(employee_id), 0) FROM employee_events) USING (topic)
""")


def time_cursors_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each topic's time cursor to its high-water mark and return the control table. Cursors never rewind."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    control.advance_time_cursors(
        warehouse, {topic: inputs.records(topic) for topic in TOPICS}
    )
    return warehouse.read(catalog.LOAD_CURSORS)


TIME_CURSORS_SQL = sql.build_query("""
SELECT topic_name, max(last_ingestion_time) AS last_ingestion_time
FROM (FROM time_cursors
      UNION ALL SELECT 'sales', max(ingestion_time) FROM sales
      UNION ALL SELECT 'expenses', max(ingestion_time) FROM expenses
      UNION ALL SELECT 'employees', max(ingestion_time) FROM employee_events
      UNION ALL SELECT 'regions', max(ingestion_time) FROM region_events)
GROUP BY topic_name
""")


def _read_loaded_history(warehouse: Warehouse) -> DataFrame:
    history_df = warehouse.read(catalog.BATCH_EMPLOYEE_HISTORY).drop(
        "employee_sk", "processed_time", "shelf"
    )
    return history_df.withColumnsRenamed(
        {"start_date": "from_date", "end_date": "to_date"}
    )
