"""Topic ingestion into the bronze, silver and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import bronze, silver
from tillhouse.operators.joins import union_with_label
from tillhouse.plans import records
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_POSITION_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import drain_streams

_AUDIT_COLUMNS = (*ARRIVAL_ORDER_COLUMNS, "processed_time")


def build_silver_warehouse(spark: SparkSession, folder: str, *topics: str) -> Warehouse:
    """Create a warehouse and populate its silver tables from the given topics."""
    warehouse = Warehouse.for_one_run(spark)
    drain_streams(
        *silver.cleaning_streams(warehouse, Inputs(spark, folder).topics(*topics))
    )
    return warehouse


def read_raw_messages(warehouse: Warehouse) -> DataFrame:
    """Union the four bronze tables, adding the topic as a `source` column."""
    return union_with_label(
        {topic: warehouse.read(spec) for topic, spec in catalog.RAW_TABLES.items()},
        "source",
    )


def bronze_topics_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four topics concurrently, without transformation, and return every stored message."""
    warehouse = Warehouse.for_one_run(spark)
    drain_streams(*bronze.ingestion_streams(warehouse, Inputs(spark, folder).topics()))
    return read_raw_messages(warehouse).drop("ingestion_ts", "landing_date")


RAW_MESSAGES_SQL = f"""
SELECT source, msg_key, msg_value, topic, msg_partition, msg_offset, {sql.to_utc("msg_timestamp")}
FROM (SELECT 'sales' AS source, * FROM sale_messages
      UNION ALL SELECT 'expenses', * FROM expense_messages
      UNION ALL SELECT 'employees', * FROM employee_messages
      UNION ALL SELECT 'regions', * FROM region_messages)
"""


def silver_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales into the silver table and return it. Only each sale's first message is kept, if valid."""
    return (
        build_silver_warehouse(spark, folder, "sales")
        .read(catalog.SALES)
        .drop(*_AUDIT_COLUMNS)
    )


def _calendar_sql(week_rule: str) -> str:
    return f"""
       hour(event_time)::INTEGER AS hour, event_date, monthname(event_date) AS month, dayname(event_date) AS day,
       (dayofweek(event_date) + 1)::INTEGER AS day_of_week, isodow(event_date) >= 6 AS is_weekend,
       {sql.week_number("event_date", week_rule)} AS week_of_month, year(event_date)::INTEGER AS year"""


CLEAN_SALES_SQL = sql.build_query(f"""
SELECT sales_id, employee_id, region_id, product_id, quantity, amount, event_time, {_calendar_sql("sales")}
FROM clean_sales
""")


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales and return the quarantined rows, including refunds, with their failed validation rules."""
    columns = [
        "sales_id",
        "employee_id",
        "region_id",
        "product_id",
        "quantity",
        "amount",
        "event_time",
    ]
    return (
        build_silver_warehouse(spark, folder, "sales")
        .read(catalog.SALES_QUARANTINE)
        .select(*MESSAGE_POSITION_COLUMNS, *columns, "reasons")
    )


QUARANTINED_SALES_SQL = sql.build_query("""
SELECT msg_partition, msg_offset, sales_id, employee_id, region_id, product_id, quantity, amount, event_time,
       [rule FOR rule IN [if(sales_id IS NULL, 'sales_id', NULL), if(employee_id IS NULL, 'employee_id', NULL),
                          if(region_id IS NULL, 'region_id', NULL), if(quantity IS NULL, 'quantity', NULL),
                          if(amount >= 0, NULL, 'amount')] IF rule IS NOT NULL] AS reasons
FROM sales WHERE NOT is_valid AND NOT is_repeat
""")


def silver_expenses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream expenses into the silver table and return it, with title-cased types. Duplicates are kept."""
    return (
        build_silver_warehouse(spark, folder, "expenses")
        .read(catalog.EXPENSES)
        .drop(*_AUDIT_COLUMNS)
    )


CLEAN_EXPENSES_SQL = sql.build_query(f"""
SELECT expense_id, employee_id, region_id, {sql.title_case("expense_type")} AS expense_type, expense_amount,
       event_time, {_calendar_sql("expenses")}
FROM clean_expenses
""")


def expenses_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream expenses and return the quarantined rows with their failed validation rules."""
    columns = [
        "expense_id",
        "employee_id",
        "region_id",
        "expense_type",
        "expense_amount",
        "event_time",
    ]
    return (
        build_silver_warehouse(spark, folder, "expenses")
        .read(catalog.EXPENSES_QUARANTINE)
        .select(*MESSAGE_POSITION_COLUMNS, *columns, "reasons")
    )


QUARANTINED_EXPENSES_SQL = sql.build_query("""
SELECT msg_partition, msg_offset, expense_id, employee_id, region_id, expense_type, expense_amount, event_time,
       [rule FOR rule IN [if(employee_id IS NULL, 'employee_id', NULL), if(region_id IS NULL, 'region_id', NULL),
                          if(expense_type IS NULL, 'expense_type', NULL),
                          if(expense_amount >= 0, NULL, 'expense_amount')] IF rule IS NOT NULL] AS reasons
FROM expenses WHERE NOT is_valid
""")


def silver_regions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream region messages into the lookup table and return the latest name for each region."""
    return (
        build_silver_warehouse(spark, folder, "regions")
        .read(catalog.REGIONS)
        .drop(*_AUDIT_COLUMNS)
    )


REGION_LOOKUP_SQL = sql.build_query("SELECT region_id, city AS region_name FROM cities")


def employee_change_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream employee messages into the change log and return one flattened row per message."""
    return (
        build_silver_warehouse(spark, folder, "employees")
        .read(catalog.EMPLOYEE_CHANGES)
        .drop(*_AUDIT_COLUMNS)
    )


CHANGE_LOG_SQL = sql.build_query("""
SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, ingestion_time) FROM employee_events
""")


def sales_dedup_bounded_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sales within a ten-minute watermark and return received and emitted counts per sale ID."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    drain_streams(silver.deduplicated_sales_stream(warehouse, inputs.topic("sales")))
    stages = {
        "messages": inputs.records("sales"),
        "emitted": warehouse.read(catalog.DEDUPLICATED_SALES),
    }
    ids_df = union_with_label(
        {stage: df.select("sales_id") for stage, df in stages.items()}, "stage"
    )
    return ids_df.groupBy("sales_id").agg(
        *[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]
    )


SALE_ARRIVAL_SPANS_SQL = sql.build_query("""
SELECT sales_id, count(*) AS messages, min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival
FROM sales GROUP BY sales_id
""")


def profile_hobbies(spark: SparkSession, folder: str) -> DataFrame:
    """Explode staff profiles into one row per hobby. A profile that is malformed or has no hobbies keeps one row."""
    return records.hobbies(Inputs(spark, folder).read("staff_profiles"))


HOBBIES_SQL = f"""
SELECT profile_id, name, unnest(if(len(hobbies) > 0, hobbies, [NULL])) AS hobby
FROM (SELECT profile_id, {sql.field("name", "VARCHAR")},
             [if(json_type(item) = 'VARCHAR', json_extract_string(item, '$'), NULL)
              FOR item IN json_extract(doc, '$.hobbies[*]')] AS hobbies
      FROM (SELECT profile_id, {sql.document("body")} FROM staff_profiles))
"""
