"""End-to-end pipelines, from the source topics to every output table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.measures import total
from tillhouse.inputs import Inputs
from tillhouse.jobs import flows
from tillhouse.jobs.loads import get_rejected_records
from tillhouse.operators.joins import union_with_label
from tillhouse.queries import (
    employees,
    ingestion,
    loads,
    periodic_reports,
    schedule,
    windowed_reports,
)
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.replay import replay_increments
from tillhouse.sources.warehouse import TableSpec, Warehouse


def stream_flow_end_to_end(
    spark: SparkSession,
    folder: str,
    as_of: date = schedule.AS_OF,
    wait_limit: float | None = None,
) -> DataFrame:
    """Run the streaming flow twice and return the row count and control total of each job's table.

    The flow is idempotent: the second run finds no new data. `wait_limit` overrides the report streams' own limits.
    """
    warehouse = Warehouse.for_one_run(spark)
    for _ in range(2):
        flows.run_stream_flow(
            warehouse,
            Inputs(spark, folder).topics(),
            as_of,
            past_weeks=2,
            wait_limit=wait_limit,
        )
    read = warehouse.read
    return compute_control_totals(
        {
            "bronze_topics_ingest": (
                ingestion.read_raw_messages(warehouse),
                "msg_partition",
            ),
            "silver_sales_stream": (read(catalog.SALES), "amount"),
            "sales_quarantine": (read(catalog.SALES_QUARANTINE), "amount"),
            "silver_expenses_stream": (read(catalog.EXPENSES), "expense_amount"),
            "expenses_quarantine": (
                read(catalog.EXPENSES_QUARANTINE),
                "expense_amount",
            ),
            "silver_regions_stream": (read(catalog.REGIONS), "region_id"),
            "employee_change_log_stream": (
                read(catalog.EMPLOYEE_CHANGES),
                "after_salary",
            ),
            "employee_history_stream": (read(catalog.EMPLOYEE_HISTORY), "salary"),
            "hourly_sales_stream": (read(catalog.HOURLY_SALES), "total_revenue"),
            "hourly_expenses_stream": (read(catalog.HOURLY_EXPENSES), "total_spent"),
            "daily_sales_stream": (read(catalog.DAILY_SALES), "total_revenue"),
            "hourly_profit_stream": (read(catalog.HOURLY_PROFIT), "profit"),
            "daily_profit_stream": (read(catalog.DAILY_PROFIT), "profit"),
            "week_to_date_profit": (read(catalog.WEEK_TO_DATE_PROFIT), "profit"),
            "previous_week_profit": (read(catalog.WEEKLY_PROFIT), "profit"),
        }
    )


def _control_totals_sql(**jobs: tuple[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{job}' AS job, count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS total FROM ({query})"
        for job, (query, column) in jobs.items()
    )


STREAM_FLOW_TOTALS_SQL = _control_totals_sql(
    bronze_topics_ingest=(ingestion.RAW_MESSAGES_SQL, "msg_partition"),
    silver_sales_stream=(ingestion.CLEAN_SALES_SQL, "amount"),
    sales_quarantine=(ingestion.QUARANTINED_SALES_SQL, "amount"),
    silver_expenses_stream=(ingestion.CLEAN_EXPENSES_SQL, "expense_amount"),
    expenses_quarantine=(ingestion.QUARANTINED_EXPENSES_SQL, "expense_amount"),
    silver_regions_stream=(ingestion.REGION_LOOKUP_SQL, "region_id"),
    employee_change_log_stream=(ingestion.CHANGE_LOG_SQL, "after_salary"),
    employee_history_stream=(employees.EMPLOYEE_HISTORY_SQL, "salary"),
    hourly_sales_stream=(windowed_reports.EXACT_HOURLY_SALES_SQL, "total_revenue"),
    hourly_expenses_stream=(windowed_reports.EXACT_HOURLY_EXPENSES_SQL, "total_spent"),
    daily_sales_stream=(windowed_reports.EXACT_DAILY_SALES_SQL, "total_revenue"),
    hourly_profit_stream=(windowed_reports.HOURLY_PROFIT_SQL, "profit"),
    daily_profit_stream=(windowed_reports.DAILY_PROFIT_SQL, "profit"),
    week_to_date_profit=(periodic_reports.EXACT_WEEK_TO_DATE_SQL, "profit"),
    previous_week_profit=(periodic_reports.EXACT_WEEKLY_HISTORY_SQL, "profit"),
)


def batch_flow_end_to_end(
    spark: SparkSession, folder: str, as_of: date = schedule.AS_OF
) -> DataFrame:
    """Run the cursor-based flow twice and return each job's row count, control total and cursor.

    The flow is idempotent: the second run finds no records after the advanced cursors.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    warehouse.seed(catalog.LOAD_CURSORS, inputs.read("load_cursors"))
    for _ in range(2):
        flows.run_batch_flow(warehouse, inputs.topics(), as_of)
    read = warehouse.read
    totals_df = compute_control_totals(
        {
            "batch_sales_load": (read(catalog.BATCH_SALES), "amount"),
            "batch_expenses_load": (read(catalog.BATCH_EXPENSES), "expense_amount"),
            "batch_employee_history": (read(catalog.BATCH_EMPLOYEE_HISTORY), "salary"),
            "batch_rejects": (get_rejected_records(warehouse), "amount"),
            "batch_regions_refresh": (read(catalog.BATCH_REGIONS), "region_id"),
            "recent_sales_summary": (read(catalog.RECENT_SALES), "net_revenue"),
        }
    )
    job_by_topic = {
        "sales": "batch_sales_load",
        "expenses": "batch_expenses_load",
        "employees": "batch_employee_history",
    }
    cursors_df = read(catalog.LOAD_CURSORS).filter(
        F.col("topic_name").isin(*job_by_topic)
    )
    return totals_df.join(
        cursors_df.withColumnRenamed("topic_name", "job").replace(
            job_by_topic, subset="job"
        ),
        "job",
        "left",
    )


_BATCH_TOTALS_SQL = _control_totals_sql(
    batch_sales_load=(loads.LOADED_SALES_SQL, "amount"),
    batch_expenses_load=(loads.LOADED_EXPENSES_SQL, "expense_amount"),
    batch_employee_history=(loads.LOADED_HISTORY_SQL, "salary"),
    batch_rejects=(loads.REJECTS_SQL, "amount"),
    batch_regions_refresh=(loads.LOADED_REGIONS_SQL, "region_id"),
    recent_sales_summary=(
        f"""SELECT sum(amount) AS net_revenue FROM ({loads.LOADED_SALES_SQL}) WHERE event_time >= '2025-01-29'
            GROUP BY region_id, {sql.week_number("event_time::DATE", "batch")}, dayname(event_time)""",
        "net_revenue",
    ),
)
BATCH_FLOW_TOTALS_SQL = f"""
SELECT job, row_count, total, last_ingestion_time FROM ({_BATCH_TOTALS_SQL})
LEFT JOIN (VALUES ('batch_sales_load', 'sales'), ('batch_expenses_load', 'expenses'),
                  ('batch_employee_history', 'employees')) topics(job, topic_name) USING (job)
LEFT JOIN ({loads.TIME_CURSORS_SQL}) USING (topic_name)
"""


def always_on_hourly_reports(
    spark: SparkSession,
    folder: str,
    restarts: Sequence[datetime] = (schedule.MID_PERIOD,),
) -> DataFrame:
    """Run ingestion, cleaning and the hourly reports on a processing-time trigger, restarting at `restarts`.

    Returns the main metric of each stored row in the three reports: revenue, spend or profit.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    for topics in replay_increments(
        inputs.messages("sales", "expenses", "regions"),
        warehouse.root / "inbox",
        restarts,
    ):
        with flows.hourly_reports_running(
            warehouse, topics, timedelta(milliseconds=250)
        ) as streams:
            streams.catch_up()

    def read_metric(report: TableSpec, column: str) -> DataFrame:
        key_columns = ["window_start", "window_end", "region_id", "city"]
        return warehouse.read(report).select(
            *key_columns, F.col(column).alias("amount")
        )

    metrics_by_report = {
        "hourly_sales": read_metric(catalog.HOURLY_SALES, "total_revenue"),
        "hourly_expenses": read_metric(catalog.HOURLY_EXPENSES, "total_spent"),
        "hourly_profit": read_metric(catalog.HOURLY_PROFIT, "profit"),
    }
    return union_with_label(metrics_by_report, "report")


AMOUNTS_AFTER_RESTART_SQL = sql.build_query("""
SELECT date_trunc('hour', event_time) AS window_start, region_id, sum(earned)::BIGINT AS earned,
       sum(spent)::BIGINT AS spent
FROM (SELECT msg_timestamp, region_id, event_time, amount AS earned, 0 AS spent FROM clean_sales
      UNION ALL SELECT msg_timestamp, region_id, event_time, 0, expense_amount FROM clean_expenses)
WHERE msg_timestamp >= '2025-01-13' AND event_time < '2025-01-13' GROUP BY ALL
""")


def compute_control_totals(jobs: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the row count and the sum of the given column for each job's output."""
    row_count = F.count("*").alias("row_count")
    return union_with_label(
        {
            job: df.agg(row_count, total(column).alias("total"))
            for job, (df, column) in jobs.items()
        },
        "job",
    )
