"""Warehouse serving queries: catalog reads, dashboard panels and partial rebuilds."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import dashboard, flows, gold, silver
from tillhouse.jobs.rebuild import rebuild
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.flows import compute_control_totals
from tillhouse.queries.ingestion import build_silver_warehouse
from tillhouse.session import configure_session
from tillhouse.sources.replay import replay_increments
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.runner import drain_streams

MONDAY_NOON = datetime(2025, 2, 3, 12, tzinfo=UTC)

# Maps each job to its output table and the column summed for its control total.
_NAMED_TABLES = {
    "silver_sales_stream": (catalog.SALES, "amount"),
    "silver_expenses_stream": (catalog.EXPENSES, "expense_amount"),
    "silver_regions_stream": (catalog.REGIONS, "region_id"),
    "employee_history_stream": (catalog.EMPLOYEE_HISTORY, "salary"),
    "hourly_profit_stream": (catalog.HOURLY_PROFIT, "profit"),
    "week_to_date_profit": (catalog.WEEK_TO_DATE_PROFIT, "profit"),
    "previous_week_profit": (catalog.WEEKLY_PROFIT, "profit"),
}
_REBUILD_COMPARISON_TABLES = {
    "silver_sales_stream": (catalog.SALES, "amount"),
    "sales_quarantine": (catalog.SALES_QUARANTINE, "amount"),
    "silver_expenses_stream": (catalog.EXPENSES, "expense_amount"),
    "employee_history_stream": (catalog.EMPLOYEE_HISTORY, "salary"),
    "hourly_sales_stream": (catalog.HOURLY_SALES, "total_revenue"),
    "hourly_expenses_stream": (catalog.HOURLY_EXPENSES, "total_spent"),
    "daily_sales_stream": (catalog.DAILY_SALES, "total_revenue"),
    "hourly_profit_stream": (catalog.HOURLY_PROFIT, "profit"),
    "daily_profit_stream": (catalog.DAILY_PROFIT, "profit"),
}

_FACTS_SQL = """
SELECT 'sales' AS source, msg_timestamp, region_id, event_time, amount, amount AS profit FROM clean_sales
UNION ALL SELECT 'expenses', msg_timestamp, region_id, event_time, expense_amount, -expense_amount FROM clean_expenses
"""


def _totals_sql(subquery: str, column: str = "figure") -> str:
    return f"(SELECT count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS total FROM ({subquery}))"


def _report_sql(
    facts: str, measure: str, unit: str, cut: str, first_run_cities: str = "cities"
) -> str:
    """Build SQL for the summed `measure` of each row a report stream has written after two runs split at `cut`."""
    end = f"date_trunc('{unit}', event_time) + INTERVAL 1 {unit}"
    delay = {"hour": "30 MINUTES", "day": "1 DAY"}[unit]
    closed_in_first_run = sql.is_window_closed(
        end, delay, f"({facts}) WHERE msg_timestamp < '{cut}'"
    )
    return f"""
SELECT sum({measure}) AS figure FROM ({facts})
WHERE {sql.is_window_closed(end, delay, f"({facts})")}
  AND CASE WHEN {closed_in_first_run} THEN msg_timestamp < '{cut}' AND region_id IN (SELECT region_id FROM {first_run_cities})
           ELSE region_id IN (SELECT region_id FROM cities) END
GROUP BY {end}, region_id"""


def warehouse_tables_by_name(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime] = (MONDAY_NOON,),
    last_day: date = schedule.LAST_DAY,
) -> DataFrame:
    """Run the streaming flow on a schedule and compute control totals after each run.

    The tables are read by catalog name from a separate session.
    """
    warehouse = Warehouse.for_one_run(spark, database=f"tillhouse_{uuid.uuid4().hex}")
    reader = configure_session(spark.newSession())
    totals_path = (warehouse.root / "readings").path
    reader.catalog.setCurrentDatabase(warehouse.database)
    view_names = {job: spec.view_name for job, (spec, _) in _NAMED_TABLES.items()}
    increments = replay_increments(
        Inputs(spark, folder).messages(), warehouse.root / "inbox", cuts
    )
    for run_no, (topics, as_of) in enumerate(
        zip(increments, [*(cut.date() for cut in cuts), last_day], strict=True), 1
    ):
        flows.run_stream_flow(warehouse, topics, as_of)
        totals_df = compute_control_totals(
            {
                job: (reader.table(view_names[job]), column)
                for job, (_, column) in _NAMED_TABLES.items()
            }
        )
        labeled_df = totals_df.withColumns(
            {"run_no": F.lit(run_no), "table_name": F.col("job")}
        )
        labeled_df.replace(view_names, subset="table_name").write.parquet(
            totals_path, mode="append"
        )
    return spark.read.parquet(totals_path).select(
        "run_no", "job", "table_name", "row_count", "total"
    )


def _named_table_totals_sql(
    run_no: int, facts: str, cities: str, changes: str, as_of: str
) -> str:
    def weekly_profit_sql(start_date: str, end_date: str) -> str:
        return f"""
SELECT sum(profit) AS figure FROM {facts} SEMI JOIN {cities} USING (region_id)
WHERE event_time::DATE BETWEEN '{start_date}' AND '{end_date}' GROUP BY region_id HAVING count(DISTINCT source) = 2"""

    totals = (
        _totals_sql(f"FROM {facts} WHERE source = 'sales'", "amount"),
        _totals_sql(f"FROM {facts} WHERE source = 'expenses'", "amount"),
        _totals_sql(f"FROM {cities}", "region_id"),
        _totals_sql(f"FROM {changes} WHERE operation <> 'D'", "after_salary"),
        _totals_sql(
            _report_sql(
                f"FROM {facts}", "profit", "hour", "2025-02-03 12:00", "early_cities"
            )
        ),
        _totals_sql(weekly_profit_sql("2025-02-03", as_of)),
        _totals_sql(weekly_profit_sql("2025-01-27", "2025-02-02")),
    )
    return "\nUNION ALL ".join(
        f"SELECT {run_no} AS run_no, '{job}' AS job, '{spec.view_name}' AS table_name, * FROM {total}"
        for (job, (spec, _)), total in zip(_NAMED_TABLES.items(), totals, strict=True)
    )


NAMED_TABLE_TOTALS_SQL = sql.build_query(
    facts=_FACTS_SQL,
    early_facts="FROM facts WHERE msg_timestamp < '2025-02-03 12:00'",
    early_cities="""
SELECT DISTINCT region_id FROM region_events WHERE region_id IS NOT NULL AND msg_timestamp < '2025-02-03 12:00'
""",
    early_changes=f"""
SELECT * FROM employee_events
WHERE operation IN ('I', 'U', 'D') AND employee_id IS NOT NULL AND event_time IS NOT NULL
  AND msg_timestamp < '2025-02-03 12:00'
QUALIFY row_number() OVER (PARTITION BY employee_id, event_time ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1
""",
    select=f"""
{_named_table_totals_sql(1, "early_facts", "early_cities", "early_changes", "2025-02-03")}
UNION ALL {_named_table_totals_sql(2, "facts", "cities", "changes", "2025-02-07")}
""",
)


def stored_reports_dashboard(
    spark: SparkSession, folder: str, as_of: date = schedule.AS_OF
) -> DataFrame:
    """Write the hourly reports and daily profit, then build three dashboard panels from only those tables."""
    warehouse = build_silver_warehouse(spark, folder, "sales", "expenses", "regions")
    clean_tables = silver.get_clean_tables(warehouse)
    jobs = (
        gold.hourly_sales_stream,
        gold.hourly_expenses_stream,
        gold.hourly_profit_stream,
        gold.daily_profit_stream,
    )
    drain_streams(*[job(warehouse, clean_tables, wait_limit=None) for job in jobs])
    return dashboard.build_panels(warehouse, as_of)


DASHBOARD_SQL = sql.build_query(
    entries="""
SELECT *, date_trunc('hour', event_time) AS hour, max(event_time) OVER () AS newest,
       max(event_time) OVER (PARTITION BY source) AS newest_of_source
FROM ledger
""",
    shown="""
SELECT 'sales_vs_expenses' AS panel, hour AS period_start, * FROM entries
WHERE hour + INTERVAL 90 MINUTES <= newest_of_source
UNION ALL SELECT 'recent_hours', hour, * FROM entries
WHERE hour + INTERVAL 90 MINUTES <= newest AND event_date > '2025-02-03'
UNION ALL SELECT 'sunday_weeks', (event_date - dayofweek(event_date)::INTEGER)::TIMESTAMP, * FROM entries
WHERE event_date + INTERVAL 2 DAYS <= newest
""",
    select="""
SELECT panel, period_start, city, sum(earned)::BIGINT AS sales, sum(spent)::BIGINT AS expenses,
       sum(earned - spent)::BIGINT AS profit
FROM shown JOIN cities USING (region_id) WHERE city IS NOT NULL GROUP BY ALL
""",
)


def warehouse_reset_rebuild(
    spark: SparkSession, folder: str, cut: datetime = schedule.NOON_CUTOFFS[1]
) -> DataFrame:
    """Compare each job's control totals before and after a partial rebuild.

    Clean sales, employee history and their downstream reports are rebuilt after two scheduled runs.
    """
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    for topics in replay_increments(
        inputs.messages("sales", "expenses", "employees"),
        warehouse.root / "inbox",
        [cut],
    ):
        flows.run_streams(warehouse, topics | inputs.topics("regions"))
    before_df = _read_stored_totals(warehouse, _REBUILD_COMPARISON_TABLES, "before")
    rebuilt_paths = rebuild(
        warehouse, catalog.SALES, catalog.SALES_QUARANTINE, catalog.EMPLOYEE_HISTORY
    )
    is_rebuilt = F.col("job").isin(
        [
            job
            for job, (spec, _) in _REBUILD_COMPARISON_TABLES.items()
            if spec.home in rebuilt_paths
        ]
    )
    flagged_df = before_df.select(
        "job", is_rebuilt.alias("rebuilt"), "rows_before", "total_before"
    )
    return flagged_df.join(
        _read_stored_totals(warehouse, _REBUILD_COMPARISON_TABLES, "after"), "job"
    )


def _read_stored_totals(
    warehouse: Warehouse, jobs: Mapping[str, tuple[TableSpec, str]], suffix: str
) -> DataFrame:
    totals_df = compute_control_totals(
        {job: (warehouse.read(spec), column) for job, (spec, column) in jobs.items()}
    )
    return totals_df.toDF("job", f"rows_{suffix}", f"total_{suffix}")


def _rebuild_totals_sql() -> str:
    def table_totals_sql(subquery: str, column: str) -> list[str]:
        return [_totals_sql(subquery, column)] * 2

    def report_totals_sql(
        facts: str, measure: str, unit: str, post_rebuild_cut: str = "infinity"
    ) -> list[str]:
        return [
            _totals_sql(_report_sql(facts, measure, unit, cut))
            for cut in ("2025-01-20 12:00", post_rebuild_cut)
        ]

    sales_sql = "FROM facts WHERE source = 'sales'"
    expenses_sql = "FROM facts WHERE source = 'expenses'"
    totals = (
        table_totals_sql(sales_sql, "amount"),
        table_totals_sql("FROM sales WHERE NOT is_valid AND NOT is_repeat", "amount"),
        table_totals_sql(expenses_sql, "amount"),
        table_totals_sql("FROM versions", "salary"),
        report_totals_sql(sales_sql, "amount", "hour"),
        report_totals_sql(
            expenses_sql, "amount", "hour", post_rebuild_cut="2025-01-20 12:00"
        ),
        report_totals_sql(sales_sql, "amount", "day"),
        report_totals_sql("FROM facts", "profit", "hour"),
        report_totals_sql("FROM facts", "profit", "day"),
    )
    return "\nUNION ALL ".join(
        f"""SELECT '{job}' AS job, {"expenses" not in job} AS rebuilt, *
            FROM {before} earlier(rows_before, total_before), {after} later(rows_after, total_after)"""
        for job, (before, after) in zip(_REBUILD_COMPARISON_TABLES, totals, strict=True)
    )


REBUILD_TOTALS_SQL = sql.build_query(_rebuild_totals_sql(), facts=_FACTS_SQL)
