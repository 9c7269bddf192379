"""Queries for the SCD Type 2 employee history and its downstream reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import history
from tillhouse.plans import attribution, payroll, staff
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.ingestion import build_silver_warehouse
from tillhouse.schemas import EMPLOYEE_COLUMNS
from tillhouse.sources.replay import replay_increments
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import drain_streams


def employee_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream employee changes into the SCD Type 2 history and return it, one row per version."""
    warehouse = build_silver_warehouse(spark, folder, "employees")
    drain_streams(
        history.history_stream(warehouse, warehouse.table(catalog.EMPLOYEE_CHANGES))
    )
    return warehouse.read(catalog.EMPLOYEE_HISTORY).drop("processed_time", "shelf")


EMPLOYEE_HISTORY_SQL = sql.build_query(f"""
SELECT employee_sk, employee_id, {sql.IMAGE_COLUMNS}, valid_from, valid_to,
       valid_from::DATE AS start_date, valid_to::DATE AS end_date, valid_to IS NULL AS is_current, is_deleted
FROM versions
JOIN (SELECT employee_id, event_time AS valid_from,
             first(msg_offset * 16384 + msg_partition ORDER BY msg_timestamp, msg_partition, msg_offset) AS employee_sk
      FROM employee_events WHERE operation IN ('I', 'U', 'D') GROUP BY ALL) USING (employee_id, valid_from)
""")


def employee_history_feed(
    spark: SparkSession, folder: str, cut: datetime = schedule.MID_PERIOD
) -> DataFrame:
    """Commit the history in two increments split at `cut` and return the changes since the first commit."""
    warehouse = Warehouse.for_one_run(spark)
    change_batches = []
    for inboxes in replay_increments(
        {"log": Inputs(spark, folder).records("employees")},
        warehouse.root / "inbox",
        [cut],
    ):
        drain_streams(history.history_stream(warehouse, inboxes["log"]))
        with history.unread_history_changes(warehouse) as changes:
            change_batches.append(changes)
    return change_batches[-1].select(
        "employee_id",
        *EMPLOYEE_COLUMNS,
        "valid_from",
        "valid_to",
        "is_deleted",
        "change_type",
        "commit_version",
    )


HISTORY_CHANGES_SQL = sql.build_query(
    early_changes=f"""
SELECT * FROM employee_events
WHERE operation IN ('I', 'U', 'D') AND employee_id IS NOT NULL AND event_time IS NOT NULL
  AND msg_timestamp < '2025-01-13'
QUALIFY row_number() OVER (PARTITION BY employee_id, event_time ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1
""",
    early_versions=f"""
SELECT employee_id, {sql.AFTER_IMAGE_COLUMNS}, event_time AS valid_from, lead(event_time) OVER career AS valid_to,
       coalesce(lead(operation) OVER career = 'D', false) AS is_deleted
FROM early_changes WINDOW career AS (PARTITION BY employee_id ORDER BY event_time) QUALIFY operation <> 'D'
""",
    select="""
SELECT * EXCLUDE (is_new),
       CASE WHEN count(*) OVER (PARTITION BY employee_id, valid_from) = 2
            THEN if(is_new, 'update_postimage', 'update_preimage') ELSE if(is_new, 'insert', 'delete')
       END AS change_type,
       2::BIGINT AS commit_version
FROM (SELECT *, true AS is_new FROM (FROM versions EXCEPT FROM early_versions)
      UNION ALL SELECT *, false FROM (FROM early_versions EXCEPT FROM versions))
""",
)


def employee_history_collapsed(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime] = schedule.FORTNIGHTLY_CUTOFFS,
) -> DataFrame:
    """Stream fortnightly batches into a history that keeps only each employee's latest change per batch."""
    warehouse = Warehouse.for_one_run(spark)
    for inboxes in replay_increments(
        {"log": Inputs(spark, folder).records("employees")},
        warehouse.root / "inbox",
        cuts,
    ):
        drain_streams(history.collapsed_history_stream(warehouse, inboxes["log"]))
    return warehouse.read(catalog.COLLAPSED_HISTORY).drop(
        "employee_sk", "processed_time", "shelf"
    )


COLLAPSED_HISTORY_SQL = sql.build_query(
    kept=f"""
SELECT *, (msg_timestamp >= '2024-12-30')::INTEGER + (msg_timestamp >= '2025-01-13')::INTEGER
          + (msg_timestamp >= '2025-01-27')::INTEGER AS batch
FROM employee_events WHERE employee_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch, employee_id ORDER BY event_time DESC, {sql.ARRIVAL_ORDER_DESC}) = 1
""",
    closers="""
SELECT employee_id, batch, event_time::DATE AS end_date, operation = 'D' AS deletes
FROM kept WHERE operation IN ('U', 'D')
""",
    select=f"""
SELECT kept.employee_id, {sql.AFTER_IMAGE_COLUMNS}, event_time::DATE AS start_date, end_date,
       end_date IS NULL AS is_current, coalesce(deletes, false) AS is_deleted
FROM kept ASOF LEFT JOIN closers ON kept.employee_id = closers.employee_id AND kept.batch < closers.batch
WHERE operation IN ('I', 'U')
""",
)


def employee_change_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CDC event with its row image: the before image for deletes, otherwise the after image."""
    return staff.get_change_images(Inputs(spark, folder).records("employees"))


CHANGE_IMAGES_SQL = sql.build_query(f"""
SELECT msg_partition, msg_offset, employee_id, operation, event_time, {sql.AFTER_IMAGE_COLUMNS}
FROM employee_events WHERE operation IN ('I', 'U')
UNION ALL
SELECT msg_partition, msg_offset, employee_id, operation, event_time, COLUMNS('^before_')
FROM employee_events WHERE operation = 'D'
""")


def active_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return active employees with their current attributes."""
    return staff.build_roster(Inputs(spark, folder).records("employees"))


ROSTER_SQL = sql.build_query(
    f"SELECT employee_id, {sql.IMAGE_COLUMNS} FROM versions WHERE valid_to IS NULL"
)


def employee_history_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history, numbered by employee and time, with each employee's current row last."""
    return staff.build_history_listing(Inputs(spark, folder).employee_history())


HISTORY_LISTING_SQL = sql.build_query("""
SELECT row_number() OVER (ORDER BY employee_id, valid_to IS NULL, valid_from) AS row_no,
       employee_id, role, region_id, salary, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
""")


def daily_headcount(
    spark: SparkSession,
    folder: str,
    first_day: date = schedule.FIRST_DAY,
    last_day: date = schedule.LAST_DAY,
) -> DataFrame:
    """Compute end-of-day headcount and total annual salary by region and department."""
    return staff.daily_headcount(
        Inputs(spark, folder).employee_history(), first_day, last_day
    )


HEADCOUNT_SQL = sql.build_query("""
SELECT night::DATE AS as_of_date, region_id, lower(trim(department, ' ')) AS department, count(*) AS headcount,
       coalesce(sum(salary), 0)::BIGINT AS salary_total
FROM generate_series(TIMESTAMP '2024-12-16 23:59:59.999999', TIMESTAMP '2025-02-08', INTERVAL 1 DAY) nights(night)
JOIN versions ON valid_from <= night AND coalesce(night < valid_to, true)
GROUP BY ALL
""")


def region_transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count employee transfers for each pair of regions, with the average tenure in the origin region."""
    return staff.transfer_flows(Inputs(spark, folder).records("employees"))


TRANSFER_FLOWS_SQL = sql.build_query(
    placed="""
SELECT *, coalesce(lag(valid_to) OVER career <> valid_from OR lag(region_id) OVER career <> region_id, true) AS begins
FROM versions WHERE region_id IS NOT NULL WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from)
""",
    stays="""
SELECT employee_id, region_id, min(valid_from) AS came, last(valid_to ORDER BY valid_from) AS went
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY employee_id ORDER BY valid_from) AS stay FROM placed)
GROUP BY employee_id, region_id, stay
""",
    select="""
SELECT old.region_id AS from_region_id, new.region_id AS to_region_id, count(*) AS transfers,
       count(DISTINCT old.employee_id) AS employees,
       avg(epoch_us(old.went) - epoch_us(old.came)) / 86400e6 AS avg_stay_days
FROM stays old JOIN stays new ON old.employee_id = new.employee_id AND old.went = new.came
GROUP BY ALL
""",
)


def monthly_payroll(
    spark: SparkSession, folder: str, pay_dates: Sequence[date] = schedule.PAY_DATES
) -> DataFrame:
    """Generate one salary expense per employee active on each pay date, adjusted by the regional pay rate."""
    inputs = Inputs(spark, folder)
    return payroll.salaries_due(
        inputs.employee_history(), inputs.read("region_pay_rates"), pay_dates
    )


_SALARIES_DUE_SQL = """
SELECT pay_date, employee_id, versions.region_id, 'Salary' AS expense_type,
       coalesce(salary, 80000) // 12 * coalesce(pay_percent, 100) // 100 AS expense_amount
FROM (VALUES (DATE '2024-12-30'), (DATE '2025-01-30')) pay_dates(pay_date)
JOIN versions ON valid_from <= pay_date AND coalesce(pay_date < valid_to, true)
LEFT JOIN region_pay_rates ON region_pay_rates.region_id = versions.region_id
"""
PAYROLL_SQL = sql.build_query(_SALARIES_DUE_SQL)


def payroll_reconciliation(
    spark: SparkSession, folder: str, pay_dates: Sequence[date] = schedule.PAY_DATES
) -> DataFrame:
    """Reconcile salary expenses with the payroll derived from the history: ok, differs, unpaid or not_due."""
    salaries_due = monthly_payroll(spark, folder, pay_dates)
    return payroll.reconcile_salaries(
        salaries_due, Inputs(spark, folder).records("expenses"), pay_dates
    )


PAYROLL_RECONCILIATION_SQL = sql.build_query(
    owed=_SALARIES_DUE_SQL,
    salaries="""
SELECT event_date AS pay_date, employee_id, sum(expense_amount)::BIGINT AS paid, count(*) AS payments
FROM expenses
WHERE event_date IN ('2024-12-30', '2025-01-30') AND employee_id IS NOT NULL AND expense_amount IS NOT NULL
  AND lower(trim(expense_type, ' ')) = 'salary'
GROUP BY ALL
""",
    select="""
SELECT pay_date, employee_id, expense_amount AS due, paid, coalesce(payments, 0) AS payments,
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN due IS NULL THEN 'not_due' WHEN paid = due THEN 'ok' ELSE 'differs'
       END AS status
FROM owed FULL JOIN salaries USING (pay_date, employee_id)
""",
)


def sales_with_employee_version(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each clean sale with the seller's role, department and home region as of the event time."""
    inputs = Inputs(spark, folder)
    return attribution.sales_with_seller(
        inputs.clean_sales(), inputs.employee_history()
    )


SALES_WITH_SELLER_SQL = sql.build_query(f"""
SELECT sales_id, fact.employee_id, event_time, amount, valid_from, role, department,
       versions.region_id AS home_region_id
FROM clean_sales fact {sql.EMPLOYEE_AS_OF_JOIN}
""")


def department_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales, expenses and profit by the employee's department as of the event time."""
    inputs = Inputs(spark, folder)
    return attribution.department_profit(
        inputs.clean_sales(), inputs.clean_expenses(), inputs.employee_history()
    )


DEPARTMENT_PROFIT_SQL = sql.build_query(f"""
SELECT date_trunc('month', event_date)::DATE AS month_start, lower(trim(department, ' ')) AS department,
       sum(earned)::BIGINT AS total_sales, sum(spent)::BIGINT AS total_expenses,
       sum(earned - spent)::BIGINT AS profit, count(DISTINCT fact.employee_id) AS employees
FROM ledger fact {sql.EMPLOYEE_AS_OF_JOIN}
WHERE event_time IS NOT NULL GROUP BY ALL
""")
