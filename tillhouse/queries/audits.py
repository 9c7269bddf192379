"""Data quality audits for missing, duplicate, rejected and orphaned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inputs import Inputs
from tillhouse.plans import attribution, audits, staff
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.ingestion import RAW_MESSAGES_SQL


def message_accounting_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sale and expense messages by outcome: duplicate, clean or quarantined."""
    return audits.count_message_outcomes(
        **Inputs(spark, folder).messages("sales", "expenses")
    )


MESSAGE_OUTCOMES_SQL = sql.build_query("""
SELECT source, msg_timestamp::DATE AS arrival_date, count(*) AS messages, count(*) FILTER (is_repeat) AS duplicates,
       count(*) FILTER (is_valid AND NOT is_repeat) AS clean,
       count(*) FILTER (NOT is_valid AND NOT is_repeat) AS quarantined, quarantined / messages AS quarantine_rate
FROM (SELECT 'sales' AS source, msg_timestamp, is_valid, is_repeat FROM sales
      UNION ALL SELECT 'expenses', msg_timestamp, is_valid, false FROM expenses)
GROUP BY source, arrival_date
""")


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and types in raw payloads. Parsing ignores unknown fields and nulls type mismatches."""
    return audits.profile_payload_fields(Inputs(spark, folder).messages())


PAYLOAD_FIELD_PROFILE_SQL = f"""
SELECT source, member.key AS field,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS sent_as,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM (SELECT source, msg_timestamp, {sql.document("msg_value")} FROM ({RAW_MESSAGES_SQL})), json_each(doc) member
GROUP BY ALL
"""


def rule_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the streaming and batch validation rules to the same records to explain why their totals differ."""
    inputs = Inputs(spark, folder)
    return audits.compare_rule_sets(inputs.records("sales"), inputs.records("expenses"))


RULE_SET_COMPARISON_SQL = sql.build_query("""
SELECT source, is_valid AS stream_valid, coalesce(loads, false) AS batch_valid, count(*) AS records,
       coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM (SELECT 'sales' AS source, is_valid, amount,
             is_valid AND product_id IS NOT NULL AND quantity > 0 AND amount > 0 AS loads
      FROM sales WHERE NOT is_repeat
      UNION ALL SELECT 'expenses', is_valid, expense_amount, expense_amount > 0 FROM expenses)
GROUP BY ALL
""")


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales resent with a different payload, which deduplication silently discards."""
    return audits.find_conflicting_resends(Inputs(spark, folder).records("sales"))


CONFLICTING_RESENDS_SQL = sql.build_query(f"""
SELECT sales_id, count(*) AS copies,
       count(DISTINCT (employee_id, region_id, product_id, quantity, amount, event_time)) AS variants,
       last(amount ORDER BY {sql.ARRIVAL_ORDER_DESC}) AS first_amount,
       first(amount ORDER BY {sql.ARRIVAL_ORDER_DESC}) AS last_amount,
       bool_or(NOT is_repeat AND NOT is_valid) AND bool_or(is_valid) AS hides_valid
FROM sales WHERE sales_id IS NOT NULL GROUP BY sales_id HAVING variants > 1
""")


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps in each topic partition to detect silent message loss during ingestion."""
    return audits.find_offset_gaps(Inputs(spark, folder).messages())


OFFSET_GAPS_SQL = f"""
SELECT source, msg_partition, lag(msg_offset) OVER offsets + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER offsets - 1 AS missing,
       lag(msg_timestamp) OVER offsets AS time_before, msg_timestamp AS time_after
FROM ({RAW_MESSAGES_SQL})
WINDOW offsets AS (PARTITION BY source, msg_partition ORDER BY msg_offset) QUALIFY missing > 0
"""


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report clean sales and expenses with an unknown region or employee, or an employee inactive at event time."""
    inputs = Inputs(spark, folder)
    sales = inputs.clean_sales()
    expenses = inputs.clean_expenses()
    return attribution.find_orphan_facts(
        sales, expenses, inputs.employee_history(), inputs.regions()
    )


ORPHAN_FACTS_SQL = sql.build_query(f"""
SELECT source, problem, ref_id::BIGINT AS ref_id, count(*) AS facts, sum(amount)::BIGINT AS total_amount
FROM (SELECT source, 'unknown_region' AS problem, region_id AS ref_id, earned + spent AS amount
      FROM ledger ANTI JOIN cities USING (region_id)
      UNION ALL
      SELECT source, 'unknown_employee', employee_id, earned + spent FROM ledger ANTI JOIN versions USING (employee_id)
      UNION ALL
      SELECT source, 'not_employed', fact.employee_id, earned + spent
      FROM (FROM ledger SEMI JOIN versions USING (employee_id)) fact {sql.EMPLOYEE_AS_OF_JOIN}
      WHERE event_time IS NOT NULL AND valid_from IS NULL)
GROUP BY ALL
""")


def change_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find employee CDC events inconsistent with the previous event, a sign of lost or duplicate messages."""
    return staff.find_inconsistent_changes(Inputs(spark, folder).records("employees"))


INCONSISTENT_CHANGES_SQL = sql.build_query("""
SELECT employee_id, event_time, operation,
       CASE WHEN operation = 'I' AND active THEN 'repeated_insert'
            WHEN operation <> 'I' AND NOT active THEN 'missing_insert'
            WHEN operation <> 'I' AND old IS DISTINCT FROM expected THEN 'broken_chain'
            WHEN operation = 'U' AND old IS NOT DISTINCT FROM new THEN 'no_change' END AS problem,
       previous_time
FROM (SELECT *, coalesce(lag(operation) OVER career <> 'D', false) AS active, lag(new) OVER career AS expected,
             lag(event_time) OVER career AS previous_time
      FROM (SELECT *, row(*COLUMNS('^before_')) AS old, row(*COLUMNS('^after_')) AS new FROM changes)
      WINDOW career AS (PARTITION BY employee_id ORDER BY event_time))
WHERE problem IS NOT NULL
""")


def watermark_loss_by_delay(
    spark: SparkSession,
    folder: str,
    delays_in_minutes: Sequence[int] = (10, 30, 120, 1440),
) -> DataFrame:
    """Estimate the orders and revenue that the hourly reports could drop for each watermark delay."""
    return audits.estimate_watermark_loss(
        Inputs(spark, folder).clean_sales(), delays_in_minutes
    )


WATERMARK_LOSS_SQL = sql.build_query(
    replayed="""
SELECT amount, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
       max(event_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
FROM clean_sales WHERE event_time IS NOT NULL
""",
    select="""
SELECT delay_minutes, (SELECT count(*) FROM replayed) AS total_orders, count(amount) AS lost_orders,
       coalesce(sum(amount), 0)::BIGINT AS lost_revenue
FROM (VALUES (10), (30), (120), (1440)) delays(delay_minutes)
LEFT JOIN replayed ON hour_end <= newest - to_minutes(delay_minutes)
GROUP BY delay_minutes
""",
)
