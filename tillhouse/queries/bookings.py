"""Queries for booked sales, their corrections and their change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog
from tillhouse.inputs import Inputs
from tillhouse.jobs import bookings as jobs
from tillhouse.jobs import control
from tillhouse.operators import change_feed, cursors
from tillhouse.operators.joins import union_with_label
from tillhouse.operators.merge import upsert_changes
from tillhouse.plans import bookings
from tillhouse.queries import schedule
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import BOOKING_KEY_COLUMNS
from tillhouse.sources.replay import replay_increments
from tillhouse.sources.topics import to_messages
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import drain_streams

_CURSOR_VERSION_SQL = (
    "(SELECT last_version FROM version_cursors WHERE topic_name = 'sales')"
)
_AFTER_CURSOR_TIME_SQL = """
coalesce(ingestion_time > (SELECT last_processed_ts FROM version_cursors WHERE topic_name = 'sales'), true)"""
_UNREAD_FEED_SQL = (
    f"SELECT * FROM feed WHERE coalesce(commit_version > {_CURSOR_VERSION_SQL}, true)"
)
_LATEST_PER_KEY_SQL = """
QUALIFY row_number() OVER (PARTITION BY sale_id, sale_date
                           ORDER BY ingestion_time DESC, amount DESC NULLS LAST, product_id DESC NULLS LAST) = 1"""
_PENDING_SQL = (
    f"SELECT * FROM submissions WHERE {_AFTER_CURSOR_TIME_SQL} {_LATEST_PER_KEY_SQL}"
)
_MERGED_SQL = """
SELECT * FROM booked ANTI JOIN pending USING (sale_id, sale_date)
UNION ALL SELECT pending.* FROM pending LEFT JOIN booked USING (sale_id, sale_date)
"""


def _read_stored_cursor(inputs: Inputs) -> cursors.FeedCursor:
    return cursors.get_feed_cursor(inputs.read("feed_cursors"), jobs.CURSOR_TOPIC)


def _init_warehouse_with_cursors(
    spark: SparkSession, folder: str
) -> tuple[Inputs, Warehouse]:
    """Return the input tables and a new warehouse seeded with their feed cursors."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    warehouse.seed(catalog.FEED_CURSORS, inputs.read("feed_cursors"))
    return inputs, warehouse


def booked_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each key's latest submission after the cursor into booked sales and return the table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    warehouse.seed(catalog.BOOKED_SALES, inputs.read("booked_sales"))
    jobs.merge_submissions(
        warehouse, inputs.read("incoming_sales"), _read_stored_cursor(inputs)
    )
    return warehouse.read(catalog.BOOKED_SALES)


MERGED_BOOKINGS_SQL = sql.build_query(pending=_PENDING_SQL, select=_MERGED_SQL)


def booked_sales_upsert_stream(
    spark: SparkSession,
    folder: str,
    cuts: Sequence[datetime] = schedule.FORTNIGHTLY_CUTOFFS[-1:],
) -> DataFrame:
    """Stream all submissions into booked sales incrementally, keeping the latest row per key."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    jobs.upsert_latest(warehouse, inputs.read("booked_sales"), "opening")
    submissions = {"submissions": inputs.read("incoming_sales")}
    for inboxes in replay_increments(
        submissions, warehouse.root / "inbox", cuts, time="ingestion_time"
    ):
        drain_streams(
            jobs.corrections_stream(warehouse, inboxes["submissions"].read_stream())
        )
    return warehouse.read(catalog.STREAMED_BOOKINGS)


LATEST_BOOKINGS_SQL = sql.build_query(f"""
SELECT * FROM (FROM booked UNION ALL FROM submissions)
WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL {_LATEST_PER_KEY_SQL}
""")


def upsert_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pending merge's row-level changes as the next change feed version and return them."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    source = bookings.get_pending_submissions(
        inputs.read("incoming_sales"), _read_stored_cursor(inputs)
    )
    next_version = change_feed.last_version(inputs.read("sale_change_feed")) + 1
    changes = upsert_changes(
        inputs.read("booked_sales"), source, BOOKING_KEY_COLUMNS, next_version
    )
    warehouse.table(catalog.BOOKINGS_CHANGE_FEED).append_partition(changes)
    return warehouse.read(catalog.BOOKINGS_CHANGE_FEED).drop("commit_timestamp")


MERGE_CHANGES_SQL = sql.build_query(
    pending=_PENDING_SQL,
    updates="""
SELECT booked AS old, pending AS new FROM booked JOIN pending USING (sale_id, sale_date)
WHERE (booked.product_id, booked.amount, booked.ingestion_time)
      IS DISTINCT FROM (pending.product_id, pending.amount, pending.ingestion_time)
""",
    select="""
SELECT *, (SELECT coalesce(max(commit_version), 0) + 1 FROM feed) AS commit_version
FROM (SELECT *, 'insert' AS change_type FROM pending ANTI JOIN booked USING (sale_id, sale_date)
      UNION ALL SELECT unnest(old), 'update_preimage' FROM updates
      UNION ALL SELECT unnest(new), 'update_postimage' FROM updates)
""",
)


def upsert_flow_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Merge corrections, record the row-level changes and return daily totals updated incrementally from them.

    The flow runs twice; the second run starts from the advanced cursor and is a no-op.
    """
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    warehouse.seed(catalog.BOOKED_SALES, inputs.read("booked_sales"))
    for _ in range(2):
        jobs.merge_and_update_totals(warehouse, inputs.read("incoming_sales"))
    return warehouse.read(catalog.BOOKINGS_DAILY_TOTALS)


MERGED_TOTALS_SQL = sql.build_query(
    pending=_PENDING_SQL,
    merged=_MERGED_SQL,
    select="""
SELECT sale_date, sum(old)::BIGINT AS total_before, sum(new - old)::BIGINT AS net_change,
       sum(new)::BIGINT AS total_after
FROM (SELECT sale_date, coalesce(amount, 0) AS old, 0 AS new FROM booked
      UNION ALL SELECT sale_date, 0, coalesce(amount, 0) FROM merged)
GROUP BY sale_date
""",
)


def change_feed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes after the cursor version, flagging those that a timestamp filter would also keep."""
    inputs = Inputs(spark, folder)
    return bookings.get_unread_changes(
        inputs.read("sale_change_feed"), _read_stored_cursor(inputs)
    )


UNREAD_CHANGES_SQL = sql.build_query(
    f"SELECT *, {_AFTER_CURSOR_TIME_SQL} AS after_time FROM ({_UNREAD_FEED_SQL})"
)


def change_feed_daily_net(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate unread changes into the net sales change per day and advance the cursor."""
    inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
    jobs.refresh_daily_net(warehouse, inputs.read("sale_change_feed"))
    return warehouse.read(catalog.BOOKINGS_DAILY_NET)


DAILY_NET_SQL = sql.build_query(f"""
SELECT sale_date,
       sum(CASE WHEN change_type IN ('insert', 'update_postimage') THEN amount
                WHEN change_type = 'update_preimage' THEN -amount END)::BIGINT AS total_sale,
       (coalesce(total_sale, 0) - coalesce(sum(amount) FILTER (change_type = 'delete'), 0))::BIGINT AS net_change
FROM ({_UNREAD_FEED_SQL}) GROUP BY sale_date
""")


def version_cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the feed cursor under each guard (version and time) and union the resulting cursor tables."""
    cursors_by_guard = {}
    for guard in get_args(cursors.CursorGuard):
        inputs, warehouse = _init_warehouse_with_cursors(spark, folder)
        control.advance_feed_cursor(
            warehouse, inputs.read("sale_change_feed"), jobs.CURSOR_TOPIC, guard
        )
        cursors_by_guard[guard] = warehouse.read(catalog.FEED_CURSORS)
    return union_with_label(cursors_by_guard, "guard")


VERSION_CURSORS_SQL = sql.build_query(
    candidates=f"""
SELECT *, false AS is_mark FROM version_cursors
UNION ALL SELECT 'sales', max(commit_version), max(ingestion_time), true FROM ({_UNREAD_FEED_SQL}) HAVING count(*) > 0
""",
    select="""
SELECT 'version' AS guard, * EXCLUDE (is_mark) FROM candidates
QUALIFY row_number() OVER (PARTITION BY topic_name ORDER BY last_version DESC NULLS LAST, is_mark) = 1
UNION ALL
SELECT 'time', * EXCLUDE (is_mark) FROM candidates
QUALIFY row_number() OVER (PARTITION BY topic_name ORDER BY last_processed_ts DESC NULLS LAST, is_mark) = 1
""",
)


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """List booked sales commits with their insert, update and delete counts and the resulting table row count."""
    return change_feed.build_commit_history(
        Inputs(spark, folder).read("sale_change_feed")
    )


COMMIT_HISTORY_SQL = sql.build_query("""
SELECT *, (sum(rows_inserted - rows_deleted) OVER (ORDER BY commit_version))::BIGINT AS table_rows
FROM (SELECT commit_version, max(commit_timestamp) AS commit_timestamp,
             count(*) FILTER (change_type = 'insert') AS rows_inserted,
             count(*) FILTER (change_type = 'update_postimage') AS rows_updated,
             count(*) FILTER (change_type = 'delete') AS rows_deleted
      FROM feed GROUP BY commit_version)
""")


def booked_sales_at_version(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild booked sales as of the cursor version using only the change feed."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.for_one_run(spark)
    jobs.restore_to_version(
        warehouse, inputs.read("sale_change_feed"), _read_stored_cursor(inputs).version
    )
    return warehouse.read(catalog.RESTORED_BOOKINGS)


RESTORED_BOOKINGS_SQL = sql.build_query(
    replayed=f"""
SELECT * EXCLUDE (commit_version, commit_timestamp) FROM feed
WHERE coalesce(commit_version <= {_CURSOR_VERSION_SQL}, true)
""",
    select="""
SELECT * EXCLUDE (change_type) FROM replayed WHERE change_type IN ('insert', 'update_postimage')
EXCEPT ALL
SELECT * EXCLUDE (change_type) FROM replayed WHERE change_type IN ('delete', 'update_preimage')
""",
)


def booked_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile booked sales with the replayed change feed by date. Feed consumers assume the two match."""
    inputs = Inputs(spark, folder)
    return bookings.compute_feed_drift(
        inputs.read("booked_sales"), inputs.read("sale_change_feed")
    )


FEED_DRIFT_SQL = sql.build_query(
    images="SELECT * EXCLUDE (commit_version, commit_timestamp) FROM feed",
    replayed="""
SELECT * EXCLUDE (change_type) FROM images WHERE change_type IN ('insert', 'update_postimage')
EXCEPT ALL
SELECT * EXCLUDE (change_type) FROM images WHERE change_type IN ('delete', 'update_preimage')
""",
    select="""
SELECT sale_date, count(*) FILTER (kind = 'table') AS table_rows, count(*) FILTER (kind = 'replayed') AS replayed_rows,
       count(*) FILTER (kind = 'table only') AS only_in_table, count(*) FILTER (kind = 'feed only') AS only_in_feed
FROM (SELECT sale_date, 'table' AS kind FROM booked
      UNION ALL SELECT sale_date, 'replayed' FROM replayed
      UNION ALL SELECT sale_date, 'table only' FROM (FROM booked EXCEPT ALL FROM replayed)
      UNION ALL SELECT sale_date, 'feed only' FROM (FROM replayed EXCEPT ALL FROM booked)
      UNION ALL SELECT sale_date, NULL FROM feed)
GROUP BY sale_date
""",
)


def redated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales counted more than once because a correction changed their date."""
    return bookings.find_redated_sales(Inputs(spark, folder).read("booked_sales"))


REDATED_SALES_SQL = sql.build_query("""
SELECT sale_id, count(DISTINCT sale_date) AS dates, max(sale_date) FILTER (place = 1) AS latest_date,
       max(amount) FILTER (place = 1) AS latest_amount,
       coalesce(sum(amount) FILTER (place > 1), 0)::BIGINT AS stale_amount
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id
                                   ORDER BY ingestion_time DESC, sale_date DESC, amount DESC NULLS LAST) AS place
      FROM booked WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL)
GROUP BY sale_id HAVING dates > 1
""")


def publish_booked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write booked sales to the outbox as keyed JSON messages with explicit nulls, and return them."""
    outbox = Warehouse.for_one_run(spark).table(catalog.OUTBOX)
    outbox.append(
        to_messages(
            Inputs(spark, folder).read("booked_sales"), key="sale_id", topic="bookings"
        )
    )
    return outbox.read()


BOOKING_MESSAGES_SQL = sql.build_query("""
SELECT 'bookings' AS topic, sale_id::VARCHAR AS msg_key,
       json_object('sale_id', sale_id, 'product_id', product_id, 'amount', amount, 'sale_date', sale_date,
                   'ingestion_time', strftime(ingestion_time, '%Y-%m-%d %H:%M:%S.%f'))::VARCHAR AS msg_value
FROM booked
""")
