"""Table definitions for the warehouse.

* `bronze`: raw topic messages.
* `silver`: typed and validated facts and dimensions, maintained by streaming jobs.
* `gold`: reports.
* `batch`: output of the cursor-based incremental loads of the same topics.
* `bookings`: booked sales, their change feed and derived tables.
* `control`: cursors, counters and stream progress.
"""

from tillhouse import schemas
from tillhouse.plans.records import TOPICS
from tillhouse.sources.tables import ParquetTable, VersionedTable
from tillhouse.sources.warehouse import TableSpec
from tillhouse.streaming.dedup import SeenKeyStore
from tillhouse.streaming.progress import PROGRESS_LOG_SCHEMA

_MESSAGE_METADATA_FIELDS = (
    "msg_partition int, msg_offset bigint, msg_timestamp timestamp"
)
_AUDIT_FIELDS = f"{_MESSAGE_METADATA_FIELDS}, processed_time timestamp"
_REASONS_FIELD = "reasons array<string>"
_CALENDAR_FIELDS = (
    "hour int, event_date date, month string, day string, day_of_week int, is_weekend boolean, "
    "week_of_month int, year int"
)
_SALE_FIELDS = (
    "sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, amount bigint, "
    "event_time timestamp"
)
_EXPENSE_FIELDS = (
    "expense_id bigint, employee_id bigint, region_id int, expense_type string, expense_amount bigint, "
    "event_time timestamp"
)

# Bronze

_RAW_SCHEMA = f"{schemas.ENVELOPE_SCHEMA}, ingestion_ts timestamp, landing_date date"
RAW_TABLES = {
    topic: TableSpec(
        ParquetTable, f"bronze/{topic}", topic, _RAW_SCHEMA, "landing_date"
    )
    for topic in TOPICS
}

# Silver

SALES = TableSpec(
    VersionedTable,
    "silver/sales",
    "sales",
    f"{_SALE_FIELDS}, {_CALENDAR_FIELDS}, {_AUDIT_FIELDS}",
    "event_date",
)
SALES_QUARANTINE = TableSpec(
    VersionedTable,
    "silver/sales",
    "sales_quarantine",
    f"{SALES.schema}, {_REASONS_FIELD}",
)
SEEN_SALES_KEYS = TableSpec(
    SeenKeyStore, "silver/sales", "seen_sales", "sales_id bigint"
)
EXPENSES = TableSpec(
    VersionedTable,
    "silver/expenses",
    "expenses",
    f"{_EXPENSE_FIELDS}, {_CALENDAR_FIELDS}, {_AUDIT_FIELDS}",
    "event_date",
)
EXPENSES_QUARANTINE = TableSpec(
    VersionedTable,
    "silver/expenses",
    "expenses_quarantine",
    f"{EXPENSES.schema}, {_REASONS_FIELD}",
)
DEDUPLICATED_SALES = TableSpec(
    VersionedTable,
    "silver/deduplicated_sales",
    "deduplicated_sales",
    f"{_SALE_FIELDS}, {_AUDIT_FIELDS}",
)
DEDUPLICATED_SALES_KEYS = TableSpec(
    SeenKeyStore,
    DEDUPLICATED_SALES.home,
    "passed_sales",
    "sales_id bigint, msg_timestamp timestamp",
)
REGIONS = TableSpec(
    VersionedTable,
    "silver/regions",
    "regions",
    f"region_id int, region_name string, {_MESSAGE_METADATA_FIELDS}",
)

_CDC_IMAGE_FIELDS = ", ".join(
    f"{prefix}_{field}"
    for prefix in ("before", "after")
    for field in schemas.EMPLOYEE_IMAGE_SCHEMA.split(", ")
)
EMPLOYEE_CHANGES = TableSpec(
    ParquetTable,
    "silver/employee_changes",
    "employee_changes",
    f"employee_id bigint, {_CDC_IMAGE_FIELDS}, operation string, event_time timestamp, {_AUDIT_FIELDS}",
)
CLEAN_TABLES = {
    "sales": SALES,
    "expenses": EXPENSES,
    "employees": EMPLOYEE_CHANGES,
    "regions": REGIONS,
}

# SCD2 tables are partitioned by `shelf`: the end month for closed versions, or the employee's bucket for current ones.
# A batch rewrites the affected buckets and the latest month. Older months are only rewritten for late-arriving changes.
_EMPLOYEE_FIELDS = (
    f"employee_sk bigint, employee_id bigint, {schemas.EMPLOYEE_IMAGE_SCHEMA}"
)
_SCD2_FIELDS = "start_date date, end_date date, is_current boolean, is_deleted boolean, processed_time timestamp, shelf string"
EMPLOYEE_HISTORY = TableSpec(
    VersionedTable,
    "silver/employee_history",
    "employee_history",
    f"{_EMPLOYEE_FIELDS}, valid_from timestamp, valid_to timestamp, {_SCD2_FIELDS}",
    "shelf",
)
EMPLOYEE_HISTORY_FEED = TableSpec(
    VersionedTable,
    "silver/employee_history",
    "employee_history_feed",
    f"{EMPLOYEE_HISTORY.schema}, {schemas.CHANGE_FEED_METADATA_SCHEMA}",
    "commit_version",
)
COLLAPSED_HISTORY = TableSpec(
    VersionedTable,
    "silver/collapsed_history",
    "collapsed_history",
    f"{_EMPLOYEE_FIELDS}, {_SCD2_FIELDS}",
    "shelf",
)

# Gold

_WINDOW_FIELDS = "window_start timestamp, window_end timestamp"
_REGION_FIELDS = "region_id int, city string"
_SALES_METRIC_FIELDS = (
    "total_revenue bigint, total_units_sold bigint, uniq_prods_sold bigint, total_orders bigint, "
    "max_order_val bigint, min_order_val bigint"
)
_PROFIT_METRIC_FIELDS = (
    "total_sales bigint, total_expenses bigint, profit bigint, profit_margin double"
)
_WEEKLY_METRIC_FIELDS = (
    "total_sales_orders bigint, total_units_sold bigint, uniq_prods_sold bigint, max_order_val bigint, "
    "min_order_val bigint, avg_exp_amount double, total_revenue bigint, total_expenses bigint, "
    "profit bigint, profit_margin double"
)


def _gold_table_spec(
    name: str, schema: str, partition_by: str | None = None
) -> TableSpec[VersionedTable]:
    return TableSpec(VersionedTable, f"gold/{name}", name, schema, partition_by)


HOURLY_SALES = _gold_table_spec(
    "hourly_sales",
    f"{_WINDOW_FIELDS}, date date, hour int, {_REGION_FIELDS}, {_SALES_METRIC_FIELDS}, aov double, avg_units_per_prod double",
    "date",
)
HOURLY_EXPENSES = _gold_table_spec(
    "hourly_expenses",
    f"{_WINDOW_FIELDS}, date date, hour int, {_REGION_FIELDS}, total_spent bigint, avg_spent_per_event double, uniq_employees bigint, "
    "amt_spent_per_emp double",
    "date",
)
DAILY_SALES = _gold_table_spec(
    "daily_sales",
    f"window_start date, window_end date, week_of_month int, day string, is_weekend boolean, {_REGION_FIELDS}, {_SALES_METRIC_FIELDS}, "
    "avg_units_per_prod double",
    "window_start",
)
HOURLY_PROFIT = _gold_table_spec(
    "hourly_profit",
    f"{_WINDOW_FIELDS}, date date, hour int, {_REGION_FIELDS}, {_PROFIT_METRIC_FIELDS}",
    "date",
)
DAILY_PROFIT = _gold_table_spec(
    "daily_profit",
    f"{_WINDOW_FIELDS}, date date, {_REGION_FIELDS}, {_PROFIT_METRIC_FIELDS}",
    "date",
)
HOURLY_PROFIT_BY_ID = _gold_table_spec(
    "hourly_profit_by_id",
    f"window_start timestamp, date date, region_id int, {_PROFIT_METRIC_FIELDS}",
    "date",
)
LIVE_DAILY_PROFIT = _gold_table_spec(
    "live_daily_profit",
    f"date date, region_id int, {_PROFIT_METRIC_FIELDS}, month_start date",
    "month_start",
)
WEEK_TO_DATE_PROFIT = _gold_table_spec(
    "week_to_date_profit", f"as_of_date date, {_REGION_FIELDS}, {_WEEKLY_METRIC_FIELDS}"
)
WEEKLY_PROFIT = _gold_table_spec(
    "weekly_profit",
    f"week_start date, {_REGION_FIELDS}, {_WEEKLY_METRIC_FIELDS}",
    "week_start",
)
DAILY_SKETCHES = _gold_table_spec(
    "daily_sketches",
    "event_date date, region_id int, total_orders bigint, products binary, sellers binary",
)

# Cursor-based loads

_REJECTION_FIELDS = f"{_AUDIT_FIELDS}, {_REASONS_FIELD}, verdict string"
BATCH_SALES = TableSpec(
    VersionedTable,
    "batch/sales",
    "sales",
    f"{_SALE_FIELDS}, event_date date, {_AUDIT_FIELDS}",
    "event_date",
)
REJECTED_SALES = TableSpec(
    VersionedTable,
    "batch/sales",
    "rejected_sales",
    f"{_SALE_FIELDS}, {_REJECTION_FIELDS}",
)
BATCH_EXPENSES = TableSpec(
    VersionedTable,
    "batch/expenses",
    "expenses",
    f"{_EXPENSE_FIELDS}, event_date date, {_AUDIT_FIELDS}",
    "event_date",
)
REJECTED_EXPENSES = TableSpec(
    VersionedTable,
    "batch/expenses",
    "rejected_expenses",
    f"{_EXPENSE_FIELDS}, {_REJECTION_FIELDS}",
)
BATCH_EMPLOYEE_HISTORY = TableSpec(
    VersionedTable,
    "batch/employees",
    "employee_history",
    COLLAPSED_HISTORY.schema,
    "shelf",
)
BATCH_REGIONS = TableSpec(
    VersionedTable,
    "batch/regions",
    "regions",
    f"{_REGION_FIELDS}, ingestion_time timestamp",
)
LOAD_LOG = {
    topic: TableSpec(
        VersionedTable,
        f"batch/{topic}",
        f"{topic}_loads",
        "sent_after timestamp, sent_through timestamp, landed_through timestamp, messages bigint",
    )
    for topic in ("sales", "expenses", "employees")
}
RECENT_SALES = TableSpec(
    VersionedTable,
    "batch/recent_sales",
    "recent_sales",
    "region_id int, week_of_month int, day string, total_orders bigint, unique_prods_sold bigint, "
    "total_units_sold bigint, net_revenue bigint, aov double",
)

# Bookings

BOOKED_SALES = TableSpec(
    VersionedTable, "bookings/merge", "sales", schemas.BOOKING_SCHEMA, "sale_date"
)
BOOKINGS_CHANGE_FEED = TableSpec(
    VersionedTable,
    "bookings/merge",
    "feed",
    schemas.BOOKING_CHANGE_FEED_SCHEMA,
    "commit_version",
)
BOOKINGS_DAILY_TOTALS = TableSpec(
    VersionedTable,
    "bookings/merge",
    "totals",
    "sale_date date, total_before bigint, net_change bigint, total_after bigint",
)
BOOKINGS_DAILY_NET = TableSpec(
    VersionedTable,
    "bookings/daily_net",
    "daily_net",
    "sale_date date, total_sale bigint, net_change bigint",
)
STREAMED_BOOKINGS = TableSpec(
    VersionedTable,
    "bookings/stream",
    "streamed_sales",
    schemas.BOOKING_SCHEMA,
    "sale_date",
)
BOOKINGS_QUARANTINE = TableSpec(
    VersionedTable,
    "bookings/stream",
    "quarantine",
    f"{schemas.BOOKING_SCHEMA}, {_REASONS_FIELD}",
)
RESTORED_BOOKINGS = TableSpec(
    VersionedTable,
    "bookings/restore",
    "restored_sales",
    schemas.BOOKING_SCHEMA,
    "sale_date",
)
OUTBOX = TableSpec(
    VersionedTable,
    "bookings/outbox",
    "outbox",
    "topic string, msg_key string, msg_value string",
)

# Control

LOAD_CURSORS = TableSpec(
    VersionedTable, "control/load_cursors", "load_cursors", schemas.LOAD_CURSORS_SCHEMA
)
FEED_CURSORS = TableSpec(
    VersionedTable, "control/feed_cursors", "feed_cursors", schemas.FEED_CURSORS_SCHEMA
)
ID_COUNTERS = TableSpec(
    VersionedTable, "control/id_counters", "id_counters", schemas.ID_COUNTERS_SCHEMA
)
STREAM_PROGRESS = TableSpec(
    VersionedTable, "control/stream_progress", "stream_progress", PROGRESS_LOG_SCHEMA
)

STREAM_FLOW_TABLES = (
    *RAW_TABLES.values(),
    SALES,
    SALES_QUARANTINE,
    EXPENSES,
    EXPENSES_QUARANTINE,
    REGIONS,
    EMPLOYEE_CHANGES,
    EMPLOYEE_HISTORY,
    EMPLOYEE_HISTORY_FEED,
    HOURLY_SALES,
    HOURLY_EXPENSES,
    DAILY_SALES,
    HOURLY_PROFIT,
    DAILY_PROFIT,
    WEEK_TO_DATE_PROFIT,
    WEEKLY_PROFIT,
)
BATCH_FLOW_TABLES = (
    *RAW_TABLES.values(),
    BATCH_SALES,
    REJECTED_SALES,
    BATCH_EXPENSES,
    REJECTED_EXPENSES,
    BATCH_EMPLOYEE_HISTORY,
    BATCH_REGIONS,
    RECENT_SALES,
    LOAD_CURSORS,
    *LOAD_LOG.values(),
)
BOOKING_TABLES = (
    BOOKED_SALES,
    BOOKINGS_CHANGE_FEED,
    BOOKINGS_DAILY_TOTALS,
    BOOKINGS_DAILY_NET,
    STREAMED_BOOKINGS,
    BOOKINGS_QUARANTINE,
    RESTORED_BOOKINGS,
    OUTBOX,
)
OTHER_TABLES = (
    DEDUPLICATED_SALES,
    COLLAPSED_HISTORY,
    HOURLY_PROFIT_BY_ID,
    LIVE_DAILY_PROFIT,
    DAILY_SKETCHES,
    FEED_CURSORS,
    ID_COUNTERS,
    STREAM_PROGRESS,
)
TABLES_BY_VIEW_NAME = {
    spec.view_name: spec
    for spec in (
        *STREAM_FLOW_TABLES,
        *BATCH_FLOW_TABLES,
        *BOOKING_TABLES,
        *OTHER_TABLES,
    )
}
