"""Schemas for the messages, their JSON payloads and the other input tables.

Every field is nullable. Monetary amounts are in whole units and timestamps are UTC.
"""

ENVELOPE_SCHEMA = "msg_key string, msg_value string, topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp"

# Partition and offset uniquely identify a message, so arrival order has no ties.
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("msg_timestamp", *MESSAGE_POSITION_COLUMNS)

# `event_time` is when the event occurred; `ingestion_time` is when the producer sent it.
EVENT_TIMESTAMPS_SCHEMA = "event_time timestamp, ingestion_time timestamp"

SALE_PAYLOAD_SCHEMA = (
    "sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, sales_amount bigint, "
    + EVENT_TIMESTAMPS_SCHEMA
)
EXPENSE_PAYLOAD_SCHEMA = (
    "expense_id bigint, employee_id bigint, region_id int, expense_type string, expense_amount bigint, "
    + EVENT_TIMESTAMPS_SCHEMA
)
REGION_PAYLOAD_SCHEMA = "region_id int, region_name string, " + EVENT_TIMESTAMPS_SCHEMA

EMPLOYEE_IMAGE_SCHEMA = "employee_name string, role string, department string, region_id int, joining_date date, salary bigint"
EMPLOYEE_COLUMNS = (
    "employee_name",
    "role",
    "department",
    "region_id",
    "joining_date",
    "salary",
)
EMPLOYEE_PAYLOAD_SCHEMA = (
    f"employee_id bigint, before struct<{EMPLOYEE_IMAGE_SCHEMA}>, after struct<{EMPLOYEE_IMAGE_SCHEMA}>, operation string, "
    + EVENT_TIMESTAMPS_SCHEMA
)

BOOKING_SCHEMA = "sale_id bigint, product_id int, amount bigint, sale_date date, ingestion_time timestamp"
BOOKING_COLUMNS = ("sale_id", "product_id", "amount", "sale_date", "ingestion_time")
BOOKING_KEY_COLUMNS = ("sale_id", "sale_date")

# Metadata columns that a change feed adds to its source table's schema.
CHANGE_FEED_METADATA_SCHEMA = (
    "change_type string, commit_version bigint, commit_timestamp timestamp"
)
BOOKING_CHANGE_FEED_SCHEMA = f"{BOOKING_SCHEMA}, {CHANGE_FEED_METADATA_SCHEMA}"

STAFF_PROFILE_SCHEMA = "profile_id bigint, body string"
PROFILE_BODY_SCHEMA = "name string, hobbies array<string>"
PAY_RATES_SCHEMA = "region_id bigint, pay_percent int"

LOAD_CURSORS_SCHEMA = "topic_name string, last_ingestion_time timestamp"
FEED_CURSORS_SCHEMA = (
    "topic_name string, last_version bigint, last_processed_ts timestamp"
)
ID_COUNTERS_SCHEMA = "topic string, last_id bigint, updated_at timestamp"
