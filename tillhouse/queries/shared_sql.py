"""Shared CTEs and expression builders for the DuckDB reference queries.

The SQL expects each input table to be registered as a view of the same name. All timestamps are timezone-naive UTC.
"""

from __future__ import annotations

_ARRIVAL_ORDER = "msg_timestamp, msg_partition, msg_offset"
ARRIVAL_ORDER_DESC = "msg_timestamp DESC, msg_partition DESC, msg_offset DESC"

_IMAGE_COLUMN_TYPES = {
    "employee_name": "VARCHAR",
    "role": "VARCHAR",
    "department": "VARCHAR",
    "region_id": "INTEGER",
    "joining_date": "DATE",
    "salary": "BIGINT",
}
_TIMESTAMP_FIELDS = {"event_time": "TIMESTAMP", "ingestion_time": "TIMESTAMP"}
_TEXT_PATTERNS = {
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}

IMAGE_COLUMNS = ", ".join(_IMAGE_COLUMN_TYPES)
AFTER_IMAGE_COLUMNS = ", ".join(
    f"after_{name} AS {name}" for name in _IMAGE_COLUMN_TYPES
)
EMPLOYEE_AS_OF_JOIN = """
LEFT JOIN versions
ON fact.employee_id = versions.employee_id AND valid_from <= event_time AND coalesce(event_time < valid_to, true)"""


def to_utc(column: str) -> str:
    """Convert a stored timestamp to timezone-naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def document(column: str) -> str:
    """Select the column as `doc`, or null if it is not a JSON object."""
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END AS doc"


def field(path: str, sql_type: str) -> str:
    """Extract a field from `doc`, or null if its JSON type or format does not match `sql_type`."""
    raw_value = f"json_extract_string(doc, '$.{path}')"
    json_type = f"json_type(doc, '$.{path}')"
    type_check = (
        f"{json_type} IN ('BIGINT', 'UBIGINT')"
        if sql_type in ("BIGINT", "INTEGER")
        else f"{json_type} = 'VARCHAR'"
    )
    if sql_type in _TEXT_PATTERNS:
        type_check += (
            f" AND regexp_full_match({raw_value}, '{_TEXT_PATTERNS[sql_type]}')"
        )
    return f"CASE WHEN {type_check} THEN TRY_CAST({raw_value} AS {sql_type}) END AS {path.replace('.', '_')}"


def rounded_divide(numerator: str, denominator: str) -> str:
    """Divide integers, rounding half away from zero to two decimals; null unless `denominator` is positive."""
    hundredths = f"(200 * abs(({numerator})::HUGEINT) + ({denominator})) // (2 * ({denominator}))"
    return f"CASE WHEN ({denominator}) > 0 THEN (sign({numerator}) * ({hundredths}))::DOUBLE / 100 END"


def profit_and_margin_columns(revenue: str = "total_sales") -> str:
    """Build the `profit` and `profit_margin` column expressions."""
    profit = f"{revenue} - total_expenses"
    return f"{profit} AS profit, coalesce({rounded_divide(f'100 * ({profit})', revenue)}, 0) AS profit_margin"


def title_case(text: str) -> str:
    """Uppercase the first letter of each space-separated word and lowercase the rest."""
    return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({text}, ' ')], ' ')"


def week_number(day: str, rule: str) -> str:
    """Compute the week of the month using the `batch`, `sales` or `expenses` rule."""
    month_start = f"date_trunc('month', {day})::DATE"
    anchor = {
        "batch": month_start,
        "sales": f"{month_start} - 2",
        "expenses": f"CASE WHEN {day} = last_day({day}) THEN {day} - 1 ELSE {month_start} - 2 END",
    }[rule]
    return f"(weekofyear({day}) - weekofyear({anchor}) + 1)::INTEGER"


def is_window_closed(window_end: str, delay: str, facts: str) -> str:
    """Build a predicate that is true if the window ends at least `delay` before the latest event in `facts`."""
    return f"{window_end} + INTERVAL {delay} <= (SELECT max(event_time) FROM {facts})"


def _parse_messages_sql(table: str, fields: dict[str, str]) -> str:
    columns = ", ".join(
        field(path, sql_type) for path, sql_type in (fields | _TIMESTAMP_FIELDS).items()
    )
    messages = f"(SELECT *, {document('msg_value')} FROM {table})"
    return f"SELECT msg_partition, msg_offset, {to_utc('msg_timestamp')}, {columns} FROM {messages}"


_DIMENSION_KEY_FIELDS = {"employee_id": "BIGINT", "region_id": "INTEGER"}
_SALE_FIELDS = {
    "sales_id": "BIGINT",
    **_DIMENSION_KEY_FIELDS,
    "product_id": "INTEGER",
    "quantity": "INTEGER",
    "sales_amount": "BIGINT",
}
_EXPENSE_FIELDS = {
    "expense_id": "BIGINT",
    **_DIMENSION_KEY_FIELDS,
    "expense_type": "VARCHAR",
    "expense_amount": "BIGINT",
}
_EMPLOYEE_CDC_FIELDS = {
    "employee_id": "BIGINT",
    **{
        f"{image}.{name}": sql_type
        for image in ("before", "after")
        for name, sql_type in _IMAGE_COLUMN_TYPES.items()
    },
    "operation": "VARCHAR",
}

_COMMON_CTES = f"""
WITH sales AS (
    SELECT * RENAME (sales_amount AS amount), event_time::DATE AS event_date,
           coalesce(sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
                    AND quantity IS NOT NULL AND sales_amount >= 0, false) AS is_valid,
           sales_id IS NOT NULL AND row_number() OVER (PARTITION BY sales_id ORDER BY {_ARRIVAL_ORDER}) > 1 AS is_repeat
    FROM ({_parse_messages_sql("sale_messages", _SALE_FIELDS)})
), expenses AS (
    SELECT *, event_time::DATE AS event_date,
           coalesce(employee_id IS NOT NULL AND region_id IS NOT NULL AND expense_type IS NOT NULL
                    AND expense_amount >= 0, false) AS is_valid,
           expense_id IS NOT NULL AND row_number() OVER (PARTITION BY expense_id ORDER BY {_ARRIVAL_ORDER}) > 1 AS is_repeat
    FROM ({_parse_messages_sql("expense_messages", _EXPENSE_FIELDS)})
), employee_events AS (
    {_parse_messages_sql("employee_messages", _EMPLOYEE_CDC_FIELDS)}
), region_events AS (
    {_parse_messages_sql("region_messages", {"region_id": "INTEGER", "region_name": "VARCHAR"})}
), clean_sales AS (
    SELECT * FROM sales WHERE is_valid AND NOT is_repeat
), clean_expenses AS (
    SELECT * FROM expenses WHERE is_valid
), ledger AS (
    SELECT 'sales' AS source, employee_id, region_id, event_time, event_date, amount AS earned, 0 AS spent
    FROM clean_sales
    UNION ALL
    SELECT 'expenses', employee_id, region_id, event_time, event_date, 0, expense_amount FROM clean_expenses
), cities AS (
    SELECT region_id, region_name AS city, ingestion_time AS announced FROM region_events WHERE region_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
), changes AS (
    SELECT * FROM employee_events
    WHERE operation IN ('I', 'U', 'D') AND employee_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, event_time ORDER BY {ARRIVAL_ORDER_DESC}) = 1
), versions AS (
    SELECT employee_id, {AFTER_IMAGE_COLUMNS}, event_time AS valid_from, lead(event_time) OVER career AS valid_to,
           coalesce(lead(operation) OVER career = 'D', false) AS is_deleted
    FROM changes WINDOW career AS (PARTITION BY employee_id ORDER BY event_time) QUALIFY operation <> 'D'
), booked AS (
    SELECT * REPLACE ({to_utc("ingestion_time")}) FROM booked_sales
), submissions AS (
    SELECT * REPLACE ({to_utc("ingestion_time")}) FROM incoming_sales
), feed AS (
    SELECT * REPLACE ({to_utc("ingestion_time")}, {to_utc("commit_timestamp")}) FROM sale_change_feed
), time_cursors AS (
    SELECT * REPLACE ({to_utc("last_ingestion_time")}) FROM load_cursors
), version_cursors AS (
    SELECT * REPLACE ({to_utc("last_processed_ts")}) FROM feed_cursors
)"""


def build_query(select: str, **steps: str) -> str:
    """Build a full query from the common CTEs, the additional CTEs in `steps` and the final `select`."""
    return (
        _COMMON_CTES
        + "".join(f", {name} AS ({sql})" for name, sql in steps.items())
        + select
    )
