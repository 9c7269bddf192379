"""Parse raw messages into typed records, preserving each message's partition, offset and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.operators.parsing import explode_array, flatten, unpack_json


def parse_sales(messages: DataFrame) -> DataFrame:
    """Parse each message into a sale record, renaming `sales_amount` (the order total) to `amount`."""
    return _parse_messages(messages, schemas.SALE_PAYLOAD_SCHEMA).withColumnRenamed(
        "sales_amount", "amount"
    )


def parse_expenses(messages: DataFrame) -> DataFrame:
    """Parse each message into an expense record."""
    return _parse_messages(messages, schemas.EXPENSE_PAYLOAD_SCHEMA)


def parse_employee_changes(messages: DataFrame) -> DataFrame:
    """Parse each message into a CDC event, flattening its row images to `before_*` and `after_*` columns."""
    return flatten(
        _parse_messages(messages, schemas.EMPLOYEE_PAYLOAD_SCHEMA), "before", "after"
    )


def parse_regions(messages: DataFrame) -> DataFrame:
    """Parse each message into a region record."""
    return _parse_messages(messages, schemas.REGION_PAYLOAD_SCHEMA)


PARSERS = {
    "sales": parse_sales,
    "expenses": parse_expenses,
    "employees": parse_employee_changes,
    "regions": parse_regions,
}
TOPICS = tuple(PARSERS)


def hobbies(profiles: DataFrame) -> DataFrame:
    """Explode staff profiles into one row per hobby. Profiles with no hobbies keep a single row."""
    return explode_array(
        unpack_json(profiles, "body", schemas.PROFILE_BODY_SCHEMA), "hobbies", "hobby"
    )


def _parse_messages(messages: DataFrame, payload_schema: str) -> DataFrame:
    return unpack_json(messages.drop("msg_key", "topic"), "msg_value", payload_schema)
