"""Builders for small test tables and Kafka messages. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.tables import ParquetTable

Payload = dict | str | None

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a UTC timestamp into a naive datetime, as used in query results."""
    return datetime.fromisoformat(text)


def utc_datetime(text: str) -> datetime:
    """Parse a UTC timestamp into a timezone-aware datetime, as the library expects."""
    return at(text).replace(tzinfo=UTC)


def jan_date(day: int) -> date:
    """Return a date in January 2025. January 6 is a Monday."""
    return date(2025, 1, day)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with primitive column types. Naive datetimes are treated as UTC."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def sale(
    sales_id: int | None,
    timestamp: str | None = "2025-01-06 10:00:00",
    **overrides: object,
) -> dict:
    """Build a sale payload with valid defaults and optional field overrides."""
    defaults = {
        "employee_id": 7,
        "region_id": 1,
        "product_id": 3,
        "quantity": 2,
        "sales_amount": 100,
    }
    return {
        "sales_id": sales_id,
        **defaults,
        "event_time": timestamp,
        "ingestion_time": timestamp,
        **overrides,
    }


def expense(
    expense_id: int | None,
    timestamp: str | None = "2025-01-06 10:00:00",
    **overrides: object,
) -> dict:
    """Build an expense payload with valid defaults and optional field overrides."""
    defaults = {
        "employee_id": 7,
        "region_id": 1,
        "expense_type": "Freight",
        "expense_amount": 40,
    }
    return {
        "expense_id": expense_id,
        **defaults,
        "event_time": timestamp,
        "ingestion_time": timestamp,
        **overrides,
    }


def change(
    operation: str, day: int, employee_id: int | None = 7, **overrides: object
) -> dict:
    """Build an employee CDC event timestamped at the start of the given day in January 2025."""
    image = {
        "employee_name": "ana o'neil",
        "role": "clerk",
        "department": "sales",
        "region_id": 1,
        **overrides,
    }
    timestamp = f"{jan_date(day)} 00:00:00"
    images = {
        "before": None if operation == "I" else image,
        "after": None if operation == "D" else image,
    }
    return {
        "employee_id": employee_id,
        "operation": operation,
        **images,
        "event_time": timestamp,
        "ingestion_time": timestamp,
    }


def region(region_id: int | None, name: str | None) -> dict:
    """Build a region payload."""
    return {"region_id": region_id, "region_name": name}


def make_message_table(payloads: Iterable[Payload], first_offset: int = 0) -> pa.Table:
    """Build messages for one partition, in order and one second apart. String payloads are used unchanged."""
    values = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        (None, text, "test", 0, offset, at("2025-02-01") + timedelta(seconds=offset))
        for offset, text in enumerate(values, first_offset)
    ]
    return make_arrow_table(schemas.ENVELOPE_SCHEMA, rows)


def messages(spark: SparkSession, *payloads: Payload) -> DataFrame:
    """Create a DataFrame of raw messages from payloads given in arrival order."""
    return spark.createDataFrame(make_message_table(payloads))


class AppendableTopic:
    """A Parquet-backed topic that tests can append messages to between runs."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir(parents=True)
        self._folder, self._next_offset = folder, 0
        table = ParquetTable(
            HadoopPath(spark, str(folder)), StructType.fromDDL(schemas.ENVELOPE_SCHEMA)
        )
        self.read = table.read
        self.read_stream = table.read_stream

    def send(self, *payloads: Payload, after_seconds: int = 0) -> None:
        """Atomically append the messages as a single Parquet file."""
        first_offset = self._next_offset + after_seconds
        temp_path = self._folder / "_writing"
        pq.write_table(make_message_table(payloads, first_offset), temp_path)
        temp_path.rename(self._folder / f"{first_offset}.parquet")
        self._next_offset = first_offset + len(payloads)
