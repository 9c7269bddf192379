"""Incremental batch loads of raw messages whose producer timestamp is after a stored cursor.

Each load logs its time range, writes its tables, and advances the cursor last. If it fails partway, the
next run completes the same range before starting a new one, so no rows are
lost or duplicated.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.jobs.history import patch_history
from tillhouse.operators import cursors
from tillhouse.operators.joins import union_with_label
from tillhouse.operators.quality import with_audit_timestamp
from tillhouse.plans import cleaning, records, reports, staff
from tillhouse.schemas import MESSAGE_POSITION_COLUMNS
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.routing import write_to_quarantine

# Loads may run concurrently, but the shared cursor table supports only one writer at a time.
_CURSOR_LOCK = threading.Lock()


def load_sales(warehouse: Warehouse, raw: DataFrame) -> None:
    """Append new valid sales, deduplicated by ID, and quarantine rejected messages."""

    def write_batch(sales: DataFrame, label: str) -> None:
        warehouse.table(catalog.BATCH_SALES).append(
            with_audit_timestamp(cleaning.loadable_sales(sales)), label
        )
        write_to_quarantine(
            warehouse.table(catalog.REJECTED_SALES),
            cleaning.rejected_sales(sales),
            label,
        )

    _load_incremental(warehouse, "sales", records.parse_sales(raw), write_batch)


def load_expenses(warehouse: Warehouse, raw: DataFrame) -> None:
    """Append new expenses with positive amounts and quarantine rejected messages."""

    def write_batch(expenses: DataFrame, label: str) -> None:
        warehouse.table(catalog.BATCH_EXPENSES).append(
            with_audit_timestamp(cleaning.loadable_expenses(expenses)), label
        )
        write_to_quarantine(
            warehouse.table(catalog.REJECTED_EXPENSES),
            cleaning.rejected_expenses(expenses),
            label,
        )

    _load_incremental(warehouse, "expenses", records.parse_expenses(raw), write_batch)


def load_employees(warehouse: Warehouse, raw: DataFrame) -> None:
    """Apply new employee changes to the history: inserts, then updates, then deletes.

    The history depends on all earlier changes, so an empty table is first backfilled up to the cursor.
    """
    history = warehouse.table(catalog.BATCH_EMPLOYEE_HISTORY)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        patch_history(history, batch_df, staff.apply_changes_by_operation, label)

    changes = records.parse_employee_changes(raw)
    cursor = (
        None
        if history.writes()
        else cursors.get_time_cursor(warehouse.read(catalog.LOAD_CURSORS), "employees")
    )
    if cursor is not None:
        with cached(changes):
            write_batch(
                changes.filter(F.col("ingestion_time") <= cursors.instant(cursor)),
                "through-cursor",
            )
            _load_incremental(warehouse, "employees", changes, write_batch)
    else:
        _load_incremental(warehouse, "employees", changes, write_batch)


def refresh_regions(warehouse: Warehouse, raw: DataFrame) -> None:
    """Rebuild the region-to-city lookup table from the full raw table."""
    regions = cleaning.get_current_regions(records.parse_regions(raw))
    warehouse.table(catalog.BATCH_REGIONS).overwrite(
        regions.withColumnRenamed("region_name", "city")
    )


def load_topics(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> None:
    """Run the load jobs for the topics in `raw` concurrently."""
    jobs = {
        "sales": load_sales,
        "expenses": load_expenses,
        "employees": load_employees,
        "regions": refresh_regions,
    }
    run_concurrently(
        warehouse.spark,
        [partial(jobs[topic], warehouse, messages) for topic, messages in raw.items()],
    )


def refresh_recent_sales(warehouse: Warehouse, sales: DataFrame, as_of: date) -> None:
    """Overwrite the sales summary for the last seven days."""
    warehouse.table(catalog.RECENT_SALES).overwrite(
        reports.recent_sales_summary(sales, as_of)
    )


def get_rejected_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of rejected sales and expenses in a common schema."""

    def normalize_schema(
        rejected_df: DataFrame, key_col: str, amount_col: str
    ) -> DataFrame:
        renamed_df = rejected_df.withColumnsRenamed(
            {key_col: "record_id", amount_col: "amount"}
        )
        return renamed_df.select(
            *MESSAGE_POSITION_COLUMNS,
            "record_id",
            "employee_id",
            "region_id",
            "amount",
            "event_time",
            "verdict",
        )

    rejected_by_source = {
        "sales": normalize_schema(
            warehouse.read(catalog.REJECTED_SALES), "sales_id", "amount"
        ),
        "expenses": normalize_schema(
            warehouse.read(catalog.REJECTED_EXPENSES), "expense_id", "expense_amount"
        ),
    }
    return union_with_label(rejected_by_source, "source")


def _load_incremental(
    warehouse: Warehouse,
    topic: str,
    parsed_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `write_batch(batch_df, label)` on the topic's parsed messages after the cursor, then advance the cursor."""
    cursor_table = warehouse.table(catalog.LOAD_CURSORS)
    load_log = warehouse.table(catalog.LOAD_LOG[topic])
    cursor = cursors.get_time_cursor(cursor_table.read(), topic)
    label = "first" if cursor is None else f"after-{cursor}"
    is_retry = load_log.has(label)
    unread_df = _filter_ingested_since_last_load(parsed_df, load_log.read(), cursor)
    with cached(
        unread_df.filter(cursors.is_after_cursor("ingestion_time", cursor))
    ) as batch_df:
        if not is_retry:
            if batch_df.isEmpty():
                return
            load_log.append(_build_load_log_entry(batch_df, cursor), label)
        high_water_mark = cursors.get_high_water_marks(
            {topic: load_log.read_write(label)}, last_ingestion_time="sent_through"
        )
        write_batch(
            batch_df.filter(
                F.col("ingestion_time")
                <= cursors.instant(cursors.get_time_cursor(high_water_mark, topic))
            ),
            label,
        )
    with _CURSOR_LOCK:
        cursor_table.overwrite(
            cursors.advance_time(cursor_table.read(), high_water_mark)
        )
    if is_retry:
        _load_incremental(warehouse, topic, parsed_df, write_batch)


def _build_load_log_entry(batch_df: DataFrame, cursor: int | None) -> DataFrame:
    return batch_df.agg(
        cursors.instant(cursor).alias("sent_after"),
        F.max("ingestion_time").alias("sent_through"),
        F.max("ingestion_ts").alias("landed_through"),
        F.count("*").alias("messages"),
    )


def _filter_ingested_since_last_load(
    parsed_df: DataFrame, load_log: DataFrame, cursor: int | None
) -> DataFrame:
    """Filter out messages already scanned by the load that set the cursor.

    The cursor tracks a timestamp inside the payload, which cannot be used for file pruning; the landing time can.
    """
    if "ingestion_ts" not in parsed_df.columns:
        return parsed_df.withColumn("ingestion_ts", F.lit(None).cast("timestamp"))
    last_load = load_log.filter(
        F.col("sent_through") == cursors.instant(cursor)
    ).dropna(subset=["landed_through"])
    if (
        last_load_row := last_load.select(F.unix_micros("landed_through")).first()
    ) is None:
        return parsed_df
    last_ingestion_ts = cursors.instant(last_load_row[0])
    return parsed_df.filter(
        (F.col("landing_date") >= last_ingestion_ts.cast("date"))
        & (F.col("ingestion_ts") > last_ingestion_ts)
    )
