"""Jobs that update each topic's ID counters and cursors in the control tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.operators import cursors
from tillhouse.operators.change_feed import read_changes
from tillhouse.sources.warehouse import Warehouse

BUSINESS_KEY_COLUMNS = {
    "sales": "sales_id",
    "expenses": "expense_id",
    "employees": "employee_id",
}


def record_max_ids(
    warehouse: Warehouse, records: Mapping[str, DataFrame], now: datetime | None = None
) -> None:
    """Store the maximum business key in each topic's parsed records, including invalid ones."""
    ids_by_topic = {
        topic: df.select(F.col(BUSINESS_KEY_COLUMNS[topic]).alias("id"))
        for topic, df in records.items()
    }
    counter_table = warehouse.table(catalog.ID_COUNTERS)
    counter_table.overwrite(
        cursors.upsert_counters(
            counter_table.read(),
            cursors.get_high_water_marks(ids_by_topic, "topic", last_id="id"),
            now,
        )
    )


def advance_time_cursors(
    warehouse: Warehouse, records: Mapping[str, DataFrame]
) -> None:
    """Advance each topic's load cursor to the latest producer timestamp in its parsed records."""
    cursor_table = warehouse.table(catalog.LOAD_CURSORS)
    high_water_marks = cursors.get_high_water_marks(
        records, last_ingestion_time="ingestion_time"
    )
    cursor_table.overwrite(cursors.advance_time(cursor_table.read(), high_water_marks))


def advance_feed_cursor(
    warehouse: Warehouse, feed: DataFrame, topic: str, guard: cursors.CursorGuard
) -> None:
    """Advance a booking feed's cursor if its version or timestamp, as selected by `guard`, has increased."""
    cursor_table = warehouse.table(catalog.FEED_CURSORS)
    unread_df = read_changes(
        feed, cursors.get_feed_cursor(cursor_table.read(), topic).version
    )
    high_water_mark = cursors.get_feed_high_water_mark(
        unread_df, topic, "ingestion_time"
    )
    cursor_table.overwrite(
        cursors.advance_version_cursors(cursor_table.read(), high_water_mark, guard)
    )
