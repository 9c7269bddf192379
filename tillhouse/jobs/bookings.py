"""Jobs that merge corrections into booked sales and maintain daily totals from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse import catalog
from tillhouse.jobs.feeds import apply_feed_version, unread_changes
from tillhouse.operators import change_feed, cursors
from tillhouse.operators.merge import upsert, upsert_changes
from tillhouse.plans import bookings
from tillhouse.schemas import BOOKING_COLUMNS, BOOKING_KEY_COLUMNS
from tillhouse.session import cached
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamSpec, build_batch_writer

# Key of the booked sales row in the cursor table.
CURSOR_TOPIC = "sales"


def merge_submissions(
    warehouse: Warehouse, submissions: DataFrame, cursor: cursors.FeedCursor
) -> None:
    """Upsert submissions after `cursor` into booked sales, rewriting only the affected date partitions."""
    bookings_table = warehouse.table(catalog.BOOKED_SALES)
    with cached(bookings.get_pending_submissions(submissions, cursor)) as source_df:
        dates = bookings_table.partitions_of(source_df)
        bookings_table.replace_partitions(
            upsert(bookings_table.read(dates), source_df, BOOKING_KEY_COLUMNS), dates
        )


def merge_and_update_totals(warehouse: Warehouse, submissions: DataFrame) -> None:
    """Merge submissions after the stored cursor as a new feed version and apply it to the daily totals.

    All three writes are labeled with the version and the cursor advances last. A retry therefore completes
    an interrupted run before processing new submissions, and no change is applied twice.
    """
    bookings_table = warehouse.table(catalog.BOOKED_SALES)
    feed_table = warehouse.table(catalog.BOOKINGS_CHANGE_FEED)
    totals_table = warehouse.table(catalog.BOOKINGS_DAILY_TOTALS)
    cursor_table = warehouse.table(catalog.FEED_CURSORS)
    warehouse.seed(
        catalog.BOOKINGS_DAILY_TOTALS,
        bookings.compute_initial_totals(bookings_table.read()),
    )
    cursor = cursors.get_feed_cursor(cursor_table.read(), CURSOR_TOPIC)
    version = (cursor.version or 0) + 1
    label = f"version-{version}"

    is_retry = feed_table.has(label)
    if not is_retry:
        with cached(bookings.get_pending_submissions(submissions, cursor)) as source_df:
            if not (dates := bookings_table.partitions_of(source_df)):
                return
            with cached(
                upsert_changes(
                    bookings_table.read(dates), source_df, BOOKING_KEY_COLUMNS, version
                )
            ) as new_changes:
                if not new_changes.count():
                    return
                feed_table.append_partition(new_changes, label)

    changes = feed_table.read_write(label)
    apply_feed_version(bookings_table, changes, label)
    totals_table.overwrite(
        bookings.apply_changes_to_totals(totals_table.read(), changes), label
    )
    # Exclude pre-images: one can be newer than every submission and would advance the cursor past unread rows.
    high_water_mark = cursors.get_feed_high_water_mark(
        changes.filter(change_feed.adds_row()), CURSOR_TOPIC, "ingestion_time"
    )
    cursor_table.overwrite(
        cursors.advance_version_cursors(cursor_table.read(), high_water_mark, "version")
    )
    if is_retry:
        merge_and_update_totals(warehouse, submissions)


def refresh_daily_net(warehouse: Warehouse, feed: DataFrame) -> None:
    """Write the net change per day from unread feed rows, then advance the cursor if their timestamp is later."""
    cursor_table = warehouse.table(catalog.FEED_CURSORS)
    with unread_changes(
        feed, cursor_table, CURSOR_TOPIC, time="ingestion_time", guard="time"
    ) as changes:
        warehouse.table(catalog.BOOKINGS_DAILY_NET).overwrite(
            bookings.daily_net(changes)
        )


def restore_to_version(
    warehouse: Warehouse, feed: DataFrame, version: int | None
) -> None:
    """Write a snapshot of booked sales as of `version` to a separate table."""
    warehouse.table(catalog.RESTORED_BOOKINGS).overwrite(
        change_feed.replay_feed(feed, BOOKING_COLUMNS, version)
    )


def upsert_latest(warehouse: Warehouse, submissions: DataFrame, label: str) -> None:
    """Upsert submissions, keeping the latest row per key regardless of arrival order.

    Submissions with an incomplete key are quarantined.
    """
    bookings_table = warehouse.table(catalog.STREAMED_BOOKINGS)
    warehouse.table(catalog.BOOKINGS_QUARANTINE).append(
        bookings.COMPLETE_KEY_RULES.quarantined(submissions), label
    )
    valid_df = bookings.COMPLETE_KEY_RULES.valid(submissions)
    dates = bookings_table.partitions_of(valid_df)
    bookings_table.replace_partitions(
        bookings.get_latest_submissions(
            bookings_table.read(dates).unionByName(valid_df)
        ),
        dates,
        label,
    )


def corrections_stream(warehouse: Warehouse, submissions: DataFrame) -> StreamSpec:
    """Build a stream that applies `upsert_latest` to each micro-batch of submissions."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as cached_df:
            upsert_latest(warehouse, cached_df, label)

    return StreamSpec(
        warehouse,
        catalog.STREAMED_BOOKINGS,
        build_batch_writer(submissions, upsert_batch),
    )
