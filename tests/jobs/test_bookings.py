"""Tests for merging corrections into the booked sales table."""

import pytest

from tests.support.builders import at, frame, jan_date
from tests.support.failures import crash_on_writing
from tests.support.results import column, get_scanned_files, rows
from tillhouse import catalog, schemas
from tillhouse.jobs import bookings
from tillhouse.operators.cursors import FeedCursor
from tillhouse.plans.bookings import compute_initial_totals


@pytest.fixture
def submitted(spark):
    """Return a factory that builds a bookings DataFrame from (sale id, amount, sale day, submission day) tuples."""

    def make_booking(sale_id, amount, sale_day, submission_day):
        return sale_id, 1, amount, jan_date(sale_day), at(str(jan_date(submission_day)))

    return lambda *records: frame(
        spark, schemas.BOOKING_SCHEMA, *[make_booking(*fields) for fields in records]
    )


@pytest.fixture(autouse=True)
def opening_stock(warehouse, submitted):
    warehouse.seed(catalog.BOOKED_SALES, submitted((1, 70, 1, 1), (2, 5, 2, 2)))


def test_merge_rewrites_only_affected_date_partitions(warehouse, submitted):
    files_before = set(warehouse.read(catalog.BOOKED_SALES).inputFiles())
    bookings.merge_submissions(
        warehouse, submitted((1, 80, 1, 3), (1, 90, 1, 4), (1, 90, 3, 4)), FeedCursor()
    )
    merged_df = warehouse.read(catalog.BOOKED_SALES)
    assert rows(merged_df, "sale_id", "sale_date", "amount") == [
        (1, jan_date(1), 90),
        (1, jan_date(3), 90),
        (2, jan_date(2), 5),
    ]
    assert files_before & get_scanned_files(merged_df) == {
        path for path in files_before if "2025-01-02" in path
    }


@pytest.mark.parametrize(
    "broken",
    [
        catalog.BOOKINGS_CHANGE_FEED,
        catalog.BOOKED_SALES,
        catalog.BOOKINGS_DAILY_TOTALS,
        catalog.FEED_CURSORS,
    ],
    ids=lambda spec: spec.name,
)
def test_merge_applies_changes_exactly_once_after_crash_on_any_write(
    warehouse, submitted, broken
):
    first_batch = [(1, 90, 1, 3), (None, 7, 2, 3)]
    second_batch = [(2, 6, 2, 4)]
    warehouse.seed(
        catalog.BOOKINGS_DAILY_TOTALS,
        compute_initial_totals(warehouse.read(catalog.BOOKED_SALES)),
    )
    with crash_on_writing(warehouse.table(broken)):
        bookings.merge_and_update_totals(warehouse, submitted(*first_batch))
    bookings.merge_and_update_totals(warehouse, submitted(*first_batch, *second_batch))
    assert rows(warehouse.read(catalog.BOOKED_SALES), "sale_id", "amount") == [
        (None, 7),
        (1, 90),
        (2, 6),
    ]
    assert rows(
        warehouse.read(catalog.BOOKINGS_DAILY_TOTALS), "sale_date", "total_after"
    ) == [(jan_date(1), 90), (jan_date(2), 13)]
    assert column(warehouse.read(catalog.FEED_CURSORS), "last_processed_ts") == [
        at("2025-01-04")
    ]


def test_daily_net_processes_each_feed_version_once(spark, warehouse):
    timestamp = at("2025-01-01")
    feed_df = frame(
        spark,
        schemas.BOOKING_CHANGE_FEED_SCHEMA,
        (1, 1, 70, jan_date(1), timestamp, "insert", 3, timestamp),
    )
    bookings.refresh_daily_net(warehouse, feed_df)
    assert rows(warehouse.read(catalog.BOOKINGS_DAILY_NET)) == [(jan_date(1), 70, 70)]
    bookings.refresh_daily_net(warehouse, feed_df)
    assert warehouse.read(catalog.BOOKINGS_DAILY_NET).isEmpty()
    assert rows(warehouse.read(catalog.FEED_CURSORS)) == [("sales", 3, timestamp)]


def test_upsert_ignores_stale_submissions_and_is_idempotent(warehouse, submitted):
    newer_df = submitted((1, 90, 1, 9))
    older_df = submitted((1, 80, 1, 8), (None, 1, 1, 8))
    for label, batch_df in [
        ("batch-0", newer_df),
        ("batch-1", older_df),
        ("batch-1", older_df),
    ]:
        bookings.upsert_latest(warehouse, batch_df, label)
    assert column(warehouse.read(catalog.STREAMED_BOOKINGS), "amount") == [90]
    assert column(warehouse.read(catalog.BOOKINGS_QUARANTINE), "reasons") == [
        ["sale_id"]
    ]
