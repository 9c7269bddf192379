"""Tests for SCD Type 2 history streams and their change feed: out-of-order events, duplicates and crash recovery."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.builders import change, messages
from tests.support.failures import crash_on_writing
from tests.support.results import column, get_scanned_files, rows
from tillhouse import catalog
from tillhouse.jobs import history, silver
from tillhouse.operators import change_feed
from tillhouse.operators import history as type2
from tillhouse.plans import records, staff
from tillhouse.streaming.runner import drain_streams


@pytest.fixture
def run(warehouse, topic):
    """Return a helper that publishes CDC events, then drains the change log stream followed by a history stream."""

    def process_changes(*payloads, stream=history.history_stream):
        topic.send(*payloads)
        drain_streams(silver.employee_changes_stream(warehouse, topic))
        drain_streams(stream(warehouse, warehouse.table(catalog.EMPLOYEE_CHANGES)))

    return process_changes


def assert_history_matches_rebuild(warehouse):
    rebuilt_df = staff.employee_history(warehouse.read(catalog.EMPLOYEE_CHANGES))
    history_df = warehouse.read(catalog.EMPLOYEE_HISTORY)
    assert rows(history_df, *rebuilt_df.columns) == rows(rebuilt_df)
    assert rows(
        change_feed.replay_feed(
            warehouse.read(catalog.EMPLOYEE_HISTORY_FEED), history_df.columns
        )
    ) == rows(history_df)


def test_history_is_independent_of_arrival_order_and_batching(warehouse, run):
    rng = Random(0)

    def make_random_change(earliest_month):
        payload = change(
            rng.choice("IUUDT"),
            1,
            rng.choice([None, 1, 2, 3, 4]),
            salary=rng.randrange(99),
        )
        return payload | {
            "event_time": f"2025-0{rng.randint(earliest_month, 4)}-0{rng.randint(1, 3)} 00:00:00"
        }

    for earliest_month in (2, 1, 4, 3):
        run(*[make_random_change(earliest_month) for _ in range(15)])
    run(None)
    assert_history_matches_rebuild(warehouse)


def test_history_handles_min_and_max_timestamps_in_any_batch(warehouse, run):
    def make_change_at(timestamp, operation, employee_id):
        return change(operation, 1, employee_id) | {
            "event_time": timestamp,
            "ingestion_time": timestamp,
        }

    min_timestamp = "0001-01-01 00:00:00"
    max_timestamp = "9999-12-31 23:59:59"
    run(
        make_change_at(min_timestamp, "I", 1),
        make_change_at(max_timestamp, "U", 1),
        change("I", 5, 2),
    )
    run(make_change_at(max_timestamp, "D", 2))
    run(
        make_change_at(min_timestamp, "I", 2),
        make_change_at("0001-01-02 00:00:00", "U", 1),
    )
    assert_history_matches_rebuild(warehouse)


@pytest.mark.parametrize(
    ("stream", "spec"),
    [
        (history.history_stream, catalog.EMPLOYEE_HISTORY),
        (history.collapsed_history_stream, catalog.COLLAPSED_HISTORY),
    ],
    ids=["full", "collapsed"],
)
def test_single_employee_change_rewrites_only_its_bucket(warehouse, run, stream, spec):
    run(*[change("I", 1, employee_id) for employee_id in range(200)], stream=stream)
    files_before = get_scanned_files(warehouse.read(spec))
    run(change("U", 5, 7), stream=stream)
    unchanged_files = files_before & get_scanned_files(warehouse.read(spec))
    assert (len(files_before), len(unchanged_files)) == (
        history.CURRENT_BUCKETS,
        history.CURRENT_BUCKETS - 1,
    )
    assert warehouse.read(spec).count() == 201


def test_surrogate_key_collision_fails_stream(run, monkeypatch):
    monkeypatch.setattr(type2, "surrogate_key", lambda: F.lit(-1).cast("bigint"))
    with pytest.raises(StreamingQueryException, match="surrogate key -1"):
        run(change("I", 1), change("U", 2))


@pytest.mark.parametrize(
    "broken",
    [catalog.EMPLOYEE_HISTORY_FEED, catalog.EMPLOYEE_HISTORY],
    ids=["feed", "table"],
)
def test_table_and_change_feed_are_consistent_after_crash(warehouse, run, broken):
    run(change("I", 1))
    with crash_on_writing(warehouse.table(broken)):
        run(change("U", 5))
    run(change("D", 3))
    assert_history_matches_rebuild(warehouse)


def test_feed_consumer_receives_each_change_once_despite_redelivery(warehouse, run):
    def consume_change_types():
        with history.unread_history_changes(warehouse) as changes_df:
            return column(changes_df, "change_type")

    run(change("I", 1))
    with pytest.raises(OSError, match="reader failed"), history.unread_history_changes(
        warehouse
    ):
        raise OSError("reader failed")
    assert consume_change_types() == ["insert"]
    run(change("I", 1))
    assert consume_change_types() == []
    run(change("D", 2))
    assert consume_change_types() == ["update_postimage", "update_preimage"]


def test_collapsed_history_closes_all_current_rows_once(warehouse, run):
    for day in (5, 6):
        run(change("I", day), stream=history.collapsed_history_stream)
    with crash_on_writing(warehouse.table(catalog.COLLAPSED_HISTORY)):
        run(change("U", 2), stream=history.collapsed_history_stream)
    run(change("T", 9), stream=history.collapsed_history_stream)
    history_df = warehouse.read(catalog.COLLAPSED_HISTORY)
    assert rows(history_df.selectExpr("day(start_date)", "day(end_date)")) == [
        (2, None),
        (5, 2),
        (6, 2),
    ]
    assert len(set(column(history_df, "employee_sk"))) == 3


def test_seed_history_requires_empty_table(spark, warehouse):
    inserts = [
        change("I", 1),
        change("I", 2, joining_date="2020-01-01"),
        change("I", 3, joining_date="2021-01-01"),
    ]
    table = warehouse.table(catalog.BATCH_EMPLOYEE_HISTORY)
    changes_df = records.parse_employee_changes(messages(spark, *inserts))
    history.seed_history(table, changes_df)
    assert rows(table.read().selectExpr("year(joining_date)", "day(start_date)")) == [
        (2020, 2)
    ]
    with pytest.raises(ValueError, match="already holds a history"):
        history.seed_history(table, changes_df)
