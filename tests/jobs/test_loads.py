"""Tests for cursor-based incremental loads, including reruns and crash recovery."""

import pytest

from tests.support.builders import at, change, expense, frame, sale
from tests.support.failures import crash_on_writing
from tests.support.results import column, rows
from tillhouse import catalog, schemas
from tillhouse.jobs import bronze, loads
from tillhouse.streaming.runner import drain_streams


def on(day):
    return f"2025-01-{day:02d} 00:00:00"


@pytest.fixture
def land(warehouse, topic):
    """Return a helper that ingests payloads into the bronze sales table and returns the full table."""

    def ingest(*payloads):
        topic.send(*payloads)
        drain_streams(*bronze.ingestion_streams(warehouse, {"sales": topic}))
        return warehouse.read(catalog.RAW_TABLES["sales"])

    return ingest


def test_load_reads_rows_after_cursor_and_deduplicates_only_within_batch(
    spark, warehouse, land
):
    warehouse.seed(
        catalog.LOAD_CURSORS,
        frame(spark, schemas.LOAD_CURSORS_SCHEMA, ("sales", at(on(2)))),
    )
    raw_df = land(sale(1, on(2)), sale(2, on(3)), sale(2, on(4)), sale(9, None))
    for _ in range(2):
        loads.load_sales(warehouse, raw_df)
    assert column(warehouse.read(catalog.BATCH_SALES), "sales_id") == [2]
    loads.load_sales(warehouse, land(sale(2, on(5)), sale(3, on(4))))
    assert column(warehouse.read(catalog.BATCH_SALES), "sales_id") == [2, 2]
    assert rows(warehouse.read(catalog.LOAD_CURSORS)) == [("sales", at(on(5)))]


@pytest.mark.parametrize(
    "broken",
    [catalog.BATCH_SALES, catalog.REJECTED_SALES, catalog.LOAD_CURSORS],
    ids=lambda spec: spec.name,
)
def test_load_recovers_from_crash_when_new_data_arrives_before_retry(
    warehouse, land, broken
):
    raw_df = land(sale(1, on(1)), sale(2, on(2), quantity=0))
    with crash_on_writing(warehouse.table(broken)):
        loads.load_sales(warehouse, raw_df)
    assert warehouse.read(catalog.LOAD_CURSORS).isEmpty()
    loads.load_sales(warehouse, land(sale(3, on(3)), sale(4, on(4), quantity=-1)))
    assert column(warehouse.read(catalog.BATCH_SALES), "sales_id") == [1, 3]
    assert rows(loads.get_rejected_records(warehouse), "record_id", "verdict") == [
        (2, "empty"),
        (4, "bad"),
    ]
    assert rows(warehouse.read(catalog.LOAD_CURSORS)) == [("sales", at(on(4)))]


def test_expense_load_keeps_duplicates_and_is_idempotent(warehouse, topic):
    topic.send(expense(1), expense(1))
    for _ in range(2):
        loads.load_expenses(warehouse, topic.read())
    assert (
        column(warehouse.read(catalog.BATCH_EXPENSES), "expense_type")
        == ["freight"] * 2
    )


def test_empty_history_is_first_backfilled_up_to_cursor(spark, warehouse, topic):
    warehouse.seed(
        catalog.LOAD_CURSORS,
        frame(spark, schemas.LOAD_CURSORS_SCHEMA, ("employees", at(on(1)))),
    )
    topic.send(change("I", 1), change("U", 5))
    with crash_on_writing(warehouse.table(catalog.LOAD_CURSORS)):
        loads.load_employees(warehouse, topic.read())
    loads.load_employees(warehouse, topic.read())
    history_df = warehouse.read(catalog.BATCH_EMPLOYEE_HISTORY)
    assert rows(history_df.selectExpr("day(start_date)", "day(end_date)")) == [
        (1, 5),
        (5, None),
    ]


def test_cursors_handle_min_epoch_and_max_timestamps(warehouse, topics):
    timestamps = ["0001-01-01 00:00:00", "1970-01-01 00:00:00", "9999-12-31 23:59:59"]
    source_topics = {name: topics[name] for name in ("sales", "expenses", "employees")}
    for record_id, timestamp in enumerate([*timestamps, timestamps[-1]]):
        topics["sales"].send(sale(record_id, timestamp), sale(None, timestamp))
        topics["expenses"].send(expense(record_id, timestamp))
        topics["employees"].send(
            change("U", 1) | {"event_time": timestamp, "ingestion_time": timestamp}
        )
        loads.load_topics(
            warehouse, {name: topic.read() for name, topic in source_topics.items()}
        )
    for result_df in (
        *map(warehouse.read, [catalog.BATCH_SALES, catalog.BATCH_EXPENSES]),
        loads.get_rejected_records(warehouse),
    ):
        assert column(result_df, "event_time") == [
            at(timestamp) for timestamp in timestamps
        ]
    history_df = warehouse.read(catalog.BATCH_EMPLOYEE_HISTORY)
    assert rows(history_df.selectExpr("year(start_date)", "year(end_date)")) == [
        (1, 1970),
        (1970, 9999),
        (9999, None),
    ]
    assert (
        column(warehouse.read(catalog.LOAD_CURSORS), "last_ingestion_time")
        == [at(timestamps[-1])] * 3
    )
