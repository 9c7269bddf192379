"""Tests for bronze ingestion and silver cleaning streams, including restarts and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import change, expense, frame, region, sale
from tests.support.failures import crash_on_writing
from tests.support.results import column, rows
from tillhouse import catalog
from tillhouse.jobs import bronze, maintenance, silver
from tillhouse.streaming import dedup
from tillhouse.streaming.runner import drain_streams


def test_bronze_ingests_each_message_exactly_once(warehouse, topics):
    topics["sales"].send("not json", None)
    drain_streams(*bronze.ingestion_streams(warehouse, topics))
    topics["sales"].send("not json")
    for _ in range(2):
        drain_streams(*bronze.ingestion_streams(warehouse, topics))
    raw_df = warehouse.read(catalog.RAW_TABLES["sales"])
    assert rows(raw_df, "msg_offset", "msg_value") == [
        (0, "not json"),
        (1, None),
        (2, "not json"),
    ]
    assert len(set(column(raw_df, "ingestion_ts")) - {None}) == 2


def test_sales_dedup_state_survives_restarts_and_compaction(warehouse, topic):
    topic.send(sale(1), sale(2, sales_amount=-5), sale(None))
    drain_streams(silver.sales_stream(warehouse, topic))
    maintenance.compact(warehouse.table(catalog.SALES), ["region_id"])
    topic.send(
        sale(1, "2026-01-01 00:00:00"),
        sale(2),
        sale(None),
        sale(3, "2020-01-01 00:00:00"),
    )
    drain_streams(silver.sales_stream(warehouse, topic))
    assert rows(warehouse.read(catalog.SALES), "sales_id", "year") == [
        (1, 2025),
        (3, 2020),
    ]
    assert column(warehouse.read(catalog.SALES_QUARANTINE), "sales_id") == [
        None,
        None,
        2,
    ]
    assert None not in column(warehouse.read(catalog.SALES), "processed_time")


@pytest.mark.parametrize(
    "broken", [catalog.SALES, catalog.SALES_QUARANTINE], ids=lambda spec: spec.name
)
def test_sales_are_written_exactly_once_after_crash_in_either_sink(
    warehouse, topic, broken
):
    topic.send(
        sale(1), sale(1, region_id=None), sale(2, region_id=None), sale(2), sale(None)
    )
    with crash_on_writing(warehouse.table(broken)):
        drain_streams(silver.sales_stream(warehouse, topic))
    topic.send(sale(2), sale(3))
    drain_streams(silver.sales_stream(warehouse, topic))
    assert column(warehouse.read(catalog.SALES), "sales_id") == [1, 3]
    assert column(warehouse.read(catalog.SALES_QUARANTINE), "sales_id") == [None, 2]


def test_expense_employee_and_region_streams_resume_from_checkpoint(warehouse, topics):
    topics["regions"].send(region(2, "Kept"))
    for name in ("Old", "New"):
        topics["expenses"].send(
            expense(1, expense_type="rent AND power"),
            expense(2, region_id=None, expense_type="x"),
        )
        topics["employees"].send(change("T", 1))
        topics["regions"].send(region(1, name))
        drain_streams(*silver.cleaning_streams(warehouse, topics))
    assert (
        column(warehouse.read(catalog.EXPENSES), "expense_type")
        == ["Rent And Power"] * 2
    )
    assert (
        column(warehouse.read(catalog.EXPENSES_QUARANTINE), "expense_type") == ["x"] * 2
    )
    assert column(warehouse.read(catalog.EMPLOYEE_CHANGES), "operation") == ["T"] * 2
    assert rows(warehouse.read(catalog.REGIONS), "region_id", "region_name") == [
        (1, "New"),
        (2, "Kept"),
    ]


def test_bounded_dedup_expires_ids_after_retention_period(warehouse, topic):
    def ingest_and_get_ids(*payloads, after_seconds):
        topic.send(*payloads, after_seconds=after_seconds)
        drain_streams(silver.deduplicated_sales_stream(warehouse, topic))
        return column(warehouse.read(catalog.DEDUPLICATED_SALES), "sales_id")

    assert ingest_and_get_ids(
        *[sale(1)] * 200, sale(None), sale(None), after_seconds=0
    ) == [None, None, 1]
    assert ingest_and_get_ids(
        sale(1), sale(2, "2001-01-01 00:00:00"), after_seconds=300
    ) == [None, None, 1, 2]
    assert ingest_and_get_ids(sale(3), after_seconds=3600) == [None, None, 1, 2, 3]
    assert ingest_and_get_ids(sale(1), sale(3), after_seconds=0) == [
        None,
        None,
        1,
        1,
        2,
        3,
    ]


def test_bounded_dedup_keeps_first_occurrences_from_lagging_partition(warehouse, topic):
    for payloads, seconds in [
        ([sale(1)], 1800),
        ([sale(2), "not json"], -900),
        ([sale(2), sale(3)], 60),
    ]:
        topic.send(*payloads, after_seconds=seconds)
        drain_streams(silver.deduplicated_sales_stream(warehouse, topic))
    assert column(warehouse.read(catalog.DEDUPLICATED_SALES), "sales_id") == [
        None,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("remembered", [False, True])
def test_sales_are_written_exactly_once_after_crash_in_dedup_state_update(
    warehouse, topic, monkeypatch, remembered
):
    def fail_on_add(key_store, batch_df):
        monkeypatch.undo()
        if remembered:
            key_store.add(batch_df)
        raise OSError("staged crash")

    monkeypatch.setattr(dedup.SeenKeyStore, "add", fail_on_add)
    topic.send(sale(1), sale(2, region_id=None), sale(None))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        drain_streams(silver.sales_stream(warehouse, topic))
    topic.send(sale(1), sale(2))
    drain_streams(silver.sales_stream(warehouse, topic))
    assert column(warehouse.read(catalog.SALES), "sales_id") == [1]
    assert column(warehouse.read(catalog.SALES_QUARANTINE), "sales_id") == [None, 2]
    assert len(warehouse.table(catalog.SALES).writes()) == 1


def test_seen_key_lookup_scans_bounded_number_of_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(dedup, "MAX_FILES_PER_RANGE", 3)
    key_store = warehouse.table(catalog.SEEN_SALES_KEYS)
    outlier_id = -(2**62) + 5 * 2**20

    def make_ids_df(*values):
        return frame(spark, "sales_id bigint", *zip(values))

    key_store.add(make_ids_df(outlier_id, None))
    for sales_id in range(8):
        key_store.add(make_ids_df(sales_id))
        assert (
            len(key_store.matching(make_ids_df(0, 99)).inputFiles()) == sales_id % 3 + 1
        )
    assert column(
        key_store.matching(make_ids_df(outlier_id, *range(10))), "sales_id"
    ) == [outlier_id, *range(8)]
    assert key_store.matching(make_ids_df(2**21, None)) is None
