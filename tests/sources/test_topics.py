"""Tests for consuming, publishing and replaying topic messages."""

from unittest.mock import Mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support.builders import at, frame, jan_date, utc_datetime
from tests.support.results import column, rows
from tillhouse import schemas
from tillhouse.operators.parsing import unpack_json
from tillhouse.sources.replay import replay_increments
from tillhouse.sources.topics import KafkaTopic, to_messages

# Placeholder address; these tests mock the Kafka connector.
SERVERS = "broker.invalid:9092"


def test_kafka_source_reads_from_earliest_offset_and_decodes_to_strings(
    spark, monkeypatch
):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    mock_load = Mock(
        return_value=frame(
            spark, schema, (None, "é".encode(), "sales", 2, 9, at("2025-01-01"))
        )
    )
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    messages_df = KafkaTopic(
        spark, SERVERS, "sales", {"failOnDataLoss": "true"}
    ).read_stream()
    expected_options = {
        "format": "kafka",
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    assert messages_df.dtypes == frame(spark, schemas.ENVELOPE_SCHEMA).dtypes
    assert rows(messages_df) == [(None, "é", "sales", 2, 9, at("2025-01-01"))]


def test_kafka_sink_writes_key_and_value_columns(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    KafkaTopic(spark, SERVERS, "bookings").append(
        to_messages(spark.range(1), key="id", topic="bookings")
    )
    ((written_df, options),) = save_calls
    assert rows(written_df, "key", "value") == [("0", '{"id":0}')]
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": SERVERS,
        "topic": "bookings",
    }


def test_published_messages_include_null_fields_and_round_trip(spark):
    null_row = (None, None, None, None, at("2025-01-01"))
    full_row = (7, 1, -5, jan_date(2), at("2025-01-02 03:04:05.000006"))
    published_df = to_messages(
        frame(spark, schemas.BOOKING_SCHEMA, null_row, full_row),
        key="sale_id",
        topic="bookings",
    )
    assert rows(published_df, "topic", "msg_key") == [
        ("bookings", None),
        ("bookings", "7"),
    ]
    assert (
        '{"sale_id":null,"product_id":null,"amount":null,"sale_date":null,'
        '"ingestion_time":"2025-01-01 00:00:00.000000"}'
    ) in column(published_df, "msg_value")
    assert rows(
        unpack_json(
            published_df.select("msg_value"), "msg_value", schemas.BOOKING_SCHEMA
        )
    ) == [null_row, full_row]


def test_row_at_cutoff_is_replayed_in_next_increment(spark, warehouse):
    archive_df = frame(
        spark,
        "msg_timestamp timestamp",
        [at("2025-01-01")],
        [at("2025-01-02")],
        [at("2025-01-09")],
    )
    cutoffs = [
        utc_datetime("2025-01-02"),
        utc_datetime("2025-01-03"),
        utc_datetime("2025-01-04"),
    ]
    increments = replay_increments(
        {"sales": archive_df}, warehouse.root / "inbox", cutoffs
    )
    assert [sources["sales"].read().count() for sources in increments] == [1, 2, 2, 3]
