"""Tests for stream failure handling, wait limits and per-stream Spark settings."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import sale
from tests.support.results import column, rows
from tillhouse import catalog, schemas
from tillhouse.jobs.bronze import ingestion_streams
from tillhouse.session import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import TableSpec
from tillhouse.streaming.progress import drain_and_log
from tillhouse.streaming.runner import (
    RunningStreams,
    StreamSpec,
    WaitLimitExceeded,
    build_batch_writer,
    drain_streams,
)

COPIES = TableSpec(VersionedTable, "test/copies", "copies", schemas.ENVELOPE_SCHEMA)


@pytest.fixture
def stream_into(warehouse, topic):
    topic.send(sale(1), sale(2))
    return lambda handler, **options: StreamSpec(
        warehouse, COPIES, build_batch_writer(topic.read_stream(), handler), **options
    )


def fail(batch, label):
    raise OSError("staged failure")


def test_stream_failure_fails_run_and_stops_all_streams(
    spark, warehouse, topic, stream_into
):
    with pytest.raises(StreamingQueryException, match="staged failure"):
        drain_streams(
            *ingestion_streams(warehouse, {"sales": topic}), stream_into(fail)
        )
    assert spark.streams.active == []


def test_stream_failure_propagates_with_processing_time_trigger(spark, stream_into):
    with pytest.raises(StreamingQueryException, match="staged failure"):
        with RunningStreams(spark, timedelta(milliseconds=100)) as streams:
            streams.start_layer(stream_into(fail))
    assert spark.streams.active == []


def test_backlog_exceeding_wait_limit_is_reported_and_completes_on_retry_with_same_limit(
    warehouse, stream_into
):
    def append_with_delay(batch, label):
        batch.sparkSession.sql(
            "SELECT reflect('java.lang.Thread', 'sleep', 3000L)"
        ).collect()
        warehouse.table(COPIES).append(batch, label)

    log = warehouse.table(catalog.STREAM_PROGRESS)
    with pytest.raises(WaitLimitExceeded, match="test_copies"):
        drain_and_log(log, stream_into(append_with_delay, wait_limit=1))
    drain_and_log(log, stream_into(append_with_delay, wait_limit=1))
    assert warehouse.read(COPIES).count() == 2
    assert rows(log.read(), "run_no", "input_rows", "hit_wait_limit") == [
        (1, 0, True),
        (2, 2, False),
    ]


def test_long_run_logs_every_micro_batch(spark, warehouse, topic, tmp_path):
    for sales_id in range(110):
        topic.send(sale(sales_id))
    stream_df = (
        spark.readStream.schema(schemas.ENVELOPE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "topic"))
    )
    log = warehouse.table(catalog.STREAM_PROGRESS)
    drain_and_log(
        log, StreamSpec(warehouse, COPIES, stream_df.writeStream.format("noop"))
    )
    assert column(log.read(), "batch_id") == list(range(110))


def test_session_settings_are_restored_after_stream_starts(spark, stream_into):
    original = get_shuffle_partitions(spark)
    observed = []
    settings = {SHUFFLE_PARTITIONS_SETTING: "3"}
    drain_streams(
        stream_into(
            lambda batch, label: observed.append(
                get_shuffle_partitions(batch.sparkSession)
            ),
            settings=settings,
        )
    )
    assert (observed, get_shuffle_partitions(spark)) == ([3], original)
