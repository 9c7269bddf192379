"""Broker topics, read as streams of messages that follow `schemas.ENVELOPE_SCHEMA`.

A topic is backed by either Kafka or a `ParquetTable` of archived messages.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.payloads import to_json_object


class Topic(Protocol):
    """A message source that can be streamed from the beginning."""

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; `options` are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, skipping offsets that are no longer available on the broker."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Without this, each Kafka partition is read by a single task regardless of its size.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def append(self, messages: DataFrame) -> None:
        """Publish messages built by `to_messages`, with at-least-once delivery."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.save(format="kafka", **options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the envelope schema, decoding key and value as UTF-8 strings."""
    return records.select(
        *[F.col(name).cast("string").alias(f"msg_{name}") for name in ("key", "value")],
        "topic",
        *[
            F.col(name).alias(f"msg_{name}")
            for name in ("partition", "offset", "timestamp")
        ],
    )


def to_messages(df: DataFrame, key: str, topic: str) -> DataFrame:
    """Serialize each row as a keyed JSON message. Null fields are included so that rows round-trip."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("msg_key"),
        to_json_object(*df.columns).alias("msg_value"),
    )
