"""Ingest topic messages unmodified into raw tables so that downstream jobs can be replayed from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.operators.quality import with_audit_timestamp
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamSpec


def ingestion_streams(
    warehouse: Warehouse, topics: Mapping[str, Topic]
) -> list[StreamSpec]:
    """Build one stream per topic that appends messages to its raw table with an ingestion timestamp."""
    streams = []
    for name, topic in topics.items():
        raw_spec = catalog.RAW_TABLES[name]
        ingested_df = with_audit_timestamp(
            topic.read_stream(), "ingestion_ts"
        ).withColumn("landing_date", F.to_date("ingestion_ts"))
        writer = warehouse.table(raw_spec).stream_writer(ingested_df)
        streams.append(StreamSpec(warehouse, raw_spec, writer))
    return streams
