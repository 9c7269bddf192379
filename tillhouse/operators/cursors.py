"""Control tables that store one read cursor or ID counter per topic.

Timestamps are collected as epoch microseconds because payloads can exceed Python's datetime range.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import union_with_label
from tillhouse.operators.quality import with_audit_timestamp

CursorGuard = Literal["version", "time"]


class FeedCursor(NamedTuple):
    """The last processed version and timestamp. None means nothing has been processed yet."""

    version: int | None = None
    time: int | None = None


def get_time_cursor(control_df: DataFrame, topic: str) -> int | None:
    """Return a topic's last ingestion time, or None if it has no cursor."""
    row = (
        control_df.filter(F.col("topic_name") == topic)
        .select(F.unix_micros("last_ingestion_time"))
        .first()
    )
    return None if row is None else row[0]


def get_feed_cursor(control_df: DataFrame, topic: str) -> FeedCursor:
    """Return the last processed position in a topic's change feed."""
    row = (
        control_df.filter(F.col("topic_name") == topic)
        .select("last_version", F.unix_micros("last_processed_ts"))
        .first()
    )
    return FeedCursor() if row is None else FeedCursor(*row)


def instant(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def is_after_cursor(column: str, cursor: int | None) -> Column:
    """Return true for timestamps strictly after the cursor, or for any non-null timestamp if there is no cursor."""
    return (
        F.col(column).isNotNull() if cursor is None else F.col(column) > instant(cursor)
    )


def get_high_water_marks(
    topic_dfs: Mapping[str, DataFrame], label: str = "topic_name", **mark_cols: str
) -> DataFrame:
    """Return one row per topic with the maximum of each column in `mark_cols`, or null if it has no values."""
    max_exprs = [F.max(column).alias(name) for name, column in mark_cols.items()]
    return union_with_label(
        {topic: df.agg(*max_exprs) for topic, df in topic_dfs.items()}, label
    )


def get_feed_high_water_mark(
    changes: DataFrame, topic: str, time_col: str
) -> DataFrame:
    """Return the cursor row that marks `changes` as processed, or no rows if `changes` is empty."""
    high_water_mark = get_high_water_marks(
        {topic: changes}, last_version="commit_version", last_processed_ts=time_col
    )
    return high_water_mark.dropna(subset=["last_version"])


def advance_time(control_df: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Advance time cursors to their high-water marks and insert new topics. Cursors never move backwards."""
    return _advance_cursors(control_df, high_water_marks, "last_ingestion_time")


def advance_version_cursors(
    control_df: DataFrame, high_water_marks: DataFrame, guard: CursorGuard
) -> DataFrame:
    """Update version and time together if the field named by `guard` increases, and insert new topics."""
    return _advance_cursors(
        control_df,
        high_water_marks,
        {"version": "last_version", "time": "last_processed_ts"}[guard],
    )


def upsert_counters(
    counters: DataFrame, high_water_marks: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert each topic's `last_id` and update timestamp, even if the new ID is lower than the stored one."""
    candidates = _union_cursors_and_marks(
        counters,
        with_audit_timestamp(
            high_water_marks.fillna({"last_id": 0}), "updated_at", now
        ),
    )
    return keep_latest(candidates, ["topic"], ["_is_mark"]).drop("_is_mark")


def with_last_id(
    topics: DataFrame, counters: DataFrame, output_col: str = "last_id"
) -> DataFrame:
    """Add the ID after which each topic's producer resumes numbering, or 0 if none is stored."""
    return topics.join(
        counters.select("topic", F.col("last_id").alias(output_col)), "topic", "left"
    ).fillna({output_col: 0})


def _advance_cursors(
    control_df: DataFrame, high_water_marks: DataFrame, column: str
) -> DataFrame:
    """Use each topic's high-water mark if the topic is new or `column` increased; otherwise keep the stored row."""
    return keep_latest(
        _union_cursors_and_marks(control_df, high_water_marks),
        ["topic_name"],
        [column, ~F.col("_is_mark")],
    ).drop("_is_mark")


def _union_cursors_and_marks(
    control_df: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    return control_df.withColumn("_is_mark", F.lit(False)).unionByName(
        high_water_marks.withColumn("_is_mark", F.lit(True))
    )
