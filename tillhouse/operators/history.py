"""Build SCD Type 2 history from change data capture (CDC) events.

A change event has a key, an `event_time`, an `operation` and two row images, flattened to `before_*` and
`after_*` columns. Two strategies are supported:

* `build_versions` uses all events for a key, so ordering, duplicates and batching do not affect the result.
  `rebuild_versions_since` does the same for the recent part of an existing history.
* `close_versions` and `open_versions` update an existing history incrementally from the latest events only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.as_of import VERSION_NUMBER
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import (
    previous_row,
    row_number,
    with_running_aggregates,
)
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_POSITION_COLUMNS

INSERT, UPDATE, DELETE = "I", "U", "D"

_PARTITION_BITS = 14
_OFFSET_BITS = 63 - _PARTITION_BITS


def is_operation(*codes: str) -> Column:
    """Return true if the event's operation exactly matches one of `codes`."""
    return F.col("operation").isin(*codes)


def image(side: str, fields: Sequence[str]) -> list[Column]:
    """Return the `before` or `after` image columns with their prefix removed."""
    return [F.col(f"{side}_{name}").alias(name) for name in fields]


def surrogate_key() -> Column:
    """Build a version's surrogate key by bit-packing its message's partition and offset.

    The key needs no counter, so it is stable across retries, and unlike a hash it cannot collide even
    across billions of versions. Positions too large to pack fall back to a negative hash, which
    `check_surrogate_key_collisions` validates.
    """
    partition, offset = map(F.col, MESSAGE_POSITION_COLUMNS)
    can_pack = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    hashed_key = F.xxhash64(partition, offset).bitwiseOR(F.lit(-(2**63)))
    return F.when(can_pack, F.shiftleft(offset, _PARTITION_BITS) + partition).otherwise(
        hashed_key
    )


def check_surrogate_key_collisions(history: DataFrame, surrogate_col: str) -> None:
    """Raise if two versions share a hashed surrogate key. File statistics let the scan skip packed keys."""
    if (
        collision := history.filter(F.col(surrogate_col) < 0)
        .groupBy(surrogate_col)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"Two versions have the surrogate key {collision[0]}")


def with_change_image(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return inserts, updates and deletes, taking `fields` from `before` for deletes and `after` otherwise."""
    image_cols = {
        name: F.when(is_operation(DELETE), F.col(f"before_{name}")).otherwise(
            F.col(f"after_{name}")
        )
        for name in fields
    }
    return events.filter(is_operation(INSERT, UPDATE, DELETE)).withColumns(image_cols)


def filter_valid_events(events: DataFrame, key: str) -> DataFrame:
    """Keep inserts, updates and deletes with a non-null key and event time."""
    return events.filter(is_operation(INSERT, UPDATE, DELETE)).dropna(
        subset=[key, "event_time"]
    )


def get_effective_changes(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate valid events by key and event time, keeping the last to arrive.

    `surrogate_key` is derived from the first arrival in each group, so redelivery does not change it.
    """
    payload = F.struct(
        *[name for name in events.columns if name not in (key, "event_time")]
    )
    arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
    return (
        filter_valid_events(events, key)
        .groupBy(key, "event_time")
        .agg(
            F.max_by(payload, arrival_order).alias("last"),
            F.min_by(surrogate_key(), arrival_order).alias("surrogate_key"),
        )
        .select(key, "event_time", "last.*", "surrogate_key")
    )


def build_versions(
    events: DataFrame, key: str, fields: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Build one version per insert or update from its `after` image, valid until the key's next change.

    A key's versions never overlap and at most one is current. Versions closed by a delete are flagged.
    `numbered` adds version numbers in the same pass, which saves a sort in the as-of join.
    """
    return _timeline_to_versions(
        _build_timeline(events, key, fields), key, fields, numbered
    )


def is_open_or_ends_from(time: Column) -> Column:
    """Return true for versions that a change at or after `time` can affect."""
    return F.col("valid_to").isNull() | (F.col("valid_to") >= time)


def rebuild_versions_since(
    history: DataFrame, events: DataFrame, key: str, fields: Sequence[str], time: Column
) -> DataFrame:
    """Rebuild versions that are open or end at or after `time`, using events from `time` onwards.

    Earlier events are not read: the stored version valid just before `time` provides the initial state.
    """
    initial_state = history.filter(
        is_open_or_ends_from(time) & (F.col("valid_from") < time)
    ).withColumn("operation", F.lit(UPDATE))
    recent_changes = _build_timeline(
        events.filter(F.col("event_time") >= time), key, fields
    )
    return _timeline_to_versions(
        recent_changes.unionByName(initial_state.select(*recent_changes.columns)),
        key,
        fields,
    )


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter("is_current")


def open_versions(events: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Build a current history row from each event's `after` image, effective from the event date."""
    return events.select(
        surrogate_key().alias("surrogate_key"),
        key,
        *image("after", fields),
        F.to_date("event_time").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
        F.lit(False).alias("is_deleted"),
        F.current_timestamp().alias("processed_time"),
    )


def close_versions(history: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Close the current rows for each event's key as of the event date. Deletes also set `is_deleted`.

    `events` must contain at most one row per key. Events for unknown keys are ignored.
    """
    closing_values = F.struct(
        F.to_date("event_time").alias("end_date"),
        is_operation(DELETE).alias("is_deleted"),
    )
    joined_df = join_dimension(
        history, events.select(key, closing_values.alias("_ending")), key, "left"
    )
    should_close = F.col("is_current") & F.col("_ending").isNotNull()
    updates = {
        "end_date": F.col("_ending.end_date"),
        "is_deleted": F.col("_ending.is_deleted"),
        "is_current": F.lit(False),
        "processed_time": F.current_timestamp(),
    }
    updated_cols = {
        name: F.when(should_close, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return joined_df.withColumns(updated_cols).select(*history.columns)


def _build_timeline(events: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    valid_from = F.col("event_time").alias("valid_from")
    return get_effective_changes(events, key).select(
        "surrogate_key", key, *image("after", fields), "operation", valid_from
    )


def _timeline_to_versions(
    timeline: DataFrame, key: str, fields: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Convert each insert and update in a timeline to a version that ends at the key's next change."""
    next_change = previous_row("valid_from", "operation")
    version_numbering = {VERSION_NUMBER: row_number()} if numbered else {}
    windowed_df = with_running_aggregates(
        timeline, [key], [F.desc("valid_from")], next=next_change, **version_numbering
    )
    return windowed_df.filter(is_operation(INSERT, UPDATE)).select(
        "surrogate_key",
        key,
        *fields,
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.to_date("valid_from").alias("start_date"),
        F.to_date("next.valid_from").alias("end_date"),
        F.col("next").isNull().alias("is_current"),
        F.col("next.operation").eqNullSafe(DELETE).alias("is_deleted"),
        *version_numbering,
    )
