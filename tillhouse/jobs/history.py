"""Streams that maintain the SCD Type 2 employee history from the employee change log."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import month_start
from tillhouse.jobs.feeds import apply_feed_version, unread_changes
from tillhouse.operators.change_feed import diff_snapshots
from tillhouse.operators.cursors import instant
from tillhouse.operators.history import (
    is_open_or_ends_from,
    check_surrogate_key_collisions,
    filter_valid_events,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.quality import with_audit_timestamp
from tillhouse.plans import staff
from tillhouse.session import cached
from tillhouse.sources.tables import Table, VersionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamSpec, build_batch_writer

PatchFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Number of hash partitions for current versions. Changing this requires rebuilding any stored history.
CURRENT_BUCKETS = 16


def history_stream(warehouse: Warehouse, log: Table) -> StreamSpec:
    """Build a stream that maintains the full employee history and a change feed of each micro-batch's row changes.

    A micro-batch only identifies the affected employees and the earliest change time. Those versions are recomputed
    from the log and diffed against the stored ones. The diff covers expirations, soft deletes, inserts and
    corrections for late-arriving changes. Duplicate changes have no effect.
    """
    history = warehouse.table(catalog.EMPLOYEE_HISTORY)
    feed = warehouse.table(catalog.EMPLOYEE_HISTORY_FEED)

    def compute_row_changes(batch_df: DataFrame) -> DataFrame:
        if history.writes():
            stored_df, recomputed_df = _get_affected_versions(
                history.read(), log.read(), filter_valid_events(batch_df, staff.KEY)
            )
        else:
            stored_df = history.read()
            recomputed_df = staff.employee_history(log.read())
        version = len(feed.writes()) + 1
        keys = [staff.KEY, "valid_from"]
        return diff_snapshots(
            stored_df,
            with_partition_column(with_audit_timestamp(recomputed_df)),
            keys,
            version,
            ignore=["processed_time"],
        )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if not feed.has(label):
            feed.append_partition(compute_row_changes(batch_df), label)
        apply_feed_version(history, feed.read_write(label), label)
        _check_surrogate_key_collisions(history, label)

    new_events = log.read_stream().select(staff.KEY, "operation", "event_time")
    return StreamSpec(
        warehouse, catalog.EMPLOYEE_HISTORY, build_batch_writer(new_events, merge_batch)
    )


def unread_history_changes(
    warehouse: Warehouse, reader: str = "employees"
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields unread history changes for `reader` and advances its cursor on success."""
    feed = warehouse.read(catalog.EMPLOYEE_HISTORY_FEED)
    return unread_changes(
        feed, warehouse.table(catalog.FEED_CURSORS), reader, time="processed_time"
    )


def reset_reader_offset(warehouse: Warehouse, reader: str = "employees") -> None:
    """Delete the cursor for `reader` so that it restarts from the first version. Required after a history rebuild."""
    cursor_table = warehouse.table(catalog.FEED_CURSORS)
    if cursor_table.writes():
        cursor_table.overwrite(
            cursor_table.read().filter(F.col("topic_name") != reader)
        )


def collapsed_history_stream(warehouse: Warehouse, log: Table) -> StreamSpec:
    """Build a stream that maintains a coarser history from each employee's latest change per micro-batch."""
    history = warehouse.table(catalog.COLLAPSED_HISTORY)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as changes:
            patch_history(history, changes, staff.apply_latest_changes, label)

    return StreamSpec(
        warehouse,
        catalog.COLLAPSED_HISTORY,
        build_batch_writer(log.read_stream(), merge_batch),
    )


def patch_history(
    history: VersionedTable, changes: DataFrame, patch_fn: PatchFunction, label: str
) -> None:
    """Write `patch_fn(history, changes)`, reading only the changed employees' buckets and possible end-month partitions."""
    candidate_partitions = F.array(
        _current_bucket_partition(), month_start("event_time").cast("string")
    )
    valid_changes = changes.dropna(subset=[staff.KEY, "event_time"])
    partitions = history.partitions_of(
        valid_changes.select(F.explode(candidate_partitions).alias("shelf"))
    )
    history.replace_partitions(
        with_partition_column(
            patch_fn(history.read(partitions).drop("shelf"), changes)
        ),
        partitions,
        label,
    )
    _check_surrogate_key_collisions(history, label)


def seed_history(history: VersionedTable, changes: DataFrame) -> None:
    """Initialize an empty history with one current row per inserted employee."""
    if history.writes():
        raise ValueError(f"{history.folder.path} already holds a history")
    history.append(with_partition_column(staff.build_initial_history(changes)))


def with_partition_column(versions: DataFrame) -> DataFrame:
    """Add the `shelf` partition column: the end month for closed versions, or a hash bucket for current ones."""
    return versions.withColumn(
        "shelf",
        F.coalesce(month_start("end_date").cast("string"), _current_bucket_partition()),
    )


def _current_bucket_partition() -> Column:
    return F.concat(
        F.lit("current-"), F.pmod(F.xxhash64(staff.KEY), F.lit(CURRENT_BUCKETS))
    )


def _check_surrogate_key_collisions(history: VersionedTable, label: str) -> None:
    """Check for surrogate key collisions if the write with this label contains hashed (negative) keys."""
    if history.read_write(label).filter(F.col("employee_sk") < 0).count():
        check_surrogate_key_collisions(history.read(), "employee_sk")


def _get_affected_versions(
    history: DataFrame, log: DataFrame, new_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and recomputed versions that `new_events` can affect.

    Skips unaffected buckets, month partitions that ended before the earliest change, and older log files.
    """
    min_event_micros, buckets = new_events.agg(
        F.unix_micros(F.min("event_time")), F.collect_set(_current_bucket_partition())
    ).first()
    if min_event_micros is None:
        return history.limit(0), history.limit(0)
    since = instant(min_event_micros)
    partition_col = F.col("shelf")
    employee_ids = new_events.select(staff.KEY).distinct()
    partition_filter = partition_col.isin(buckets) | (
        partition_col.try_cast("date") >= month_start(since)
    )
    stored_df = join_dimension(
        history.filter(partition_filter & is_open_or_ends_from(since)),
        employee_ids,
        staff.KEY,
        "left_semi",
    )
    return stored_df, staff.employee_history_since(
        stored_df, join_dimension(log, employee_ids, staff.KEY, "left_semi"), since
    )
