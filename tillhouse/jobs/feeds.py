"""Helpers for applying change feeds to tables and consuming them incrementally with a cursor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.operators import cursors
from tillhouse.operators.change_feed import apply_changes, read_changes
from tillhouse.sources.tables import VersionedTable


def apply_feed_version(table: VersionedTable, changes: DataFrame, label: str) -> None:
    """Apply one stored change feed version to the affected partitions of a table.

    The feed is written first and the table is updated from it. If a run fails between the two writes, the retry
    applies the recorded changes regardless of newer input, keeping the table and feed consistent.
    """
    affected_partitions = table.partitions_of(changes)
    table.replace_partitions(
        apply_changes(table.read(affected_partitions), changes),
        affected_partitions,
        label,
    )


@contextmanager
def unread_changes(
    feed: DataFrame,
    control: VersionedTable,
    topic: str,
    time: str,
    guard: cursors.CursorGuard = "version",
) -> Iterator[DataFrame]:
    """Yield the feed rows after the topic's cursor, then advance the cursor if the block exits without error.

    The updated cursor holds the maximum version of those rows and the maximum of the column named by `time`.
    """
    changes = read_changes(feed, cursors.get_feed_cursor(control.read(), topic).version)
    yield changes
    control.overwrite(
        cursors.advance_version_cursors(
            control.read(),
            cursors.get_feed_high_water_mark(changes, topic, time),
            guard,
        )
    )
