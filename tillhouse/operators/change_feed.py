"""Derive, read, apply and summarise row-level change data feeds.

A feed contains a table's row images, each with a `change_type`, `commit_version` and `commit_timestamp`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import running_sum, with_running_aggregates

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# Maximum number of duplicates of a row to generate per chunk when restoring a table.
_COPIES_PER_CHUNK = 10_000


def adds_row() -> Column:
    """Return true for inserts and update postimages."""
    return F.col("change_type").isin(INSERT, POSTIMAGE)


def removes_row() -> Column:
    """Return true for deletes and update preimages."""
    return F.col("change_type").isin(PREIMAGE, DELETE)


def signed_measure(measure: Column, deletes: bool = True) -> Column:
    """Return a change row's signed contribution to the total of `measure`, or null if it is excluded."""
    is_retraction = removes_row() if deletes else F.col("change_type") == PREIMAGE
    return F.when(adds_row(), measure).when(is_retraction, -measure)


def build_change_rows(pairs: DataFrame, version: int) -> DataFrame:
    """Build change rows from pairs of `before` and `after` structs, one of which may be null."""
    before, after = F.col("before"), F.col("after")
    images = F.array(
        F.struct(
            before.alias("row"),
            F.when(after.isNull(), DELETE).otherwise(PREIMAGE).alias("change_type"),
        ),
        F.struct(
            after.alias("row"),
            F.when(before.isNull(), INSERT).otherwise(POSTIMAGE).alias("change_type"),
        ),
    )
    return (
        pairs.select(F.inline(images))
        .filter(F.col("row").isNotNull())
        .select(
            "row.*",
            "change_type",
            F.lit(version).cast("bigint").alias("commit_version"),
            F.current_timestamp().alias("commit_timestamp"),
        )
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    version: int,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compute the change feed between two snapshots of a table with unique keys.

    Value comparison is null-safe. Rows that differ only in the `ignore` columns count as unchanged.
    """
    row = F.struct(*old_df.columns)
    pairs = old_df.select(*keys, row.alias("before")).join(
        new_df.select(*keys, row.alias("after")), list(keys), "full"
    )
    compare_cols = [name for name in old_df.columns if name not in ignore]
    before, after = (
        F.struct(*[f"{side}.{name}" for name in compare_cols])
        for side in ("before", "after")
    )
    return build_change_rows(
        pairs.filter(
            F.col("before").isNull() | F.col("after").isNull() | (before != after)
        ),
        version,
    )


def read_changes(feed: DataFrame, after_version: int | None) -> DataFrame:
    """Return changes committed after `after_version`, or all changes if it is None."""
    return (
        feed
        if after_version is None
        else feed.filter(F.col("commit_version") > after_version)
    )


def last_version(feed: DataFrame) -> int:
    """Return the latest commit version, or 0 if the feed is empty."""
    return feed.agg(F.max("commit_version")).first()[0] or 0


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one commit's changes to `target`. Removing a row image also removes all its duplicates."""
    removed_df = (
        changes.filter(removes_row())
        .select(*target.columns)
        .distinct()
        .select(F.struct("*").alias("_removed"))
    )
    join_condition = reduce(
        and_,
        [F.col(name).eqNullSafe(F.col("_removed")[name]) for name in target.columns],
    )
    return join_dimension(target, removed_df, join_condition, "left_anti").unionByName(
        changes.filter(adds_row()).select(*target.columns)
    )


def replay_feed(
    feed: DataFrame, columns: Sequence[str], version: int | None = None
) -> DataFrame:
    """Reconstruct the table as of `version` (default: latest), repeating each row image by its net count."""
    if version is not None:
        feed = feed.filter(F.col("commit_version") <= version)
    copies, start = F.col("_copies"), F.col("_start")
    net_counts = (
        feed.groupBy(*columns)
        .agg(F.sum(signed_measure(F.lit(1))).alias("_copies"))
        .filter(copies > 0)
    )
    # Expand heavily duplicated rows in chunks to spread the work across tasks.
    chunks = net_counts.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK)))
    )
    return (
        chunks.repartition(*columns, "_start")
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(start, F.least(copies, start + _COPIES_PER_CHUNK - 1))
            ),
        )
        .select(*columns)
    )


def build_commit_history(feed: DataFrame) -> DataFrame:
    """Return one row per commit with its timestamp, change counts and the resulting table row count."""
    metric_change_types = {
        "rows_inserted": INSERT,
        "rows_updated": POSTIMAGE,
        "rows_deleted": DELETE,
    }
    commits = feed.groupBy("commit_version").agg(
        F.max("commit_timestamp").alias("commit_timestamp"),
        *[
            F.count_if(F.col("change_type") == change_type).alias(name)
            for name, change_type in metric_change_types.items()
        ],
    )
    row_count_delta = F.col("rows_inserted") - F.col("rows_deleted")
    return with_running_aggregates(
        commits, [], ["commit_version"], table_rows=running_sum(row_count_delta)
    )
