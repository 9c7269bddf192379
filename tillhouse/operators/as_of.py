"""As-of (point-in-time) join: match each fact to the dimension version valid at its timestamp.

Joining on the key alone compares each fact with every version of that key, which is quadratic for keys
with many of both. Instead, each key's versions form a hierarchical block index with a fan-out of 32.
One join per level narrows each fact to the child block that covers its timestamp, so a fact is compared
with at most 32 rows per level, regardless of how the versions are distributed over time.

The upper levels are small because they only contain keys with more than one block. If no key has more
than 32 versions, a single join is enough. Facts are scanned once and never duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import row_number, with_running_aggregates
from tillhouse.session import materialize

# Column holding each key's 1-based version number. It may ascend or descend in time and may have gaps.
VERSION_NUMBER = "version_no"

# Right-shifting a version or block number by this many bits gives its parent block number.
_BLOCK_BITS = 5


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `version` struct with `valid_from` and `columns` from the key's version valid at `time_col`.

    Validity intervals are `[valid_from, valid_to)` and must not overlap. The struct is null if no
    version matches. Each fact is returned exactly once.
    """
    start, end = F.col("_start"), F.col("_end")
    in_block = (F.col(key) == F.col("_key")) & (
        F.col("_block") == F.shiftright("_number", _BLOCK_BITS)
    )
    join_condition = (
        in_block & (start <= F.col(time_col)) & (end.isNull() | (F.col(time_col) < end))
    )

    numbered_versions = materialize(_number_versions(versions, key, columns))
    max_number = numbered_versions.agg(F.max("_number")).first()[0] or 0
    facts_with_block = facts.withColumn("_block", F.lit(0))
    for bits in reversed(range(_BLOCK_BITS, max_number.bit_length(), _BLOCK_BITS)):
        # Skip block 0: facts that match no other block fall back to it.
        level_df = numbered_versions.withColumn(
            "_number", F.shiftright("_number", bits)
        ).filter(F.col("_number") > 0)
        blocks = level_df.groupBy("_key", "_number").agg(
            F.min(start).alias("_start"), F.max_by(end, start).alias("_end")
        )
        joined_df = join_dimension(
            facts_with_block, blocks, join_condition, "left", broadcast=True
        )
        facts_with_block = joined_df.select(
            *facts.columns, F.zeroifnull("_number").alias("_block")
        )
    return join_dimension(
        facts_with_block, numbered_versions, join_condition, "left", broadcast=True
    ).select(*facts.columns, "version")


def _number_versions(
    versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Drop empty intervals and number each key's versions from 0 by time, reusing existing numbers if present."""
    nonempty_versions = versions.filter("valid_to IS NULL OR valid_from < valid_to")
    if VERSION_NUMBER not in versions.columns:
        projected_df = nonempty_versions.select(
            *dict.fromkeys([key, "valid_from", "valid_to", *columns])
        )
        nonempty_versions = with_running_aggregates(
            projected_df, [key], ["valid_from"], **{VERSION_NUMBER: row_number()}
        )
    return nonempty_versions.select(
        F.col(key).alias("_key"),
        F.col("valid_from").alias("_start"),
        F.col("valid_to").alias("_end"),
        F.struct("valid_from", *columns).alias("version"),
        (F.col(VERSION_NUMBER) - 1).alias("_number"),
    )
