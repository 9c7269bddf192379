"""Join-based upserts with SQL MERGE semantics.

A full outer join would do it in one step, but Spark can neither broadcast either side nor split its
skewed partitions. Using a left join for updates and an anti join for inserts allows both optimisations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.change_feed import build_change_rows
from tillhouse.operators.joins import join_dimension


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source` into `target`, updating rows that match on `keys` and inserting the rest.

    Source columns overwrite target values, even with null. Other columns keep their values, or are null
    in inserted rows. Keys containing a null never match. Duplicate source keys raise an error.
    """
    return _build_merge_pairs(target, source, keys).select("after.*")


def upsert_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Return the change feed for an `upsert`, omitting no-op updates."""
    pairs = _build_merge_pairs(target, source, keys)
    return build_change_rows(
        pairs.filter(~F.col("before").eqNullSafe(F.col("after"))), version
    )


def _build_merge_pairs(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `before` (null for inserts) and `after` structs for each row of the merged table."""
    keys = list(keys)
    target_row = F.struct(*target.columns)
    source_row = F.col("_offered")
    packed_source = _pack_unique_source_rows(source, keys)

    def build_merged_row(fallback: Callable[[str], Column]) -> Column:
        return F.struct(
            *[
                (
                    source_row[field.name]
                    if field.name in source.columns
                    else fallback(field.name)
                )
                .cast(field.dataType)
                .alias(field.name)
                for field in target.schema
            ]
        )

    existing_df = join_dimension(target, packed_source, keys, "left").select(
        target_row.alias("before"),
        F.when(source_row.isNotNull(), build_merged_row(F.col))
        .otherwise(target_row)
        .alias("after"),
    )
    inserted_df = packed_source.join(
        target.select(*keys).distinct(), keys, "left_anti"
    ).select(
        F.lit(None).alias("before"),
        build_merged_row(lambda _: F.lit(None)).alias("after"),
    )
    return existing_df.unionByName(inserted_df)


def _pack_unique_source_rows(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and the full row as an `_offered` struct. Duplicate keys fail at execution time."""
    error_message = F.concat(
        F.lit("The merge source repeats the key "), F.to_json(F.struct(*keys))
    )
    row = F.when(F.count("*") == 1, F.first(F.struct(*source.columns))).otherwise(
        F.raise_error(error_message)
    )
    return source.groupBy(*keys).agg(row.alias("_offered"))
