"""Deduplication by key.

Each task shuffles only its top-ranked row per key, so heavily duplicated keys do not
skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_per_group


def keep_latest(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Nulls sort lowest, and null keys are grouped together."""
    return earliest(df, keys, [F.desc(column) for column in order_by])


def earliest(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row per key by `order_by`. Nulls sort lowest, and null keys are grouped together."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_first_arrivals(
    df: DataFrame, key: str, arrival_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key and all rows with a null key. `arrival_cols` must uniquely identify a row."""
    return earliest(df, [key, null_key_salt(key, arrival_cols)], arrival_cols)


def null_key_salt(key: str, id_cols: Sequence[str]) -> Column:
    """Return a salt that distinguishes rows with a null `key` and is null for all other rows.

    Rows with null keys are not duplicates, and grouping them together would send them all to one task.
    """
    return F.when(F.col(key).isNull(), F.concat_ws("/", *id_cols))


def drop_seen(new_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `new_df` whose integer key is null or absent from `existing_df`.

    Designed for a small `new_df` and a large stored table. Cache `new_df`, as it is read several times.
    Only files overlapping the new key ranges are scanned, so most are skipped when IDs increase over time.
    The semi join runs first because Spark can broadcast `new_df` for it, but not for the anti join.
    """
    non_null_df = new_df.filter(F.col(key).isNotNull())
    # Use one range per digit count (at most 20), so an outlier ID such as 0 does not widen the other ranges.
    key_ranges = (
        non_null_df.groupBy(F.length(F.col(key).cast("string")))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    in_key_range = reduce(
        or_,
        [F.col(key).between(low, high) for _, low, high in key_ranges],
        F.lit(False),
    )
    return exclude_keys(
        new_df,
        existing_df.select(key)
        .filter(in_key_range)
        .join(non_null_df, key, "left_semi"),
        key,
    )


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or absent from `excluded_df`. Null keys bypass the join to avoid skew."""
    non_null_df = df.filter(F.col(key).isNotNull())
    return df.filter(F.col(key).isNull()).unionByName(
        non_null_df.join(excluded_df, key, "left_anti")
    )
