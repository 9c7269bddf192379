"""Helpers for dimension lookups, aggregate joins and labelled unions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTE_LIMIT = 64 * 2**20

# Fixed bytes Spark reserves per field in a row, excluding the contents of strings, arrays and structs.
_FIELD_BYTES = 8


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a static dimension with few rows per key.

    By default, Spark chooses the join strategy from its size statistics. With `broadcast`, the dimension
    is scanned to estimate its size and broadcast if it is within `BROADCAST_BYTE_LIMIT`. If the join
    shuffles, adaptive query execution can split skewed partitions across tasks.
    """
    prepare = broadcast_if_small(dimension) if broadcast else _reset_partitioning
    return df.join(prepare(dimension), on, how)


def broadcast_if_small(largest_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Scan `largest_df` to estimate its size; return a function that prepares dimensions up to that size for a join."""
    row_bytes = sum(
        _estimate_bytes(largest_df[field.name], field.dataType)
        for field in largest_df.schema
    )
    total_bytes = largest_df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast if total_bytes <= BROADCAST_BYTE_LIMIT else _reset_partitioning


def join_totals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join two aggregates and fill null `totals` with 0, including those left unmatched by an outer join."""
    return left.join(right, list(keys), how).fillna(0, list(totals))


def union_with_label(named_dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `label` column with each DataFrame's name."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias(label), "*") for name, df in named_dfs.items()],
    )


def _reset_partitioning(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to hide their partitioning from the planner.

    Spark only splits a skewed join if both sides come directly from a shuffle. A dimension just grouped
    by the join key would otherwise not be reshuffled, leaving a hot key in a single task.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case ArrayType() | MapType():
            content_bytes = F.octet_length(F.to_json(value))
        case StructType():
            content_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType) for field in kind
            )
        case _:
            return F.lit(_FIELD_BYTES)
    return F.zeroifnull(content_bytes) + _FIELD_BYTES
