"""Skew-resistant running aggregates over ordered rows.

A window sends all rows for a key to one task, or the whole table if there is no key. Instead,
`with_running_aggregates` range-partitions rows into even slices, which may split a key, and windows each slice.
Only a slice's first key can start in an earlier slice, so one carryover value per slice gives exact results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize, get_shuffle_partitions

_SLICE = "_slice"
_GROUP = "_group"
_RANK = "_rank"
_CARRY = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's rows, including the current row if `inclusive` is set.

    `aggregate` reduces many values; `combine` merges an earlier and a later result. Both must ignore nulls.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that defaults to 0."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(value, F.max, F.greatest, inclusive)


def running_last(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Define a forward fill of the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        inclusive,
    )


def row_number() -> RunningAggregate:
    """Define a 1-based row number within each group, as a bigint."""
    return running_sum(F.lit(1))


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Define a one-row lag of `columns` as a struct, null for the first row of each group."""
    return running_last(F.struct(*columns), inclusive=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate per measure, ordered by `order_by` within each key (globally if no keys).

    Rows that tie on `order_by` cannot be split across slices, so the ordering should have few ties.
    The sliced rows are eagerly materialized to shared storage.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(num_slices, *keys, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .repartitionById(num_slices, _SLICE)
        .withColumns(
            {
                _GROUP: F.struct(*keys),
                _RANK: F.row_number().over(slice_window),
                **{
                    name: measure.aggregate(measure.value).over(preceding_window)
                    for name, measure in measures.items()
                },
            }
        )
    )
    result_cols = []
    for name, measure in measures.items():
        preceding_agg = measure.combine(F.col(_CARRY)[name], F.col(name))
        result_cols.append(
            (
                measure.combine(preceding_agg, measure.value)
                if measure.inclusive
                else preceding_agg
            ).alias(name)
        )
    # Safe to broadcast: one row per slice, bounded by the shuffle partition count regardless of data size.
    carryover_df = F.broadcast(_compute_slice_carryover(sliced_df, measures))
    return sliced_df.join(carryover_df, [_SLICE, _GROUP], "left").select(
        *df.columns, *result_cols
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For the first group in each slice, compute its aggregates over all preceding slices."""
    partial_aggs = F.struct(
        *[
            measure.combine(F.col(name), measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    slice_boundaries = sliced_df.groupBy(_SLICE).agg(
        F.min(_GROUP).alias("first_group"),
        F.max(_GROUP).alias("last_group"),
        F.max_by(partial_aggs, F.struct(_GROUP, _RANK)).alias("handed_on"),
    )
    slice_start = F.struct(
        F.col("first_group").alias(_GROUP),
        F.lit(False).alias("closes"),
        F.lit(None).alias("handed_on"),
    )
    slice_end = F.struct(
        F.col("last_group").alias(_GROUP), F.lit(True).alias("closes"), "handed_on"
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE, "closes")
    carryover_cols = [
        measure.aggregate(F.col("handed_on")[name]).over(cross_slice_window).alias(name)
        for name, measure in measures.items()
    ]
    return (
        slice_boundaries.select(_SLICE, F.inline(F.array(slice_start, slice_end)))
        .withColumn(_CARRY, F.struct(*carryover_cols))
        .filter(~F.col("closes"))
        .select(_SLICE, _GROUP, _CARRY)
    )
