"""Spark SQL expression helpers that scale to very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per inner-loop element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. The stride doubles on each pass, so the cost is O(n log n)."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan_array(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(
            levels, F.transform(array, lambda _, i: F.get(array, i)), scan_level
        )

    return let(values, scan_array)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans in a text of `length`. Gaps may be empty."""
    return F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.struct(
            F.zeroifnull(F.get(spans, i - 1)["end"]).alias("start"),
            F.coalesce(F.get(spans, i)["start"], length).alias("end"),
        ),
    )
