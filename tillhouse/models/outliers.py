"""Detection of mistyped expense amounts by iterative sigma clipping, so that large errors do not mask smaller ones.

The retained amounts of each expense type always form a contiguous range. Each pass therefore updates only one
summary row per type, and scans the distinct amounts and their counts instead of the individual expenses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.schemas import MESSAGE_POSITION_COLUMNS
from tillhouse.session import materialize

_TYPE, _AMOUNT = "expense_type", "expense_amount"


def find_clipped_outliers(
    expenses: DataFrame, num_stddevs: int = 3, max_passes: int = 20
) -> DataFrame:
    """Return the expenses removed by sigma clipping, with the pass that removed each as `removed_in_round`.

    Each pass removes the amounts that are strictly more than `num_stddevs` population standard deviations
    from the mean of the remaining amounts of their type. Clipping stops when a pass removes nothing.
    """
    normalized = materialize(
        expenses.select(
            *MESSAGE_POSITION_COLUMNS,
            "expense_id",
            normalize_label(_TYPE).alias(_TYPE),
            _AMOUNT,
        )
    )
    amount_counts = materialize(
        normalized.groupBy(_TYPE, _AMOUNT).agg(F.count("*").alias("copies"))
    )
    amount = F.col(_AMOUNT)

    stats_by_pass = [materialize(_compute_type_stats(amount_counts, amount_counts))]
    maybe_broadcast = broadcast_if_small(stats_by_pass[0])
    while len(stats_by_pass) <= max_passes:
        unconverged = stats_by_pass[-1].filter(
            _is_outlier(F.col("low"), num_stddevs)
            | _is_outlier(F.col("high"), num_stddevs)
        )
        if unconverged.isEmpty():
            break
        remaining = amount_counts.join(maybe_broadcast(unconverged), _TYPE).filter(
            amount.between(F.col("low"), F.col("high"))
        )
        stats_by_pass.append(
            materialize(
                _compute_type_stats(
                    amount_counts, remaining.filter(~_is_outlier(amount, num_stddevs))
                )
            )
        )

    ranges = [
        stats.select(
            _TYPE,
            F.struct(F.lit(pass_number).alias("number"), "low", "high").alias("kept"),
        )
        for pass_number, stats in enumerate(stats_by_pass)
    ]
    ranges_by_type = (
        reduce(DataFrame.union, ranges)
        .groupBy(_TYPE)
        .agg(F.collect_list("kept").alias("ranges"))
    )
    excluding_ranges = F.filter(
        "ranges", lambda bounds: ~amount.between(bounds["low"], bounds["high"])
    )
    return (
        join_dimension(normalized, ranges_by_type, _TYPE, broadcast=True)
        .select(
            *normalized.columns,
            F.array_min(excluding_ranges)["number"].alias("removed_in_round"),
        )
        .dropna(subset=["removed_in_round"])
    )


def _compute_type_stats(amount_counts: DataFrame, inliers: DataFrame) -> DataFrame:
    """Compute the range of `inliers` per type, and the sums needed for the mean and variance within that range.

    Amounts are shifted by the minimum before summing, to preserve precision for large amounts with a small spread.
    """
    ranges = inliers.groupBy(_TYPE).agg(
        F.min(_AMOUNT).alias("low"), F.max(_AMOUNT).alias("high")
    )
    in_range = join_dimension(amount_counts, ranges, _TYPE).filter(
        F.col(_AMOUNT).between(F.col("low"), F.col("high"))
    )
    shifted = _excess_over_min(F.col(_AMOUNT))
    frequency = F.col("copies")
    return in_range.groupBy(_TYPE, "low", "high").agg(
        F.sum(frequency).alias("count"),
        F.sum(shifted * frequency).alias("sum"),
        F.try_sum(F.try_multiply(shifted * shifted, frequency)).alias("squares"),
        F.sum(F.pow(shifted, 2) * frequency).alias("rough_squares"),
    )


def _excess_over_min(amount: Column) -> Column:
    return amount.cast("decimal(19, 0)") - F.col("low")


def _is_outlier(amount: Column, num_stddevs: int) -> Column:
    """Check whether (n*x - sum)^2 > num_stddevs^2 * (n*squares - sum^2).

    An amount can fall exactly on the threshold (e.g. one value alongside nine identical ones), so this uses exact
    integer arithmetic. It falls back to floating point only when the values would exceed 38 digits.
    """
    count, total, sum_squares, approx_sum_squares = map(
        F.col, ("count", "sum", "squares", "rough_squares")
    )
    scaled_deviation = _excess_over_min(amount) * count - total
    exact_check = (
        scaled_deviation * scaled_deviation
        > (count * sum_squares - total * total) * num_stddevs**2
    )
    approx_check = (
        F.pow(scaled_deviation, 2)
        > (count * approx_sum_squares - F.pow(total, 2)) * num_stddevs**2
    )
    fits_decimal = (
        F.greatest(
            F.pow(scaled_deviation, 2), count * approx_sum_squares * num_stddevs**2
        )
        < 1e37
    )
    return (
        F.when(F.col("low") == F.col("high"), False)
        .when(fits_decimal, exact_check)
        .otherwise(approx_check)
    )
