"""Tests for running aggregates against native Spark window functions over entire groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.results import column, rows
from tillhouse.operators import ordered
from tillhouse.session import SHUFFLE_PARTITIONS_SETTING, overridden


@pytest.fixture
def readings(spark):
    """Return a skewed DataFrame (50% key 0, 10% null key) with long runs of null values."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 37)
    return spark.range(2000).select(
        key.alias("key"),
        "id",
        F.when(row_id % 900 < 200, F.hash(row_id)).alias("value"),
    )


@pytest.mark.parametrize("slices", [1, 23])
@pytest.mark.parametrize("keys", [["key"], []])
def test_partitioned_running_aggregates_match_native_window(
    spark, readings, keys, slices
):
    value, order = F.col("value"), F.desc("id")
    with overridden(spark, {SHUFFLE_PARTITIONS_SETTING: str(slices)}):
        aggregated_df = ordered.with_running_aggregates(
            readings,
            keys,
            [order],
            number=ordered.row_number(),
            total=ordered.running_sum(value),
            peak=ordered.running_max(value, inclusive=False),
            last=ordered.running_last(value),
            previous=ordered.previous_row("id"),
        )
    window = Window.partitionBy(*keys).orderBy(order)
    expected = readings.select(
        "id",
        F.row_number().over(window),
        F.zeroifnull(F.sum(value).over(window)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last(value, ignorenulls=True).over(window),
        F.lag("id").over(window),
    )
    actual = aggregated_df.select(
        "id", "number", "total", "peak", "last", F.col("previous.id").alias("previous")
    )
    assert rows(actual) == rows(expected)


def test_hot_key_is_split_across_partitions(readings):
    numbered_df = ordered.with_running_aggregates(
        readings, ["key"], ["id"], number=ordered.row_number()
    )
    assert (
        max(column(numbered_df.groupBy(F.spark_partition_id()).count(), "count"))
        < readings.count() / 4
    )


def test_empty_input_returns_no_rows(readings):
    assert (
        rows(
            ordered.with_running_aggregates(
                readings.limit(0), ["key"], ["id"], number=ordered.row_number()
            )
        )
        == []
    )
