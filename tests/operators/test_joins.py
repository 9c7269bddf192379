"""Tests for lookup joins and their physical plans."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.results import rows
from tests.support.sessions import get_executed_plan
from tillhouse.operators import joins
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.merge import upsert
from tillhouse.session import overridden


@pytest.fixture
def everything_is_large(spark):
    """Disable auto-broadcast and lower the AQE thresholds so that small tables are planned like large ones."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, thresholds):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_dimension_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, width, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 5000)
    dimension = spark.range(10).withColumn(
        "details", F.struct(F.lit("x" * width).alias("name"))
    )
    plan = get_executed_plan(
        joins.join_dimension(spark.range(100), dimension, "id", broadcast=True)
    )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_even_when_dimension_is_grouped_by_join_key(skewed, how):
    assert "skew=true" in get_executed_plan(
        joins.join_dimension(skewed, skewed.groupBy("key").count(), "key", how)
    )


@pytest.mark.usefixtures("everything_is_large")
def test_upsert_uses_skew_join_for_hot_key(spark, skewed):
    source = spark.range(2000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert "skew=true" in get_executed_plan(upsert(skewed, source, ["key"]))


@pytest.mark.usefixtures("everything_is_large")
def test_as_of_join_uses_skew_join_for_hot_key_with_single_version(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    bounds = {
        "valid_from": F.timestamp_seconds(F.lit(0)),
        "valid_to": F.timestamp_seconds(F.lit(9)),
    }
    versions = spark.range(1000).withColumnRenamed("id", "key").withColumns(bounds)
    facts = skewed.withColumn("time", F.timestamp_seconds(F.col("value") % 20))
    assert "skew=true" in get_executed_plan(
        join_as_of(facts, versions, "key", "time", [])
    )


def test_join_totals_fills_unmatched_side_with_zero(spark):
    sales = frame(spark, "key int, sold int", (1, 5), (2, 6))
    expenses = frame(spark, "key int, spent int", (2, 1), (3, 2))
    assert rows(joins.join_totals(sales, expenses, ["key"], ["sold", "spent"])) == [
        (2, 6, 1)
    ]
    assert rows(
        joins.join_totals(sales, expenses, ["key"], ["sold", "spent"], "full")
    ) == [(1, 5, 0), (2, 6, 1), (3, 0, 2)]


def test_union_with_label_matches_columns_by_name(spark):
    dfs_by_label = {
        "one": frame(spark, "a int, b int", (1, 2)),
        "two": frame(spark, "b int, a int", (2, 1)),
    }
    assert rows(joins.union_with_label(dfs_by_label, "part")) == [
        ("one", 1, 2),
        ("two", 1, 2),
    ]
