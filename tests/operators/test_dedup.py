"""Tests for deduplication by key and top-k ranking."""

from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.results import column, rows
from tests.support.sessions import get_executed_plan
from tillhouse.operators import dedup, ranking


def test_nulls_sort_lowest_and_null_keys_form_one_group(spark):
    df = frame(
        spark, "key int, time int", (1, None), (1, 5), (1, 3), (None, 1), (None, 2)
    )
    assert rows(dedup.keep_latest(df, ["key"], ["time"])) == [(None, 2), (1, 5)]
    assert rows(dedup.earliest(df, ["key"], ["time"])) == [(None, 1), (1, None)]


def test_keep_first_arrivals_does_not_deduplicate_null_keys(spark):
    df = frame(spark, "key int, offset int", (1, 2), (1, 1), (None, 3), (None, 4))
    assert rows(dedup.keep_first_arrivals(df, "key", ["offset"])) == [
        (None, 3),
        (None, 4),
        (1, 1),
    ]


def test_duplicates_are_pruned_before_shuffle(spark):
    duplicates = spark.range(1000).withColumn("key", F.col("id") % 2)
    pre_shuffle_plan = get_executed_plan(
        dedup.keep_first_arrivals(duplicates, "key", ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_drop_seen_removes_only_existing_keys(spark):
    seen_df = frame(spark, "key int", [None], [1], [1], [9])
    assert column(
        dedup.drop_seen(frame(spark, "key int", [None], [1], [2]), seen_df, "key"),
        "key",
    ) == [None, 2]
    assert column(
        dedup.drop_seen(frame(spark, "key int", [None]), seen_df, "key"), "key"
    ) == [None]


def test_outlier_key_does_not_widen_pushed_down_range_filters(spark, tmp_path):
    spark.range(5000).write.parquet(str(tmp_path / "seen"))
    incoming_df = frame(spark, "id bigint", [0], [4999], [5000])
    unseen_df = dedup.drop_seen(
        incoming_df, spark.read.parquet(str(tmp_path / "seen")), "id"
    )
    assert column(unseen_df, "id") == [5000]
    assert (
        "And(GreaterThanOrEqual(id,4999),LessThanOrEqual(id,5000))"
        in get_executed_plan(unseen_df)
    )


def test_top_per_group_keeps_all_rows_of_groups_smaller_than_limit(spark):
    scores = frame(spark, "team int, score int", (1, 5), (1, 9), (1, 7), (2, 1))
    top_scores = ranking.top_per_group(scores, ["team"], [F.desc("score")], 2, "place")
    assert rows(top_scores) == [(1, 7, 2), (1, 9, 1), (2, 1, 1)]


def test_top_n_ranks_in_descending_order_starting_at_one(spark):
    assert rows(ranking.top_n(spark.range(100), ["id"], 3)) == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]
    assert rows(ranking.top_n(spark.range(0), ["id"], 3)) == []
