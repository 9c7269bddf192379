"""Tests for upserts and change feeds."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.builders import at, frame
from tests.support.results import rows
from tillhouse.operators import change_feed
from tillhouse.operators.change_feed import DELETE, INSERT, POSTIMAGE, PREIMAGE
from tillhouse.operators.merge import upsert, upsert_changes

TABLE_SCHEMA = "key int, amount int"
FEED_SCHEMA = f"{TABLE_SCHEMA}, change_type string, commit_version bigint"


@pytest.fixture
def target(spark):
    return frame(
        spark, TABLE_SCHEMA, (None, 5), (1, 10), (1, 11), (2, 20), (3, 30), (3, 30)
    )


@pytest.fixture
def source(spark):
    return frame(spark, TABLE_SCHEMA, (None, 6), (1, None), (2, 20), (4, 40))


def test_upsert_overwrites_all_matches_even_with_null_and_never_matches_null_keys(
    target, source
):
    expected = [
        (None, 5),
        (None, 6),
        (1, None),
        (1, None),
        (2, 20),
        (3, 30),
        (3, 30),
        (4, 40),
    ]
    assert rows(upsert(target, source, ["key"])) == expected


def test_upsert_preserves_columns_missing_from_source(spark):
    target_df = frame(spark, f"{TABLE_SCHEMA}, note string", (1, 10, "kept"))
    assert rows(
        upsert(target_df, frame(spark, TABLE_SCHEMA, (1, 11), (2, 20)), ["key"])
    ) == [(1, 11, "kept"), (2, 20, None)]


def test_upsert_rejects_duplicate_source_keys(spark, target):
    with pytest.raises(SparkRuntimeException, match="repeats the key"):
        upsert(target, frame(spark, TABLE_SCHEMA, (1, 1), (1, 2)), ["key"]).collect()


def test_upsert_change_feed_omits_unchanged_rows_and_reproduces_merged_table(
    target, source
):
    changes = upsert_changes(target, source, ["key"], version=7)
    assert rows(changes.drop("commit_timestamp")) == [
        (None, 6, INSERT, 7),
        (1, None, POSTIMAGE, 7),
        (1, None, POSTIMAGE, 7),
        (1, 10, PREIMAGE, 7),
        (1, 11, PREIMAGE, 7),
        (4, 40, INSERT, 7),
    ]
    assert rows(change_feed.apply_changes(target, changes)) == rows(
        upsert(target, source, ["key"])
    )


def test_diff_snapshots_uses_null_safe_equality(spark):
    old_df = frame(spark, TABLE_SCHEMA, (1, None), (2, None), (3, 30))
    new_df = frame(spark, TABLE_SCHEMA, (1, None), (2, 20), (4, 40))
    changes = change_feed.diff_snapshots(old_df, new_df, ["key"], version=1)
    assert rows(changes, "key", "change_type") == [
        (2, POSTIMAGE),
        (2, PREIMAGE),
        (3, DELETE),
        (4, INSERT),
    ]
    assert rows(
        change_feed.diff_snapshots(old_df, new_df, ["key"], 1, ignore=["amount"]), "key"
    ) == [(3,), (4,)]


@pytest.fixture
def feed(spark):
    changes = [
        (1, 70, INSERT, 1),
        (2, 5, INSERT, 1),
        (1, 70, PREIMAGE, 2),
        (1, 90, POSTIMAGE, 2),
        (1, 90, DELETE, 4),
    ]
    return frame(spark, FEED_SCHEMA, *changes, (9, 9, "unknown", 4)).withColumn(
        "commit_timestamp", F.lit(at("2025-01-01"))
    )


@pytest.mark.parametrize(
    ("version", "expected"), [(0, []), (3, [(1, 90), (2, 5)]), (None, [(2, 5)])]
)
def test_replay_feed_reconstructs_snapshot_at_any_version(feed, version, expected):
    assert rows(change_feed.replay_feed(feed, ["key", "amount"], version)) == expected


def test_replay_feed_restores_heavily_duplicated_row(spark):
    change_type = F.when(F.col("id") < 3, DELETE).otherwise(INSERT).alias("change_type")
    assert (
        change_feed.replay_feed(
            spark.range(25_007).select(F.lit(1).alias("key"), change_type), ["key"]
        ).count()
        == 25_001
    )


def test_signed_measure_optionally_excludes_deletes(feed):
    sums = [
        F.sum(change_feed.signed_measure(F.col("amount"), include_deletes))
        for include_deletes in (True, False)
    ]
    assert rows(feed.agg(*sums)) == [(5, 95)]


def test_commit_history_tracks_row_counts(feed):
    history = change_feed.build_commit_history(feed).drop("commit_timestamp")
    assert rows(history) == [(1, 2, 0, 0, 2), (2, 0, 1, 0, 2), (4, 0, 0, 1, 1)]
    assert [
        change_feed.last_version(df) for df in (feed, change_feed.read_changes(feed, 4))
    ] == [4, 0]
