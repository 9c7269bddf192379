"""Tests for the as-of join against a brute-force scan of all versions."""

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, frame
from tests.support.results import sort_rows, rows
from tillhouse.operators.as_of import join_as_of

ONE_MICROSECOND = timedelta(microseconds=1)


def run_as_of_join(spark, facts, versions):
    joined_df = join_as_of(
        frame(spark, "key bigint, time timestamp", *facts),
        frame(
            spark,
            "key bigint, valid_from timestamp, valid_to timestamp, grade int",
            *versions,
        ),
        "key",
        "time",
        ["grade"],
    )
    return rows(joined_df.select("key", "time", "version.grade"))


def test_valid_from_is_inclusive_and_valid_to_is_exclusive(spark):
    hired_at = at("2025-01-01")
    promoted_at = at("2025-01-05")
    left_at = at("2025-01-09")
    versions = [
        (1, hired_at, promoted_at, 10),
        (1, promoted_at, left_at, 20),
        (2, hired_at, None, 30),
        (None, hired_at, None, 40),
    ]
    expected = [
        (None, left_at, None),
        (1, None, None),
        (1, hired_at - ONE_MICROSECOND, None),
        (1, promoted_at - ONE_MICROSECOND, 10),
        (1, promoted_at, 20),
        (1, promoted_at, 20),
        (1, left_at, None),
        (2, at("9999-12-31"), 30),
        (3, left_at, None),
    ]
    assert run_as_of_join(spark, [row[:2] for row in expected], versions) == expected


@pytest.mark.parametrize("origin", ["1965-01-01", "2025-01-01"])
def test_matches_variable_length_intervals_with_gaps(spark, origin):
    rng = Random(0)
    versions, facts = [], []
    for key, count in enumerate([1, 40, 45, 400]):
        durations = [
            ONE_MICROSECOND * int(2 ** rng.uniform(0, 46)) for _ in range(count)
        ]
        boundaries = list(accumulate(durations, initial=at(origin)))
        intervals = enumerate(pairwise([*boundaries, None] if key % 2 else boundaries))
        versions += [
            (key, start, end, grade)
            for grade, (start, end) in intervals
            if rng.random() < 0.8
        ]
        facts += [
            (key, boundary + ONE_MICROSECOND * offset)
            for boundary in boundaries
            for offset in (-1, 0, 1, 10**6)
        ]

    def lookup_grade(key, time):
        candidates = [
            (end, grade)
            for version_key, start, end, grade in versions
            if version_key == key and start <= time
        ]
        return next(
            (grade for end, grade in candidates if end is None or time < end), None
        )

    assert run_as_of_join(spark, facts, versions) == sort_rows(
        (*fact, lookup_grade(*fact)) for fact in facts
    )


def test_scales_to_hot_key_with_many_versions_and_facts_in_one_second(spark):
    # An all-pairs join would need 90 billion comparisons.
    facts = spark.range(300_000).select(
        F.lit(1).alias("key"), "id", F.timestamp_micros("id").alias("time")
    )
    versions = facts.select(
        "key",
        "id",
        F.col("time").alias("valid_from"),
        F.timestamp_micros(F.col("id") + 1).alias("valid_to"),
    )
    joined_df = join_as_of(facts, versions, "key", "time", ["id"])
    assert rows(joined_df.groupBy(F.col("version.id") == F.col("id")).count()) == [
        (True, 300_000)
    ]


def test_supports_descending_non_contiguous_version_numbers(spark):
    intervals = (
        spark.range(2000)
        .filter("id % 7 > 0")
        .selectExpr("1 AS key", "id AS valid_from", "id + 1 AS valid_to")
    )
    facts = spark.range(-1, 2002).selectExpr("1 AS key", "id AS time")
    joined_df = join_as_of(
        facts,
        intervals.selectExpr("*", "2001 - valid_from AS version_no"),
        "key",
        "time",
        [],
    )
    expected = [
        (time, time if 0 <= time < 2000 and time % 7 else None)
        for time in range(-1, 2002)
    ]
    assert rows(joined_df.select("time", "version.valid_from")) == expected
