"""Tests for the cursor and ID counter control tables."""

import pytest

from tests.support.builders import at, frame, utc_datetime
from tests.support.results import rows
from tillhouse.operators import cursors
from tillhouse.schemas import (
    FEED_CURSORS_SCHEMA,
    ID_COUNTERS_SCHEMA,
    LOAD_CURSORS_SCHEMA,
)

EARLY, LATE = at("2025-01-01"), at("2025-01-02")


def test_time_cursors_only_move_forward(spark):
    control_df = frame(
        spark,
        LOAD_CURSORS_SCHEMA,
        ("a", EARLY),
        ("b", LATE),
        ("c", None),
        ("d", EARLY),
        ("e", EARLY),
    )
    watermarks = frame(
        spark,
        LOAD_CURSORS_SCHEMA,
        ("a", LATE),
        ("b", EARLY),
        ("c", EARLY),
        ("d", None),
        ("f", None),
    )
    expected = [
        ("a", LATE),
        ("b", LATE),
        ("c", EARLY),
        ("d", EARLY),
        ("e", EARLY),
        ("f", None),
    ]
    assert rows(cursors.advance_time(control_df, watermarks)) == expected


@pytest.mark.parametrize(
    ("guard", "expected"),
    [
        ("version", [("a", 6, EARLY), ("b", 5, EARLY)]),
        ("time", [("a", 5, LATE), ("b", 5, LATE)]),
    ],
)
def test_version_and_time_update_together_when_guard_column_increases(
    spark, guard, expected
):
    control_df = frame(spark, FEED_CURSORS_SCHEMA, ("a", 5, LATE), ("b", 5, EARLY))
    watermarks = frame(spark, FEED_CURSORS_SCHEMA, ("a", 6, EARLY), ("b", 5, LATE))
    assert (
        rows(cursors.advance_version_cursors(control_df, watermarks, guard)) == expected
    )


@pytest.mark.parametrize(
    ("topic", "unread"),
    [("set", [LATE]), ("null", [EARLY, LATE]), ("missing", [EARLY, LATE])],
)
def test_cursor_is_exclusive_and_unset_cursor_selects_all_timestamped_rows(
    spark, topic, unread
):
    cursor = cursors.get_time_cursor(
        frame(spark, LOAD_CURSORS_SCHEMA, ("set", EARLY), ("null", None)), topic
    )
    timestamps = frame(spark, "time timestamp", [None], [EARLY], [LATE])
    assert rows(timestamps.filter(cursors.is_after_cursor("time", cursor))) == list(
        zip(unread)
    )


def test_upsert_counters_overwrites_last_id_even_if_lower(spark):
    counters = frame(spark, ID_COUNTERS_SCHEMA, ("a", 9, EARLY), ("b", None, None))
    last_ids = frame(spark, "topic string, last_id bigint", ("a", 3), ("c", None))
    updated_df = cursors.upsert_counters(
        counters, last_ids, now=utc_datetime("2025-01-02")
    )
    assert rows(updated_df) == [("a", 3, LATE), ("b", None, None), ("c", 0, LATE)]
    assert rows(cursors.with_last_id(updated_df.select("topic"), counters)) == [
        ("a", 9),
        ("b", 0),
        ("c", 0),
    ]
