"""Tests for audit edge cases that the sample data rarely covers."""

from datetime import timedelta

from tests.support.builders import at, change, frame, messages, sale
from tests.support.results import rows
from tillhouse.plans import audits, records, staff
from tillhouse.plans.estimates import find_heavy_hitters


def test_finds_offset_gaps_within_between_and_across_blocks(spark):
    def get_timestamp(offset):
        return at("2025-01-01") - timedelta(microseconds=offset)

    offsets = [-3, *range(-1, 255), *range(256, 300), *range(302, 1024), 2**40]
    schema = "msg_timestamp timestamp, msg_partition int, msg_offset bigint"
    topic_df = frame(
        spark,
        schema,
        *[(get_timestamp(offset), 0, offset) for offset in offsets],
        (get_timestamp(0), 1, 300)
    )
    assert rows(audits.find_offset_gaps({"sales": topic_df})) == [
        (
            "sales",
            0,
            first,
            last,
            last - first + 1,
            get_timestamp(first - 1),
            get_timestamp(last + 1),
        )
        for first, last in [(-2, -2), (255, 255), (300, 301), (1024, 2**40 - 1)]
    ]


def test_watermark_loss_includes_sales_exactly_at_delay_threshold(spark):
    sales_df = records.parse_sales(
        messages(spark, sale(1, "2025-01-06 11:30:00"), sale(2), sale(3, None))
    )
    assert rows(audits.estimate_watermark_loss(sales_df, [30, 31])) == [
        (30, 2, 1, 100),
        (31, 2, 0, 0),
    ]


def test_resends_conflict_only_if_their_content_differs(spark):
    duplicates = [sale(1), sale(1, ingestion_time=None, note="again")]
    conflicting = [sale(2, sales_amount=None), sale(2), sale(2, sales_amount=None)]
    sales_df = records.parse_sales(
        messages(spark, *duplicates, *conflicting, sale(None), sale(None, quantity=9))
    )
    assert rows(audits.find_conflicting_resends(sales_df)) == [
        (2, 3, 2, None, None, True)
    ]


def test_inconsistent_changes_report_first_matching_problem(spark):
    events = [
        change("U", 1),
        change("I", 2),
        change("U", 3),
        change("D", 4, salary=1),
        change("D", 5),
        change("I", 6),
    ]
    problems_df = staff.find_inconsistent_changes(
        records.parse_employee_changes(messages(spark, *events))
    )
    assert rows(problems_df.selectExpr("day(event_time)", "problem")) == [
        (1, "missing_insert"),
        (2, "repeated_insert"),
        (3, "no_change"),
        (4, "broken_chain"),
        (5, "missing_insert"),
    ]


def test_payload_profile_distinguishes_values_that_parse_to_null(spark):
    messages_df = messages(
        spark,
        {"amount": 1},
        {"amount": 1.5},
        {"amount": "one"},
        {"amount": None, "tip": []},
        {},
        None,
    )
    assert rows(
        audits.profile_payload_fields({"sales": messages_df}),
        "field",
        "sent_as",
        "messages",
    ) == [
        ("amount", "null", 1),
        ("amount", "number", 2),
        ("amount", "string", 1),
        ("tip", "array", 1),
    ]


def test_heavy_hitter_threshold_is_one_percent_of_rows_including_null_keys(spark):
    sellers_df = frame(spark, "employee_id bigint", [1], [1], [2], *[[None]] * 197)
    assert rows(find_heavy_hitters(sellers_df, ["employee_id"])) == [
        ("employee_id", 1, 2)
    ]
