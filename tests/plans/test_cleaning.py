"""Tests for the validation rule sets. Each case overrides one field of a valid record."""

from tests.support.builders import expense, messages, region, sale
from tests.support.results import column, rows
from tillhouse.plans import cleaning, records

# Each case is (field overrides, violated streaming rule, batch load verdict).
SALE_CASES = [
    ({}, None, None),
    ({"event_time": None}, None, None),
    ({"sales_id": None}, "sales_id", "bad"),
    ({"employee_id": None}, "employee_id", "bad"),
    ({"region_id": None}, "region_id", "bad"),
    ({"product_id": None}, None, "bad"),
    ({"quantity": None}, "quantity", "empty"),
    ({"quantity": 0}, None, "empty"),
    ({"quantity": -1}, None, "bad"),
    ({"sales_amount": None}, "amount", "empty"),
    ({"sales_amount": 0}, None, "empty"),
    ({"sales_amount": -1}, "amount", "bad"),
]
EXPENSE_CASES = [
    ({"expense_id": None}, None, None),
    ({"expense_type": ""}, None, None),
    ({"employee_id": None}, "employee_id", None),
    ({"region_id": None}, "region_id", None),
    ({"expense_type": None}, "expense_type", None),
    ({"expense_amount": None}, "expense_amount", "empty"),
    ({"expense_amount": 0}, None, "empty"),
    ({"expense_amount": -1}, "expense_amount", "bad"),
]


def assert_routed(cases, parsed_df, rules, get_loadable, get_rejected):
    violations = {offset: [rule] for offset, (_, rule, _) in enumerate(cases) if rule}
    verdicts = {
        offset: verdict for offset, (_, _, verdict) in enumerate(cases) if verdict
    }
    assert (
        dict(rows(rules.quarantined(parsed_df), "msg_offset", "reasons")) == violations
    )
    assert dict(rows(get_rejected(parsed_df), "msg_offset", "verdict")) == verdicts
    assert column(rules.valid(parsed_df), "msg_offset") == sorted(
        range(len(cases)) - violations.keys()
    )
    assert column(get_loadable(parsed_df), "msg_offset") == sorted(
        range(len(cases)) - verdicts.keys()
    )


def test_each_sale_is_either_accepted_or_rejected(spark):
    sales_df = records.parse_sales(
        messages(
            spark, *[sale(index) | case[0] for index, case in enumerate(SALE_CASES)]
        )
    )
    assert_routed(
        SALE_CASES,
        sales_df,
        cleaning.SALE_RULES,
        cleaning.loadable_sales,
        cleaning.rejected_sales,
    )


def test_each_expense_is_either_accepted_or_rejected(spark):
    expenses_df = records.parse_expenses(
        messages(spark, *[expense(1) | case[0] for case in EXPENSE_CASES])
    )
    assert_routed(
        EXPENSE_CASES,
        expenses_df,
        cleaning.EXPENSE_RULES,
        cleaning.loadable_expenses,
        cleaning.rejected_expenses,
    )


def test_unparseable_message_lists_all_rule_violations_in_order(spark):
    quarantined_df = cleaning.SALE_RULES.quarantined(
        records.parse_sales(messages(spark, None))
    )
    assert column(quarantined_df, "reasons") == [
        ["sales_id", "employee_id", "region_id", "quantity", "amount"]
    ]


def test_sales_are_deduplicated_to_first_record_before_validation(spark):
    messages_df = messages(
        spark, sale(1, region_id=None), sale(1), sale(2), sale(2, sales_amount=5)
    )
    assert rows(
        cleaning.clean_sales(records.parse_sales(messages_df)), "sales_id", "amount"
    ) == [(2, 100)]


def test_current_regions_use_latest_name_even_if_null(spark):
    messages_df = messages(
        spark,
        region(1, "Old"),
        region(2, "Two"),
        region(1, "New"),
        region(2, None),
        region(None, "None"),
    )
    current_df = cleaning.get_current_regions(records.parse_regions(messages_df))
    assert rows(current_df, "region_id", "region_name") == [(1, "New"), (2, None)]
