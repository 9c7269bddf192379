"""Tests for the three employee history variants and payroll. Dates are given as days of January."""

from datetime import date

import pytest

from tests.support.builders import change, frame, jan_date, messages
from tests.support.results import column, rows
from tillhouse import catalog, schemas
from tillhouse.operators.history import get_current_rows
from tillhouse.plans import payroll, records, staff

CURRENT = (True, False)
ENDED = (False, False)
DELETED = (False, True)


def changes(spark, *payloads):
    return records.parse_employee_changes(messages(spark, *payloads))


def make_employee_changes(spark, steps):
    """Build CDC events from shorthand: `I1 U5` is an insert on the 1st, then an update on the 5th."""
    return changes(spark, *[change(step[0], int(step[1:])) for step in steps.split()])


def spans(history_df):
    versions = rows(history_df, "start_date", "end_date", "is_current", "is_deleted")
    return [
        (start.day, end and end.day, tuple(flags)) for start, end, *flags in versions
    ]


@pytest.fixture
def no_history(warehouse):
    return warehouse.read(catalog.COLLAPSED_HISTORY).drop("shelf")


@pytest.mark.parametrize(
    ("steps", "full", "collapsed"),
    [
        ("U5 I1", [(1, 5, ENDED), (5, None, CURRENT)], [(5, None, CURRENT)]),
        ("I1 D9", [(1, 9, DELETED)], []),
        ("D9", [], []),
        ("I1 D3 I7", [(1, 3, DELETED), (7, None, CURRENT)], [(7, None, CURRENT)]),
        ("I1 U4 D4", [(1, 4, DELETED)], []),
        ("I1 I1 u5", [(1, None, CURRENT)], []),
    ],
)
def test_full_history_keeps_versions_that_collapsed_history_skips(
    spark, no_history, steps, full, collapsed
):
    assert spans(staff.employee_history(make_employee_changes(spark, steps))) == full
    assert (
        spans(
            staff.apply_latest_changes(no_history, make_employee_changes(spark, steps))
        )
        == collapsed
    )


def test_roster_matches_current_history_rows(spark):
    rehire_events = [change("I", 7, salary=2), change("D", 3), change("I", 1, salary=1)]
    changes_df = changes(
        spark,
        *rehire_events,
        change("D", 2, employee_id=8),
        change("U", 1, employee_id=8),
    )
    roster_df = staff.build_roster(changes_df)
    assert rows(roster_df, "employee_id", "salary") == [(7, 2)]
    assert rows(
        get_current_rows(staff.employee_history(changes_df)), *roster_df.columns
    ) == rows(roster_df)


def test_load_applies_inserts_then_updates_then_deletes_regardless_of_event_time(
    spark, no_history
):
    history_df = staff.apply_changes_by_operation(
        no_history, make_employee_changes(spark, "D2 U3 U4 I8")
    )
    assert spans(history_df) == [(4, 2, DELETED), (8, 4, ENDED)]
    assert set(column(history_df, "employee_name")) == {"Ana O'neil"}


def test_surrogate_keys_are_unique_when_offsets_are_too_large_to_pack(spark):
    offset_expr = "element_at(array(0, -1, 4611686018427387904, 4611686018427387905), day(event_time))"
    changes_df = make_employee_changes(spark, "I1 U2 U3 U4").selectExpr(
        "* EXCEPT (msg_offset)", f"{offset_expr} AS msg_offset"
    )
    assert (
        len(set(column(staff.employee_history(changes_df), "employee_sk")) - {None})
        == 4
    )


def test_payroll_truncates_twice_and_pays_employees_active_at_midnight(spark):
    history_df = staff.employee_history(
        changes(
            spark,
            change("I", 1, employee_id=1, salary=50_003),
            change("I", 30, employee_id=2, region_id=None),
            change("I", 1, employee_id=3),
            change("D", 30, employee_id=3),
        )
    )
    salaries_df = payroll.salaries_due(
        history_df, frame(spark, schemas.PAY_RATES_SCHEMA, (1, 117)), [jan_date(30)]
    )
    assert rows(salaries_df, "employee_id", "expense_amount") == [(1, 4874), (2, 6666)]


def test_february_has_no_pay_date():
    assert payroll.pay_dates_between(jan_date(30), date(2025, 3, 30)) == [
        jan_date(30),
        date(2025, 3, 30),
    ]
