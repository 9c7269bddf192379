"""Tests for iterative sigma clipping against a reference that uses exact fractions."""

from fractions import Fraction
from statistics import mean, pvariance

from tests.support.builders import frame
from tests.support.results import rows
from tillhouse.models.outliers import find_clipped_outliers

EXPENSES = "msg_partition int, msg_offset bigint, expense_id bigint, expense_type string, expense_amount bigint"
AMOUNT_CASES = {
    "equal": [7] * 30,
    "single": [5],
    "on the limit": [1] * 9 + [4],
    "just beyond": [1] * 10 + [4],
    "hidden by a larger one": [*range(100, 140), 0, 900, 900, 90_000],
    "huge": [*range(40), 2**62],
    "huge and close together": [2**62 + offset for offset in (*range(40), 900)],
    "more passes than allowed": [0] * 50 + [6**power for power in range(23)],
}


def brute_force_outliers(amounts):
    remaining = [Fraction(amount) for amount in amounts]
    for iteration in range(1, 21):
        mean_amount, variance = mean(remaining), pvariance(remaining)
        yield from (
            (int(amount), iteration)
            for amount in remaining
            if (amount - mean_amount) ** 2 > 9 * variance
        )
        remaining = [
            amount
            for amount in remaining
            if (amount - mean_amount) ** 2 <= 9 * variance
        ]


def test_outliers_are_removed_in_expected_iteration(spark):
    expenses = [
        (f" {expense_type.upper()}", amount)
        for expense_type, amounts in AMOUNT_CASES.items()
        for amount in amounts
    ]
    outliers = find_clipped_outliers(
        frame(
            spark,
            EXPENSES,
            *[(0, offset, None, *row) for offset, row in enumerate(expenses)],
        )
    )
    expected = [
        (expense_type, *outlier)
        for expense_type, amounts in AMOUNT_CASES.items()
        for outlier in brute_force_outliers(amounts)
    ]
    assert rows(
        outliers, "expense_type", "expense_amount", "removed_in_round"
    ) == sorted(expected)
