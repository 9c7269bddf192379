"""Tests for the expense type classifier, evaluated on held-out expenses."""

from collections import Counter
from statistics import mean

import pytest

from tests.support.builders import expense, messages, utc_datetime
from tests.support.results import query_duckdb, from_spark, rows
from tillhouse import catalog
from tillhouse.models.expense_types import suggest_types
from tillhouse.plans.records import parse_expenses
from tillhouse.queries import estimates


def split_examples(data_dir):
    """Return the training label counts and the held-out expenses."""
    examples = rows(query_duckdb(data_dir, estimates.TYPE_EXAMPLES_SQL))
    label_counts = Counter(label for *_, label, is_training in examples if is_training)
    return label_counts, [
        tuple(example) for *example, is_training in examples if not is_training
    ]


@pytest.mark.parametrize(("dataset", "lead"), [("sample", 0.15), ("tiny_sample", 0.0)])
def test_held_out_accuracy_meets_margin_over_majority_class_baseline(
    spark, request, dataset, lead
):
    data_dir = request.getfixturevalue(dataset)
    label_counts, _ = split_examples(data_dir)
    majority_label = min(label_counts, key=lambda label: (-label_counts[label], label))
    predictions = rows(
        estimates.expense_type_classifier(spark, data_dir).dropna(),
        "actual_type",
        "predicted_type",
    )
    accuracy = mean(actual == predicted for actual, predicted in predictions)
    assert (
        accuracy >= mean(actual == majority_label for actual, _ in predictions) + lead
    )


def test_predicts_a_training_label_for_every_held_out_expense(spark, folder):
    label_counts, held_out = split_examples(folder)
    predictions = from_spark(estimates.expense_type_classifier(spark, folder))
    assert rows(predictions.drop(["predicted_type"])) == held_out
    assert all(
        predicted in label_counts
        for (predicted,) in rows(predictions, "predicted_type")
    )


@pytest.mark.parametrize(
    ("train_before", "expected"),
    [("2025-01-07", [("freight",)]), ("2025-01-01", [(None,)] * 2)],
)
def test_actual_label_does_not_leak_into_prediction(
    spark, warehouse, train_before, expected
):
    messages_df = messages(
        spark,
        expense(1),
        expense(2, "2025-01-08 00:00:00", expense_type="rent", expense_amount=10**15),
    )
    predictions = suggest_types(
        parse_expenses(messages_df),
        warehouse.read(catalog.EMPLOYEE_HISTORY),
        utc_datetime(train_before),
    )
    assert rows(predictions, "predicted_type") == expected
