"""Expense type prediction from the amount, the event time and the employee's department.

The model backs off through lookup tables, from specific to general. Each expense gets the most frequent
type among the matching training expenses at the most specific level with enough examples. Fitting is a
count aggregation, and the model does not grow with the number of distinct types, which are free text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_label
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans.payroll import PAY_DAY
from tillhouse.schemas import MESSAGE_POSITION_COLUMNS
from tillhouse.session import materialize

# For each level, the features to match on and the minimum number of matching training examples.
_BACKOFF_LEVELS = (
    (("pay_day_hour", "fine_size", "department"), 30),
    (("pay_day_hour", "fine_size"), 15),
    (("pay_day_hour", "size"), 2),
    (("size",), 1),
)
_FEATURES = ("pay_day_hour", "size", "fine_size", "department")


def suggest_types(
    expenses: DataFrame, employee_history: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on the labelled expenses before `train_before` and predict a type for all others.

    Only expenses with a positive amount and an event time are included. `actual_type` is the submitted type, if any.
    """
    examples = materialize(_build_features(expenses, employee_history))
    is_training = F.col("actual_type").isNotNull() & (
        F.col("event_time") < train_before
    )
    counts = materialize(
        examples.filter(is_training)
        .groupBy(*_FEATURES, "actual_type")
        .agg(F.count("*").alias("seen"))
    )

    predictions = examples.filter(~is_training)
    maybe_broadcast = broadcast_if_small(counts)
    for level, (features, min_examples) in enumerate(_BACKOFF_LEVELS):
        join_key = F.struct(*features).alias("likeness")
        top_types = _get_most_frequent_type(
            counts.select(join_key, "actual_type", "seen"), "likeness"
        )
        lookup = top_types.filter(F.col("seen") >= min_examples).select(
            "likeness", F.col("type").alias(f"guess_{level}")
        )
        predictions = (
            predictions.select("*", join_key)
            .join(maybe_broadcast(lookup), "likeness", "left")
            .drop("likeness")
        )
    fallback_type = _get_most_frequent_type(counts).select("type").scalar()
    predicted_type = F.coalesce(
        *[f"guess_{level}" for level in range(len(_BACKOFF_LEVELS))], fallback_type
    )
    return predictions.select(
        *MESSAGE_POSITION_COLUMNS,
        "expense_amount",
        "actual_type",
        predicted_type.alias("predicted_type"),
    )


def _build_features(expenses: DataFrame, employee_history: DataFrame) -> DataFrame:
    label = F.nullif(normalize_label("expense_type"), F.lit("")).alias("actual_type")
    valid_expenses = expenses.filter(
        (F.col("expense_amount") > 0) & F.col("event_time").isNotNull()
    )
    facts = valid_expenses.select(
        *MESSAGE_POSITION_COLUMNS, "employee_id", "event_time", "expense_amount", label
    )
    features = {
        # All salaries are booked at the same time on pay day.
        "pay_day_hour": F.when(
            F.dayofmonth("event_time") == PAY_DAY, F.hour("event_time")
        ),
        "size": F.floor(F.log2("expense_amount") * 2),
        "fine_size": F.floor(F.log2("expense_amount") * 6),
        "department": normalize_label("version.department"),
    }
    enriched = join_as_of(
        facts, employee_history, "employee_id", "event_time", ["department"]
    )
    return enriched.withColumns(features).drop("employee_id", "version")


def _get_most_frequent_type(counts: DataFrame, *keys: str) -> DataFrame:
    """Return the most frequent `type` and the total example count (`seen`) per key, breaking ties by sort order."""
    type_counts = counts.groupBy(*keys, "actual_type").agg(F.sum("seen").alias("seen"))
    most_frequent = F.min_by("actual_type", F.struct(-F.col("seen"), "actual_type"))
    return type_counts.groupBy(*keys).agg(
        most_frequent.alias("type"), F.sum("seen").alias("seen")
    )
