"""Tests for aggregates, ratios and text normalization."""

import pytest
from pyspark.sql import functions as F

from tests.support.builders import frame
from tests.support.results import rows
from tillhouse.functions import measures
from tillhouse.functions.text import normalize_label, title_case_columns


def test_safe_ratio_rounds_half_away_from_zero_and_is_null_for_zero_denominator(spark):
    pairs_df = frame(spark, "a bigint, b bigint", (-201, 200), (1, 0), (201, 200))
    assert rows(pairs_df.select("a", measures.safe_ratio("a", "b"))) == [
        (-201, -1.01),
        (1, None),
        (201, 1.01),
    ]


def test_profit_margin_is_zero_when_revenue_is_zero(spark):
    totals_df = frame(
        spark, "revenue bigint, expenses bigint", (0, 100), (300, 0), (300, 100)
    )
    assert rows(
        totals_df.withColumns(measures.profit_columns("revenue", "expenses"))
    ) == [
        (0, 100, -100, 0.0),
        (300, 0, 300, 100.0),
        (300, 100, 200, 66.67),
    ]


def test_integer_divide_truncates_toward_zero_beyond_double_precision(spark):
    numbers_df = frame(spark, "n bigint", [-25], [12 * 2**58 + 23])
    assert rows(numbers_df.select(measures.integer_divide(F.col("n"), 12))) == [
        (-2,),
        (2**58 + 1,),
    ]


def test_total_is_zero_when_no_rows_match(spark):
    amounts_df = frame(spark, "amount bigint", [5], [None])
    assert rows(
        amounts_df.agg(
            measures.total("amount"), measures.total("amount", F.col("amount") > 9)
        )
    ) == [(5, 0)]


@pytest.mark.parametrize("exact", [True, False])
def test_distinct_count_ignores_nulls(spark, exact):
    values_df = frame(
        spark, "kind int, value int", (1, 4), (1, 4), (1, 5), (1, None), (2, None)
    )
    assert rows(
        values_df.groupBy("kind").agg(measures.distinct_count("value", exact))
    ) == [(1, 2), (2, 0)]


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(spark):
    assert spark.range(200_000).agg(measures.distinct_count("id")).first()[
        0
    ] == pytest.approx(200_000, rel=0.05)


def test_text_normalization_handles_accents_and_splits_words_only_on_spaces(spark):
    names_df = frame(spark, "name string", [" ÉLO  de-VRIES "])
    assert rows(names_df.withColumns(title_case_columns(["name"]))) == [
        (" Élo  De-vries ",)
    ]
    assert rows(names_df.select(normalize_label("name"))) == [("élo  de-vries",)]
