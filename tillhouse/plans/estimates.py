"""Distinct counts, quantiles and heavy hitters, computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.measures import integer_divide
from tillhouse.operators.joins import union_with_label
from tillhouse.session import materialize

# 2**14 HyperLogLog registers give a 0.8% standard error and use at most 16 KB per sketch.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_HALF_HOUR_SECONDS = 1_800


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Count orders and build HyperLogLog sketches of products and sellers per day and region."""
    return (
        sales.dropna(subset=["event_date"])
        .groupBy("event_date", "region_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
            F.hll_sketch_agg("employee_id", _SKETCH_BITS).alias("sellers"),
        )
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_sketches` by day, week and month, per region and overall (null `region_id`)."""
    event_date = F.col("event_date")
    period_starts = F.create_map(
        F.lit("day"),
        event_date,
        F.lit("week"),
        week_start(event_date),
        F.lit("month"),
        month_start(event_date),
    )
    period_keys = ["grain", "period_start"]
    return (
        sketches.select("*", F.explode(period_starts).alias(*period_keys))
        .groupingSets(
            [[*period_keys, "region_id"], period_keys], *period_keys, "region_id"
        )
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("uniq_products"),
            F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("uniq_sellers"),
        )
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate quantiles of order value per week and region."""
    return (
        sales.dropna(subset=["event_date"])
        .groupBy(week_start("event_date").alias("week_start"), "region_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.min("amount").alias("min_order_val"),
            *_quantile_columns("amount"),
            F.max("amount").alias("max_order_val"),
        )
    )


def arrival_delay_quantiles(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay from event time to broker arrival, in whole seconds, per topic and arrival date."""
    timestamps = union_with_label(
        {name: df.select("msg_timestamp", "event_time") for name, df in topics.items()},
        "source",
    )
    delay_seconds = integer_divide(
        F.unix_micros("msg_timestamp") - F.unix_micros("event_time"), 1_000_000
    )
    return (
        timestamps.dropna(subset=["event_time"])
        .withColumn("delay", delay_seconds)
        .groupBy("source", F.to_date("msg_timestamp").alias("arrival_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("delay") > _HALF_HOUR_SECONDS).alias("over_30_minutes"),
            *_quantile_columns("delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_hitters(
    records: DataFrame, fields: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values of each integer field that occur in at least `min_percent` percent of records.

    Counts are exact. Partial aggregation makes frequent values cheap to count and, unlike a frequency
    sketch, does not require a single task to merge all the partial results.
    """
    field_values = records.unpivot(
        [],
        [F.col(name).cast("bigint").alias(name) for name in fields],
        "field",
        "key_value",
    )
    counts = materialize(
        field_values.groupBy("field", "key_value").agg(F.count("*").alias("messages"))
    )
    # Nulls are counted too, so the counts of any one field add up to the number of records.
    total_records = (
        counts.filter(F.col("field") == fields[0]).agg(F.sum("messages")).scalar()
    )
    return counts.filter(
        F.col("key_value").isNotNull()
        & (F.col("messages") * 100 >= total_records * min_percent)
    )


def _quantile_columns(column: str) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
