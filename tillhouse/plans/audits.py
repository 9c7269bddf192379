"""Pipeline audits for missing, duplicate, quarantined and late-arriving messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.payloads import json_field_types
from tillhouse.operators.joins import join_totals, join_dimension, union_with_label
from tillhouse.operators.ordered import (
    previous_row,
    running_max,
    with_running_aggregates,
)
from tillhouse.operators.quality import RuleSet
from tillhouse.plans.cleaning import (
    BATCH_EXPENSE_RULES,
    BATCH_SALE_RULES,
    EXPENSE_RULES,
    SALE_RULES,
    deduplicate_sales,
)
from tillhouse.plans.records import parse_expenses, parse_sales
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import materialize

_SALE_CONTENT_COLUMNS = (
    "employee_id",
    "region_id",
    "product_id",
    "quantity",
    "amount",
    "event_time",
)

# Offsets are checked in blocks of 2**8.
_OFFSET_BLOCK_BITS = 8


def count_message_outcomes(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Count duplicate, clean and quarantined raw messages per source and arrival date."""
    arrival_date = F.to_date("msg_timestamp").alias("arrival_date")

    def build_outcome_rows(
        received: DataFrame, parsed: DataFrame, rules: RuleSet
    ) -> DataFrame:
        # Every message gets a row with a null `is_clean`. Non-duplicates get a second with their validation result.
        validated = parsed.select(arrival_date, rules.passes().alias("is_clean"))
        return received.select(arrival_date).unionByName(
            validated, allowMissingColumns=True
        )

    outcomes_by_source = {
        "sales": build_outcome_rows(
            sales, deduplicate_sales(parse_sales(sales)), SALE_RULES
        ),
        "expenses": build_outcome_rows(
            expenses, parse_expenses(expenses), EXPENSE_RULES
        ),
    }
    message_count = F.count_if(F.col("is_clean").isNull())
    quarantined_count = F.count_if(~F.col("is_clean"))
    return (
        union_with_label(outcomes_by_source, "source")
        .groupBy("source", "arrival_date")
        .agg(
            message_count.alias("messages"),
            (message_count - F.count("is_clean")).alias("duplicates"),
            F.count_if("is_clean").alias("clean"),
            quarantined_count.alias("quarantined"),
            (quarantined_count / message_count).alias("quarantine_rate"),
        )
    )


def profile_payload_fields(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count raw messages per topic, top-level payload field and JSON type, with first and last seen times."""
    messages = union_with_label(
        {name: df.select("msg_value", "msg_timestamp") for name, df in topics.items()},
        "source",
    )
    field_types = F.explode(json_field_types(F.col("msg_value"))).alias(
        "field", "sent_as"
    )
    return (
        messages.select("source", "msg_timestamp", field_types)
        .groupBy("source", "field", "sent_as")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def compare_rule_sets(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Aggregate record counts and amounts by stream and batch validation result."""

    def summarize_validation(
        records: DataFrame,
        stream_rules: RuleSet,
        batch_rules: RuleSet,
        amount_column: str,
    ) -> DataFrame:
        grouped = records.groupBy(
            stream_rules.passes().alias("stream_valid"),
            batch_rules.passes().alias("batch_valid"),
        )
        return grouped.agg(
            F.count("*").alias("records"), total(amount_column).alias("total_amount")
        )

    summaries_by_source = {
        "sales": summarize_validation(
            deduplicate_sales(sales), SALE_RULES, BATCH_SALE_RULES, "amount"
        ),
        "expenses": summarize_validation(
            expenses, EXPENSE_RULES, BATCH_EXPENSE_RULES, "expense_amount"
        ),
    }
    return union_with_label(summaries_by_source, "source")


def find_conflicting_resends(sales: DataFrame) -> DataFrame:
    """Find sales resent with different content, flagging those where an invalid first copy masks a valid one."""
    arrival_order = F.struct(*ARRIVAL_ORDER_COLUMNS)
    variants = (
        sales.dropna(subset=["sales_id"])
        .groupBy("sales_id", *_SALE_CONTENT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival_order).alias("first_seen"),
            F.max(arrival_order).alias("last_seen"),
        )
    )
    is_valid = SALE_RULES.passes()
    return (
        variants.groupBy("sales_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min_by("amount", "first_seen").alias("first_amount"),
            F.max_by("amount", "last_seen").alias("last_amount"),
            (~F.min_by(is_valid, "first_seen") & F.bool_or(is_valid)).alias(
                "hides_valid"
            ),
        )
        .filter(F.col("variants") > 1)
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing offset ranges between the messages of each topic partition.

    Contiguous offset blocks are reduced to one row before the shuffle, so only blocks with gaps are sorted
    at the message level. Offsets must be unique within a partition.
    """
    partition_keys = ["source", "msg_partition"]
    offset = F.col("msg_offset")
    timestamp = F.col("msg_timestamp")

    def make_boundary(name: str, offset: Column, timestamp: Column) -> Column:
        return F.struct(offset.alias("offset"), timestamp.alias("time")).alias(name)

    messages = union_with_label(
        {name: df.select(*ARRIVAL_ORDER_COLUMNS) for name, df in topics.items()},
        "source",
    ).withColumn("block", F.shiftright(offset, _OFFSET_BLOCK_BITS))
    blocks = messages.groupBy(*partition_keys, "block").agg(
        make_boundary("low", F.min(offset), F.min_by(timestamp, offset)),
        make_boundary("high", F.max(offset), F.max_by(timestamp, offset)),
        F.count("*").alias("present"),
    )
    blocks = materialize(blocks)
    is_contiguous = F.col("present") == F.col("high.offset") - F.col("low.offset") + 1
    gap_blocks = blocks.filter(~is_contiguous).select(*partition_keys, "block")
    gap_block_messages = join_dimension(
        messages, gap_blocks, gap_blocks.columns, "left_semi", broadcast=True
    )
    ranges = blocks.filter(is_contiguous).select(*partition_keys, "low", "high")
    ranges = ranges.unionByName(
        gap_block_messages.select(
            *partition_keys,
            make_boundary("low", offset, timestamp),
            make_boundary("high", offset, timestamp),
        )
    )
    previous_end = F.col("previous.high")
    current_start = F.col("low")
    return (
        with_running_aggregates(
            ranges,
            partition_keys,
            [current_start["offset"]],
            previous=previous_row("high"),
        )
        .select(
            *partition_keys,
            (previous_end["offset"] + 1).alias("first_missing"),
            (current_start["offset"] - 1).alias("last_missing"),
            (current_start["offset"] - previous_end["offset"] - 1).alias("missing"),
            previous_end["time"].alias("time_before"),
            current_start["time"].alias("time_after"),
        )
        .filter(F.col("missing") > 0)
    )


def estimate_watermark_loss(
    sales: DataFrame, delays_in_minutes: Sequence[int]
) -> DataFrame:
    """Estimate the clean sales that hourly windows would drop for each watermark delay.

    Assumes the worst case, where the watermark advances after every message.
    """
    timestamped_sales = sales.dropna(subset=["event_time"]).select(
        *ARRIVAL_ORDER_COLUMNS, "event_time", "amount"
    )
    replayed = with_running_aggregates(
        timestamped_sales,
        [],
        ARRIVAL_ORDER_COLUMNS,
        newest_before=running_max(F.col("event_time"), inclusive=False),
    )
    window_end = F.date_trunc("hour", "event_time") + F.lit(timedelta(hours=1))
    outcomes = []
    for minutes in delays_in_minutes:
        is_dropped = window_end + F.lit(timedelta(minutes=minutes)) <= F.col(
            "newest_before"
        )
        outcomes.append(
            F.struct(
                F.lit(minutes).alias("delay_minutes"),
                F.count("*").alias("total_orders"),
                F.count_if(is_dropped).alias("lost_orders"),
                total("amount", is_dropped).alias("lost_revenue"),
            )
        )
    return replayed.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_profit_shortfalls(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Find hours and regions where published sales or expense totals differ from the recomputed report."""
    join_keys = ["window_start", "region_id"]
    column_mapping = {
        "total_sales": "published_sales",
        "total_expenses": "published_expenses",
    }
    published_totals = published.select(*join_keys, *column_mapping).withColumnsRenamed(
        column_mapping
    )
    recomputed_totals = recomputed.select(*join_keys, *column_mapping)
    return (
        join_totals(
            published_totals,
            recomputed_totals,
            join_keys,
            [*column_mapping, *column_mapping.values()],
            "full",
        )
        .select(
            *join_keys,
            (F.col("published_sales") - F.col("published_expenses")).alias(
                "published_profit"
            ),
            (F.col("total_sales") - F.col("published_sales")).alias("missed_sales"),
            (F.col("total_expenses") - F.col("published_expenses")).alias(
                "missed_expenses"
            ),
            (F.col("total_sales") - F.col("total_expenses")).alias("restated_profit"),
        )
        .filter((F.col("missed_sales") != 0) | (F.col("missed_expenses") != 0))
    )
