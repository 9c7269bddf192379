"""Booked sales: a typed table keyed by sale ID and date, upserted from later submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.change_feed import read_changes, signed_measure
from tillhouse.operators.cursors import FeedCursor, is_after_cursor
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.quality import RuleSet
from tillhouse.schemas import BOOKING_COLUMNS, BOOKING_KEY_COLUMNS

COMPLETE_KEY_RULES = RuleSet(
    sale_id="sale_id IS NOT NULL", sale_date="sale_date IS NOT NULL"
)


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest submission per key, breaking ties by highest amount, then highest product ID."""
    return keep_latest(
        submissions, BOOKING_KEY_COLUMNS, ["ingestion_time", "amount", "product_id"]
    )


def get_pending_submissions(submissions: DataFrame, cursor: FeedCursor) -> DataFrame:
    """Return the source rows for the next merge: the latest submission per key after the cursor's timestamp."""
    return get_latest_submissions(
        submissions.filter(is_after_cursor("ingestion_time", cursor.time))
    )


def get_unread_changes(feed: DataFrame, cursor: FeedCursor) -> DataFrame:
    """Return changes after the cursor's version, with `after_time` flagging those a timestamp filter would keep.

    Filtering on the cursor's timestamp would drop pre-images and deletes, which carry the old row's timestamp.
    """
    return read_changes(feed, cursor.version).withColumn(
        "after_time", is_after_cursor("ingestion_time", cursor.time)
    )


def daily_net(changes: DataFrame) -> DataFrame:
    """Sum signed change feed amounts per date. `total_sale` ignores deletes, while `net_change` subtracts them."""
    amount = F.col("amount")
    return changes.groupBy("sale_date").agg(
        F.sum(signed_measure(amount, deletes=False)).alias("total_sale"),
        total(signed_measure(amount)).alias("net_change"),
    )


def compute_initial_totals(bookings: DataFrame) -> DataFrame:
    """Compute daily totals from the full table as the baseline for `apply_changes_to_totals`."""
    return _aggregate_daily_totals(bookings, before=F.col("amount"), change=F.lit(0))


def apply_changes_to_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Return daily totals before and after applying change feed rows, without scanning the bookings table."""
    entries = totals.select("sale_date", "total_after").unionByName(
        changes.select("sale_date", signed_measure(F.col("amount")).alias("change")),
        allowMissingColumns=True,
    )
    return _aggregate_daily_totals(
        entries, before=F.col("total_after"), change=F.col("change")
    )


def find_redated_sales(bookings: DataFrame) -> DataFrame:
    """Find sales booked under multiple dates, returning the latest booking and the overcounted amount."""
    latest_booking = F.max(F.struct("ingestion_time", "sale_date", "amount")).alias(
        "standing"
    )
    return (
        COMPLETE_KEY_RULES.valid(bookings)
        .groupBy("sale_id")
        .agg(
            F.count_distinct("sale_date").alias("dates"),
            latest_booking,
            total("amount").alias("all"),
        )
        .filter(F.col("dates") > 1)
        .select(
            "sale_id",
            "dates",
            F.col("standing.sale_date").alias("latest_date"),
            F.col("standing.amount").alias("latest_amount"),
            (F.col("all") - F.zeroifnull("standing.amount")).alias("stale_amount"),
        )
    )


def compute_feed_drift(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the table with a full change feed replay, counting each side's total and unmatched rows per date."""
    entries = bookings.withColumn("stored", F.lit(1)).unionByName(
        feed.select(*BOOKING_COLUMNS, signed_measure(F.lit(1)).alias("replayed")),
        allowMissingColumns=True,
    )
    row_counts = entries.groupBy(*BOOKING_COLUMNS).agg(
        total("stored").alias("stored"),
        F.greatest(total("replayed"), F.lit(0)).alias("replayed"),
    )
    count_diff = F.col("stored") - F.col("replayed")
    return row_counts.groupBy("sale_date").agg(
        total("stored").alias("table_rows"),
        total("replayed").alias("replayed_rows"),
        total(count_diff, count_diff > 0).alias("only_in_table"),
        total(-count_diff, count_diff < 0).alias("only_in_feed"),
    )


def _aggregate_daily_totals(
    entries: DataFrame, before: Column, change: Column
) -> DataFrame:
    return entries.groupBy("sale_date").agg(
        total(before).alias("total_before"),
        total(change).alias("net_change"),
        (total(before) + total(change)).alias("total_after"),
    )
