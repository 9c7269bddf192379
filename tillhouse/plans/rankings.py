"""Sales rankings: top sellers, product Pareto analysis by region, and latest sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.operators.joins import join_dimension, union_with_label
from tillhouse.operators.ordered import row_number, running_sum, with_running_aggregates
from tillhouse.operators.ranking import top_n, top_per_group
from tillhouse.schemas import ARRIVAL_ORDER_COLUMNS
from tillhouse.session import materialize


def top_sellers(sales: DataFrame, roster: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top sellers by revenue per week and region, with names for current employees."""
    seller_totals = (
        sales.dropna(subset=["event_date"])
        .groupBy(
            week_start("event_date").alias("week_start"), "region_id", "employee_id"
        )
        .agg(F.sum("amount").alias("total_revenue"), F.count("*").alias("total_orders"))
    )
    order_by = [F.desc("total_revenue"), "employee_id"]
    top_ranked = top_per_group(
        seller_totals, ["week_start", "region_id"], order_by, limit, "seller_rank"
    )
    return join_dimension(
        top_ranked, roster.select("employee_id", "employee_name"), "employee_id", "left"
    ).select(
        "week_start",
        "region_id",
        "seller_rank",
        "employee_id",
        "employee_name",
        "total_revenue",
        "total_orders",
    )


def product_pareto(sales: DataFrame, core_percent: int = 80) -> DataFrame:
    """Rank products by revenue per region, flagging those needed to reach `core_percent` of the region's total."""
    product_totals = materialize(
        sales.dropna(subset=["product_id"])
        .groupBy("region_id", "product_id")
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.sum("quantity").alias("total_units_sold"),
        )
    )
    order_by = [F.desc("total_revenue"), "product_id"]
    ranked = with_running_aggregates(
        product_totals,
        ["region_id"],
        order_by,
        rank=row_number(),
        so_far=running_sum(F.col("total_revenue")),
    )
    region_totals = product_totals.groupBy("region_id").agg(
        F.sum("total_revenue").alias("region_revenue")
    )
    # Decimals keep the comparison exact at the threshold, without overflow.
    preceding_revenue = (F.col("so_far") - F.col("total_revenue")).cast(
        "decimal(19, 0)"
    )
    return join_dimension(ranked, region_totals, "region_id").select(
        *product_totals.columns,
        F.col("rank").cast("int").alias("product_rank"),
        F.try_divide("so_far", "region_revenue").alias("cumulative_share"),
        (
            preceding_revenue * 100
            < F.col("region_revenue").cast("decimal(19, 0)") * core_percent
        ).alias("is_core"),
    )


def get_latest_sales(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest sales by ID and by arrival order, with the table's total row count on each row."""
    output_columns = ["sales_id", "amount", "event_time"]
    projected = sales.select(*output_columns, *ARRIVAL_ORDER_COLUMNS)
    sort_orders = {"by_id": ["sales_id"], "by_arrival": ARRIVAL_ORDER_COLUMNS}
    listings = union_with_label(
        {
            name: top_n(projected, order_by, limit)
            for name, order_by in sort_orders.items()
        },
        "listing",
    )
    return listings.select(
        "listing",
        "row_no",
        *output_columns,
        projected.agg(F.count("*")).scalar().alias("total_rows"),
    )
