"""Point-in-time attribution of facts using the employee history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import total
from tillhouse.functions.text import normalize_label
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import union_with_label
from tillhouse.session import materialize


def sales_with_seller(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich sales with the seller's role, department and home region at sale time, or nulls if not employed."""
    facts = sales.select("sales_id", "employee_id", "event_time", "amount")
    return _with_employee(facts, history, ["role", "department", "region_id"]).select(
        *facts.columns,
        "version.valid_from",
        "version.role",
        "version.department",
        F.col("version.region_id").alias("home_region_id"),
    )


def with_seller_region(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Set `region_id` to the seller's region at sale time, or null if unknown."""
    enriched_sales = _with_employee(sales, history, ["region_id"])
    return enriched_sales.withColumn("region_id", F.col("version.region_id")).drop(
        "version"
    )


def department_profit(
    sales: DataFrame, expenses: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate sales, expenses and profit by month and the employee's department at event time."""
    facts = (
        _union_facts(sales, expenses).drop("region_id").dropna(subset=["event_time"])
    )
    total_sales, total_expenses = (
        total("amount", F.col("source") == source) for source in ("sales", "expenses")
    )
    return (
        _with_employee(
            facts,
            history.withColumn("department", normalize_label("department")),
            ["department"],
        )
        .groupBy(
            month_start("event_time").alias("month_start"),
            F.col("version.department").alias("department"),
        )
        .agg(
            total_sales.alias("total_sales"),
            total_expenses.alias("total_expenses"),
            (total_sales - total_expenses).alias("profit"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def find_orphan_facts(
    sales: DataFrame, expenses: DataFrame, history: DataFrame, regions: DataFrame
) -> DataFrame:
    """Summarise facts that reference an unknown region, an unknown employee, or someone not employed at event time."""
    # Pre-aggregate in one pass, at a grain fine enough for all three checks.
    unmatched_employee_id = F.when(
        F.col("version").isNull(), F.col("employee_id")
    ).alias("off_staff")
    subtotals = materialize(
        _with_employee(_union_facts(sales, expenses), history, [])
        .groupBy(
            "source",
            "region_id",
            unmatched_employee_id,
            F.col("event_time").isNotNull().alias("is_dated"),
        )
        .agg(F.count("*").alias("facts"), F.sum("amount").alias("amount"))
    )
    known_regions = regions.select(F.col("region_id").alias("ref_id"))
    known_employees = history.select(F.col("employee_id").alias("ref_id")).distinct()

    def aggregate_by_key(df: DataFrame, key: str) -> DataFrame:
        grouped = df.dropna(subset=[key]).groupBy(
            "source", F.col(key).cast("bigint").alias("ref_id")
        )
        return grouped.agg(
            F.sum("facts").alias("facts"), F.sum("amount").alias("total_amount")
        )

    violations = {
        "unknown_region": aggregate_by_key(subtotals, "region_id").join(
            known_regions, "ref_id", "left_anti"
        ),
        "unknown_employee": aggregate_by_key(subtotals, "off_staff").join(
            known_employees, "ref_id", "left_anti"
        ),
        "not_employed": aggregate_by_key(
            subtotals.filter("is_dated"), "off_staff"
        ).join(known_employees, "ref_id", "left_semi"),
    }
    return union_with_label(violations, "problem").select(
        "source", "problem", "ref_id", "facts", "total_amount"
    )


def _union_facts(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    columns = ["employee_id", "region_id", "event_time", "amount"]
    expense_facts = expenses.withColumnRenamed("expense_amount", "amount")
    return union_with_label(
        {"sales": sales.select(*columns), "expenses": expense_facts.select(*columns)},
        "source",
    )


def _with_employee(
    facts: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return join_as_of(facts, history, "employee_id", "event_time", columns)
