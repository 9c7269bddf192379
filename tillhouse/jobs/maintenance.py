"""Table repair and maintenance jobs. Run them only while the stream that writes to the table is stopped.

Each rewrite is committed atomically, so readers never see partial results and a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.functions.dates import WeekOfMonthRule, week_of_month
from tillhouse.jobs.rebuild import reset_with_dependants
from tillhouse.jobs.silver import expenses_stream
from tillhouse.operators.dedup import drop_seen
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.quality import RuleSet, with_audit_timestamp
from tillhouse.plans import cleaning
from tillhouse.plans.attribution import with_seller_region
from tillhouse.plans.records import parse_sales
from tillhouse.session import materialize
from tillhouse.sources.tables import PartitionValue, VersionedTable
from tillhouse.sources.topics import Topic
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import drain_streams


def compact(
    table: VersionedTable,
    cluster_by: Sequence[str],
    partitions: Collection[PartitionValue] | None = None,
) -> None:
    """Compact a table, or the given partitions, into a few files range-clustered on `cluster_by`."""
    if partitions is None:
        table.overwrite(table.read(), cluster_by=cluster_by)
    else:
        table.replace_partitions(
            table.read(partitions), partitions, cluster_by=cluster_by
        )


def backfill(table: VersionedTable, assignments: Mapping[str, Column]) -> None:
    """Update columns on every stored row. Each expression is evaluated against the original row values."""
    if unknown_columns := set(assignments) - set(table.schema.names):
        raise ValueError(
            f"{table.folder.path} has no columns {sorted(unknown_columns)}"
        )
    table.overwrite(table.read().withColumns(dict(assignments)))


def repair_week_of_month(table: VersionedTable) -> None:
    """Backfill `week_of_month` using the calendar rule, as the existing values go negative around New Year."""
    backfill(
        table, {"week_of_month": week_of_month("event_date", WeekOfMonthRule.CALENDAR)}
    )


def replay_expenses(warehouse: Warehouse, raw: Topic, rules: RuleSet) -> None:
    """Reprocess the raw expenses from the first message using the given validation rules.

    Downstream report streams are reset along with the clean table and repopulate on their next run.
    """
    reset_with_dependants(warehouse, catalog.EXPENSES)
    drain_streams(expenses_stream(warehouse, raw, rules))


def repair_missing_regions(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Move quarantined sales missing only a region to the clean table, using the seller's region as of the sale.

    Returns every attempted sale with a `repaired` flag.
    """
    missing_region_df = warehouse.read(catalog.SALES_QUARANTINE).filter(
        F.col("reasons") == F.lit(["region_id"])
    )
    attempted_df = materialize(
        with_seller_region(missing_region_df, history)
    ).withColumn("repaired", F.col("region_id").isNotNull())
    _release_from_quarantine(warehouse, attempted_df.filter("repaired"))
    return attempted_df


def repair_from_resends(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Replace quarantined sales with their first valid resend, which the stream dropped as a duplicate.

    Returns the recovered sales, each with the `reasons` its original message was quarantined.
    """
    quarantined_df = warehouse.read(catalog.SALES_QUARANTINE).select(
        "sales_id", "reasons"
    )
    resends = join_dimension(
        cleaning.SALE_RULES.valid(parse_sales(raw)), quarantined_df, "sales_id"
    )
    repaired_df = materialize(
        cleaning.with_sale_calendar(cleaning.deduplicate_sales(resends))
    )
    _release_from_quarantine(warehouse, repaired_df)
    return repaired_df


def _release_from_quarantine(warehouse: Warehouse, repaired_df: DataFrame) -> None:
    """Append repaired sales to the clean table and remove their IDs from quarantine.

    The clean table is written first and existing IDs are skipped, so a retry after a failure
    neither loses nor duplicates a sale.
    """
    clean_table = warehouse.table(catalog.SALES)
    quarantine_table = warehouse.table(catalog.SALES_QUARANTINE)
    clean_table.append(
        with_audit_timestamp(drop_seen(repaired_df, clean_table.read(), "sales_id"))
    )
    quarantine_table.overwrite(
        join_dimension(
            quarantine_table.read(),
            repaired_df.select("sales_id"),
            "sales_id",
            "left_anti",
        )
    )
