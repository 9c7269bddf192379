"""Tests for compaction, backfills, replays and repairs."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.builders import change, expense, jan_date, messages, sale
from tests.support.failures import crash_on_writing
from tests.support.results import column, get_scanned_files, rows
from tillhouse import catalog
from tillhouse.jobs import maintenance, silver
from tillhouse.plans import cleaning, records, staff
from tillhouse.sources.tables import VersionedTable
from tillhouse.sources.warehouse import TableSpec
from tillhouse.streaming.runner import drain_streams

ORDERS = TableSpec(
    VersionedTable,
    "shop/orders",
    "orders",
    "id bigint, region_id bigint, day date",
    "day",
)


@pytest.fixture
def orders(spark, warehouse):
    """Table with two date partitions, written by many small appends that each contain every region."""
    table = warehouse.table(ORDERS)
    derived_columns = {
        "region_id": F.col("id") % 7,
        "day": F.date_add(F.lit(jan_date(1)), (F.col("id") % 2).cast("int")),
    }
    for start_id in range(0, 12_000, 2000):
        table.append(
            spark.range(start_id, start_id + 2000).withColumns(derived_columns)
        )
    return table


def test_compaction_preserves_rows_in_fewer_files_clustered_by_region(orders):
    before_df = orders.read()
    maintenance.compact(orders, ["region_id"])
    after_df = orders.read()
    assert rows(after_df) == rows(before_df)
    assert len(after_df.inputFiles()) < len(before_df.inputFiles())
    grouped_by_file = (
        orders.read([jan_date(1)])
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    region_ranges = rows(
        grouped_by_file.agg(F.min("region_id"), F.max("region_id")).drop("file")
    )
    assert all(high <= next_low for (_, high), (next_low, _) in pairwise(region_ranges))


def test_compaction_rewrites_only_requested_date_partition(orders):
    before_df = orders.read()
    maintenance.compact(orders, ["region_id"], [jan_date(1)])
    assert rows(orders.read()) == rows(before_df)
    unchanged_files = set(before_df.inputFiles()) & get_scanned_files(orders.read())
    assert unchanged_files == {
        path for path in before_df.inputFiles() if "2025-01-02" in path
    }


def test_backfill_requires_column_in_schema(orders):
    with pytest.raises(ValueError, match="year"):
        maintenance.backfill(orders, {"year": F.year("day")})
    evolved_table = orders.with_column("year int")
    maintenance.backfill(evolved_table, {"year": F.year("day")})
    assert rows(evolved_table.read().groupBy("year").count()) == [(2025, 12_000)]


def test_replay_fully_overwrites_previous_load(warehouse, topic):
    topic.send(expense(1, expense_amount=0), expense(2, employee_id=None))
    drain_streams(silver.expenses_stream(warehouse, topic))
    maintenance.replay_expenses(warehouse, topic, cleaning.BATCH_EXPENSE_RULES)
    assert column(warehouse.read(catalog.EXPENSES), "expense_id") == [2]
    assert column(warehouse.read(catalog.EXPENSES_QUARANTINE), "expense_id") == [1]


def test_repaired_sale_moves_to_silver_exactly_once_after_crash(
    spark, warehouse, topic
):
    topic.send(
        sale(1, region_id=None),
        sale(2, region_id=None, employee_id=8),
        sale(3, region_id=None, quantity=None),
    )
    drain_streams(silver.sales_stream(warehouse, topic))
    changes_df = records.parse_employee_changes(
        messages(spark, change("I", 1, region_id=4), change("U", 9, region_id=5))
    )
    history_df = staff.employee_history(changes_df)
    with crash_on_writing(warehouse.table(catalog.SALES_QUARANTINE)):
        maintenance.repair_missing_regions(warehouse, history_df)
    maintenance.repair_missing_regions(warehouse, history_df)
    assert rows(warehouse.read(catalog.SALES), "sales_id", "region_id") == [(1, 4)]
    assert column(warehouse.read(catalog.SALES_QUARANTINE), "sales_id") == [2, 3]


def test_first_valid_resend_replaces_quarantined_sale_once(warehouse, topic):
    resends = [sale(1, sales_amount=amount) for amount in (-1, None, 7, 8)]
    topic.send(
        *resends, sale(2, quantity=None), sale(None), sale(3), sale(3, sales_amount=9)
    )
    drain_streams(silver.sales_stream(warehouse, topic))
    assert [
        maintenance.repair_from_resends(warehouse, topic.read()).count()
        for _ in range(2)
    ] == [1, 0]
    assert rows(warehouse.read(catalog.SALES), "sales_id", "amount") == [
        (1, 7),
        (3, 100),
    ]
    assert column(warehouse.read(catalog.SALES_QUARANTINE), "sales_id") == [None, 2]
