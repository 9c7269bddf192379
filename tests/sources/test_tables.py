"""Tests for atomic, idempotent table writes and warehouse operations."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.builders import frame, jan_date
from tests.support.results import column, rows
from tests.support.sessions import get_executed_plan
from tillhouse.sources.tables import VersionedTable, create_literal_df
from tillhouse.sources.warehouse import TableSpec, Warehouse
from tillhouse.streaming.runner import StreamSpec, build_batch_writer, drain_streams

ORDERS = TableSpec(
    VersionedTable, "shop/orders", "orders", "day date, amount int", "day"
)
COPIES = TableSpec(VersionedTable, "shop/copies", "copies", ORDERS.schema)


@pytest.fixture
def orders(spark):
    return lambda *orders: frame(spark, ORDERS.schema, *orders)


@pytest.fixture
def table(warehouse, orders):
    warehouse.seed(ORDERS, orders((None, 0), (jan_date(1), 1), (jan_date(2), 2)))
    return warehouse.table(ORDERS)


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(ORDERS).dtypes == [("day", "date"), ("amount", "int")]
    assert warehouse.read(ORDERS).isEmpty()


def test_initial_load_skips_join_with_empty_table(warehouse, orders):
    assert "Join" not in get_executed_plan(
        warehouse.read(ORDERS).join(orders((jan_date(1), 1)), "day", "full")
    )


def test_labelled_write_is_idempotent(table, orders):
    for amount in (3, 4):
        table.append(orders((jan_date(1), amount)), label="batch-7")
    assert column(table.read(), "amount") == [0, 1, 2, 3]
    assert rows(table.read_write("batch-7")) == [(jan_date(1), 3)]


def test_self_overwrite_preserves_existing_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("amount", F.col("amount") + 10))
    assert column(table.read(), "amount") == [10, 11, 12]
    assert column(snapshot_df, "amount") == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(
        F.col("amount") == 2, F.raise_error("staged failure")
    ).otherwise(9)
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.overwrite(table.read().withColumn("amount", failing_expr))
    assert column(table.read(), "amount") == [0, 1, 2]


def test_replace_partitions_keeps_other_partitions_and_clears_targets_without_rows(
    table, orders
):
    table.replace_partitions(orders((jan_date(1), 5)), [jan_date(1), None])
    assert rows(table.read()) == [(jan_date(1), 5), (jan_date(2), 2)]
    table.append(orders((None, 6), (jan_date(1), 7)))
    table.replace_partitions(orders(), [jan_date(2)])
    assert rows(table.read()) == [(None, 6), (jan_date(1), 5), (jan_date(1), 7)]
    assert rows(table.read([None, jan_date(2)])) == [(None, 6)]


def test_replace_partitions_rejects_rows_outside_target_partitions(table, orders):
    with pytest.raises(ValueError, match="2025-01-02"):
        table.replace_partitions(
            orders((jan_date(1), 5), (jan_date(2), 6)), [jan_date(1)]
        )
    assert column(table.read(), "amount") == [0, 1, 2]


def test_reads_latest_version_of_each_partition(table, orders):
    table.replace_partitions(orders((jan_date(1), 5)), [jan_date(1)], "outdated")
    table.replace_partitions(
        orders((jan_date(1), 6), (jan_date(2), 6)), [jan_date(1), jan_date(2)]
    )
    table.replace_partitions(orders((jan_date(1), 7)), [jan_date(1)])
    assert rows(table.read()) == [(None, 0), (jan_date(1), 7), (jan_date(2), 6)]
    assert not any("outdated" in path for path in table.read().inputFiles())
    table.overwrite(orders((jan_date(2), 8)))
    assert rows(table.read()) == [(jan_date(2), 8)]


def test_insert_resolves_columns_by_name(spark, table):
    table.insert(create_literal_df(spark, "amount int", [8]))
    assert rows(table.read([None])) == [(None, 0), (None, 8)]
    with pytest.raises(ValueError, match="price"):
        table.insert(create_literal_df(spark, "price int", [8]))


def test_added_column_is_null_for_existing_rows(spark, table):
    evolved_table = table.with_column("note string", after="day")
    evolved_table.append(
        frame(spark, f"{ORDERS.schema}, note string", (jan_date(2), 3, "new"))
    )
    assert rows(evolved_table.read([jan_date(2)])) == [
        (jan_date(2), None, 2),
        (jan_date(2), "new", 3),
    ]


def test_added_column_persists_across_reopen_and_overwrite(
    spark, warehouse, table, orders
):
    evolved_table = table.with_column("note string", after="day")
    evolved_table.append(
        frame(spark, f"{ORDERS.schema}, note string", (jan_date(3), 3, "new"))
    )
    with pytest.raises(ValueError, match=r"would drop \['note'\]"):
        table.overwrite(table.read())
    with pytest.raises(ValueError, match="already has a column"):
        table.with_column("note int")
    reopened_table = Warehouse(spark, warehouse.root.path).table(ORDERS)
    reopened_table.append(orders((jan_date(3), 4)))
    reopened_table.overwrite(reopened_table.read(), cluster_by=["amount"])
    assert rows(reopened_table.read([jan_date(3)])) == [
        (jan_date(3), None, 4),
        (jan_date(3), "new", 3),
    ]


def test_catalog_table_reflects_every_write_in_another_session(
    spark, warehouse, table, orders
):
    catalog_warehouse = Warehouse(spark, warehouse.root.path, "shop")
    reader_session = spark.newSession()
    table = catalog_warehouse.table(ORDERS)

    def read_amounts():
        return column(reader_session.sql("SELECT * FROM shop.shop_orders"), "amount")

    assert read_amounts() == [0, 1, 2]
    table.append(orders((None, 3), (jan_date(3), 4)))
    assert read_amounts() == [0, 1, 2, 3, 4]
    table.replace_partitions(orders((jan_date(1), 5)), [jan_date(1), None])
    assert read_amounts() == [2, 4, 5]
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.overwrite(
            table.read().withColumn("amount", F.raise_error("staged failure"))
        )
    assert read_amounts() == [2, 4, 5]
    table.overwrite(orders((jan_date(1), 6), (jan_date(2), 7)))
    assert read_amounts() == [6, 7]
    plan = get_executed_plan(
        reader_session.sql("SELECT * FROM shop.shop_orders WHERE day = '2025-01-02'")
    )
    assert "(1 paths)" in plan and "day=2025-01-02" in plan
    table.with_column("note string")
    assert reader_session.table("shop.shop_orders").columns == ["day", "amount", "note"]
    catalog_warehouse.reset(ORDERS)
    assert read_amounts() == []


def test_opening_catalog_table_syncs_writes_that_bypassed_catalog(
    warehouse, table, orders
):
    for amount in (3, 4):
        table.append(orders((jan_date(1), amount)))
        catalog_df = Warehouse(warehouse.spark, warehouse.root.path, "shop").by_name(
            ORDERS
        )
        assert column(catalog_df, "amount") == list(range(amount + 1))


def test_read_uses_partition_pruning_and_predicate_pushdown(table):
    plan = get_executed_plan(table.read([jan_date(1)]).filter("amount > 0"))
    assert (
        "2025-01-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "GreaterThan(amount,0)" in plan


def test_stream_reads_appended_rows_once_and_ignores_overwrites(
    warehouse, table, orders
):
    def copy_new_rows():
        drain_streams(
            StreamSpec(
                warehouse,
                COPIES,
                build_batch_writer(table.read_stream(), warehouse.table(COPIES).append),
            )
        )

    copy_new_rows()
    table.overwrite(table.read())
    table.append(orders((jan_date(3), 3)))
    copy_new_rows()
    assert (
        rows(warehouse.read(COPIES))
        == rows(table.read())
        == [(None, 0), (jan_date(1), 1), (jan_date(2), 2), (jan_date(3), 3)]
    )


def test_reset_starts_new_table_and_checkpoint_without_deleting_data(warehouse, table):
    checkpoint_dir = warehouse.progress_folder(ORDERS)
    warehouse.reset(ORDERS)
    assert warehouse.read(ORDERS).isEmpty()
    assert warehouse.progress_folder(ORDERS) != checkpoint_dir
    assert table.read().count() == 3


def test_table_is_seeded_only_once(warehouse, table, orders):
    warehouse.seed(ORDERS, orders((jan_date(9), 9)))
    assert column(table.read(), "amount") == [0, 1, 2]
