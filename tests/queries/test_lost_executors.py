"""Tests that queries reusing intermediate results tolerate repeated executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.queries.test_results import EXACT_QUERIES
from tests.support.failures import simulate_executor_loss
from tests.support.results import assert_same_table, query_duckdb, from_spark
from tillhouse.queries import (
    bookings,
    employees,
    estimates,
    ingestion,
    loads,
    windowed_reports,
)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.sales_quarantine,
        windowed_reports.hourly_profit_resumed,
        loads.batch_sales_load,
        bookings.upsert_flow_end_to_end,
        employees.sales_with_employee_version,
        estimates.seller_productivity_factors,
    ],
)
def test_result_is_unchanged_by_executor_loss_before_every_write(
    spark, awkward, monkeypatch, query
):
    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            simulate_executor_loss(spark)
            return action(*args, **kwargs)

        return wrapper

    dataframe_class = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_class, "checkpoint", with_executor_loss(dataframe_class.checkpoint)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    result = with_executor_loss(from_spark)(query(spark, awkward))
    assert_same_table(result, query_duckdb(awkward, EXACT_QUERIES[query]))
