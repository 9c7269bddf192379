"""Tests that approximate and nondeterministic queries stay within bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.support.results import column, query_duckdb, from_spark, rows
from tillhouse.queries import estimates, flows, ingestion, shared_sql, windowed_reports


def assert_quantiles(quantiles, sorted_values):
    """Assert that p50, p90 and p99 occur in `sorted_values`, within a rank error of 0.5% plus one position."""
    assert list(quantiles) == sorted(quantiles)
    tolerance = 0.005 * len(sorted_values) + 1
    for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_sketch_rollup_counts_each_value_once(spark, folder):
    actual = rows(estimates.distinct_rollup_approx(spark, folder))
    for approx_row, exact_row in zip(
        actual,
        rows(query_duckdb(folder, estimates.EXACT_DISTINCT_ROLLUP_SQL)),
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.03)


def test_order_value_quantiles_are_within_rank_tolerance(spark, folder):
    actual = rows(estimates.order_value_quantiles_approx(spark, folder))
    exact = rows(query_duckdb(folder, estimates.SORTED_ORDER_VALUES_SQL))
    for (week, region, order_count, min_amount, *quantiles, max_amount), (
        *key,
        amounts,
    ) in zip(actual, exact, strict=True):
        assert (week, region, order_count, min_amount, max_amount) == (
            *key,
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert_quantiles(quantiles, amounts)


def test_arrival_delay_quantiles_are_within_rank_tolerance(spark, folder):
    actual = rows(estimates.arrival_delay_quantiles_approx(spark, folder))
    exact = rows(query_duckdb(folder, estimates.SORTED_ARRIVAL_DELAYS_SQL))
    for (source, day, count, late_count, *quantiles, max_delay), (*key, delays) in zip(
        actual, exact, strict=True
    ):
        assert (source, day, count, max_delay) == (*key, len(delays), delays[-1])
        assert late_count == sum(delay > 1800 for delay in delays)
        assert_quantiles(quantiles, delays)


def test_bounded_deduplication_keeps_every_sale_and_drops_duplicates_within_watermark(
    spark, folder
):
    actual = rows(ingestion.sales_dedup_bounded_stream(spark, folder))
    exact = rows(query_duckdb(folder, ingestion.SALE_ARRIVAL_SPANS_SQL))
    for (*id_and_count, emitted_count), (
        sales_id,
        message_count,
        first_seen,
        last_seen,
    ) in zip(actual, exact, strict=True):
        assert id_and_count == [sales_id, message_count]
        if sales_id is None:
            assert emitted_count == message_count
        else:
            assert (
                1
                <= emitted_count
                <= (
                    1
                    if last_seen - first_seen < timedelta(minutes=10)
                    else message_count
                )
            )


def test_progress_log_accounts_for_every_input_row(spark, awkward):
    log = from_spark(windowed_reports.stream_progress_log(spark, awkward))
    assert (
        sum(column(log, "input_rows"))
        == query_duckdb(awkward, shared_sql.build_query("FROM ledger")).num_rows
    )
    watermarks = [watermark for _, watermark in rows(log, "batch_id", "watermark")]
    assert watermarks == sorted(watermarks)
    late_counts = rows(query_duckdb(awkward, windowed_reports.LATE_ROWS_SQL))
    assert [
        (run, dropped)
        for run, dropped in rows(log, "run_no", "dropped_as_late")
        if dropped
    ] == late_counts
    assert [run for run, _ in late_counts] == [2, 3]
    assert not any(column(log, "hit_wait_limit"))


def test_progress_log_flags_runs_that_hit_wait_limit(spark, awkward):
    log = from_spark(
        windowed_reports.stream_progress_log(spark, awkward, cuts=[], wait_limit=0)
    )
    assert rows(log, "run_no", "hit_wait_limit")[0] == (1, True)
    assert (
        sum(column(log, "input_rows"))
        == query_duckdb(awkward, shared_sql.build_query("FROM ledger")).num_rows
    )


def test_reports_with_processing_time_trigger_omit_only_late_rows(spark, sample):
    reports_df = flows.always_on_hourly_reports(spark, sample)
    assert (
        max(Counter(rows(reports_df, "report", "window_start", "region_id")).values())
        == 1
    )
    assert set(column(reports_df, "report")) == {
        "hourly_sales",
        "hourly_expenses",
        "hourly_profit",
    }

    def index_by_window_and_region(result, *metrics):
        return {
            row[:2]: row[2:]
            for row in rows(result, "window_start", "region_id", *metrics)
        }

    for report, sql, metric in [
        ("hourly_sales", windowed_reports.EXACT_HOURLY_SALES_SQL, "total_revenue"),
        ("hourly_expenses", windowed_reports.EXACT_HOURLY_EXPENSES_SQL, "total_spent"),
    ]:
        exact = index_by_window_and_region(query_duckdb(sample, sql), metric)
        actual = index_by_window_and_region(
            reports_df.filter(f"report = '{report}'"), "amount"
        )
        assert all(amount <= exact[key] for key, amount in actual.items())
        assert sum(map(sum, actual.values())) >= 0.99 * sum(map(sum, exact.values()))

    late_amounts = index_by_window_and_region(
        query_duckdb(sample, flows.AMOUNTS_AFTER_RESTART_SQL), "earned", "spent"
    )
    exact = index_by_window_and_region(
        query_duckdb(sample, windowed_reports.HOURLY_PROFIT_SQL), "profit"
    )
    actual = index_by_window_and_region(
        reports_df.filter("report = 'hourly_profit'"), "amount"
    )
    assert len(actual) >= 0.98 * len(exact)
    for key, (profit,) in actual.items():
        late_sales, late_expenses = late_amounts.get(key, (0, 0))
        assert exact[key][0] in (
            profit,
            profit + late_sales,
            profit - late_expenses,
            profit + late_sales - late_expenses,
        )
