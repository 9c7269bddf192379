"""Compare each predefined query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support.results import assert_same_table, query_duckdb, from_spark, rows
from tillhouse.queries import (
    audits,
    bookings,
    employees,
    estimates,
    flows,
    ingestion,
    loads,
    periodic_reports,
    repairs,
    serving,
    windowed_reports,
)

EXACT_QUERIES = {
    ingestion.bronze_topics_ingest: ingestion.RAW_MESSAGES_SQL,
    ingestion.silver_sales_stream: ingestion.CLEAN_SALES_SQL,
    ingestion.sales_quarantine: ingestion.QUARANTINED_SALES_SQL,
    ingestion.silver_expenses_stream: ingestion.CLEAN_EXPENSES_SQL,
    ingestion.expenses_quarantine: ingestion.QUARANTINED_EXPENSES_SQL,
    ingestion.silver_regions_stream: ingestion.REGION_LOOKUP_SQL,
    ingestion.employee_change_log_stream: ingestion.CHANGE_LOG_SQL,
    ingestion.profile_hobbies: ingestion.HOBBIES_SQL,
    windowed_reports.hourly_profit_stream: windowed_reports.HOURLY_PROFIT_SQL,
    windowed_reports.hourly_profit_batch: windowed_reports.HOURLY_PROFIT_SQL,
    windowed_reports.daily_profit_stream: windowed_reports.DAILY_PROFIT_SQL,
    windowed_reports.live_daily_profit_stream: windowed_reports.LIVE_DAILY_PROFIT_SQL,
    windowed_reports.hourly_profit_resumed: windowed_reports.RESUMED_HOURLY_PROFIT_SQL,
    windowed_reports.hourly_profit_shortfall: windowed_reports.PROFIT_SHORTFALL_SQL,
    windowed_reports.hourly_sales_expense_reconcile: windowed_reports.HOURLY_RECONCILIATION_SQL,
    windowed_reports.recent_hourly_profit: windowed_reports.RECENT_HOURLY_PROFIT_SQL,
    periodic_reports.sunday_week_profit: periodic_reports.SUNDAY_WEEKS_SQL,
    periodic_reports.weekly_profit_change: periodic_reports.WEEK_OVER_WEEK_SQL,
    periodic_reports.running_week_profit: periodic_reports.RUNNING_WEEKLY_TOTALS_SQL,
    periodic_reports.profit_with_refunds: periodic_reports.RESTATED_WEEKS_SQL,
    periodic_reports.expense_mix_monthly: periodic_reports.EXPENSE_MIX_SQL,
    periodic_reports.top_sellers_weekly: periodic_reports.TOP_SELLERS_SQL,
    periodic_reports.product_revenue_pareto: periodic_reports.PRODUCT_PARETO_SQL,
    periodic_reports.newest_sales: periodic_reports.LATEST_SALES_SQL,
    employees.employee_history_stream: employees.EMPLOYEE_HISTORY_SQL,
    employees.employee_history_feed: employees.HISTORY_CHANGES_SQL,
    employees.employee_history_collapsed: employees.COLLAPSED_HISTORY_SQL,
    employees.employee_change_images: employees.CHANGE_IMAGES_SQL,
    employees.active_roster: employees.ROSTER_SQL,
    employees.employee_history_listing: employees.HISTORY_LISTING_SQL,
    employees.daily_headcount: employees.HEADCOUNT_SQL,
    employees.region_transfer_flows: employees.TRANSFER_FLOWS_SQL,
    employees.monthly_payroll: employees.PAYROLL_SQL,
    employees.payroll_reconciliation: employees.PAYROLL_RECONCILIATION_SQL,
    employees.sales_with_employee_version: employees.SALES_WITH_SELLER_SQL,
    employees.department_monthly_profit: employees.DEPARTMENT_PROFIT_SQL,
    loads.batch_sales_load: loads.LOADED_SALES_SQL,
    loads.batch_expenses_load: loads.LOADED_EXPENSES_SQL,
    loads.batch_rejects: loads.REJECTS_SQL,
    loads.batch_employee_history: loads.LOADED_HISTORY_SQL,
    loads.employee_initial_load: loads.INITIAL_HISTORY_SQL,
    loads.batch_regions_refresh: loads.LOADED_REGIONS_SQL,
    loads.recent_sales_summary: loads.RECENT_SALES_SQL,
    loads.id_counters_upsert: loads.ID_COUNTERS_SQL,
    loads.time_cursors_advance: loads.TIME_CURSORS_SQL,
    bookings.booked_sales_upsert: bookings.MERGED_BOOKINGS_SQL,
    bookings.booked_sales_upsert_stream: bookings.LATEST_BOOKINGS_SQL,
    bookings.upsert_change_feed: bookings.MERGE_CHANGES_SQL,
    bookings.upsert_flow_end_to_end: bookings.MERGED_TOTALS_SQL,
    bookings.change_feed_read: bookings.UNREAD_CHANGES_SQL,
    bookings.change_feed_daily_net: bookings.DAILY_NET_SQL,
    bookings.version_cursor_advance: bookings.VERSION_CURSORS_SQL,
    bookings.commit_history: bookings.COMMIT_HISTORY_SQL,
    bookings.booked_sales_at_version: bookings.RESTORED_BOOKINGS_SQL,
    bookings.booked_feed_drift: bookings.FEED_DRIFT_SQL,
    bookings.redated_sales: bookings.REDATED_SALES_SQL,
    bookings.publish_booked_sales: bookings.BOOKING_MESSAGES_SQL,
    audits.message_accounting_daily: audits.MESSAGE_OUTCOMES_SQL,
    audits.payload_field_census: audits.PAYLOAD_FIELD_PROFILE_SQL,
    audits.rule_set_comparison: audits.RULE_SET_COMPARISON_SQL,
    audits.conflicting_resends: audits.CONFLICTING_RESENDS_SQL,
    audits.offset_gap_audit: audits.OFFSET_GAPS_SQL,
    audits.orphan_facts: audits.ORPHAN_FACTS_SQL,
    audits.change_chain_audit: audits.INCONSISTENT_CHANGES_SQL,
    audits.watermark_loss_by_delay: audits.WATERMARK_LOSS_SQL,
    repairs.replay_from_bronze: repairs.REPLAY_DIFFERENCE_SQL,
    repairs.week_of_month_repair: repairs.WEEK_NUMBERS_SQL,
    repairs.quarantine_region_repair: repairs.REGION_REPAIRS_SQL,
    repairs.quarantine_resend_repair: repairs.RESEND_REPAIRS_SQL,
    estimates.heavy_keys_approx: estimates.HEAVY_HITTERS_SQL,
    estimates.expense_outliers_clipped: estimates.CLIPPED_OUTLIERS_SQL,
    estimates.seller_productivity_factors: estimates.SELLER_FACTORS_SQL,
    flows.stream_flow_end_to_end: flows.STREAM_FLOW_TOTALS_SQL,
    flows.batch_flow_end_to_end: flows.BATCH_FLOW_TOTALS_SQL,
    serving.warehouse_tables_by_name: serving.NAMED_TABLE_TOTALS_SQL,
    serving.stored_reports_dashboard: serving.DASHBOARD_SQL,
    serving.warehouse_reset_rebuild: serving.REBUILD_TOTALS_SQL,
}

# Reports with one approximate distinct count. Each maps to its exact-count reference SQL and a
# {ratio column: numerator column} dict for the ratios that use the count as their denominator.
UNITS_PER_PRODUCT = {"avg_units_per_prod": "total_units_sold"}
SPEND_PER_EMPLOYEE = {"amt_spent_per_emp": "total_spent"}
APPROXIMATE_QUERIES = {
    windowed_reports.hourly_sales_stream: (
        windowed_reports.EXACT_HOURLY_SALES_SQL,
        UNITS_PER_PRODUCT,
    ),
    windowed_reports.hourly_expenses_stream: (
        windowed_reports.EXACT_HOURLY_EXPENSES_SQL,
        SPEND_PER_EMPLOYEE,
    ),
    windowed_reports.daily_sales_stream: (
        windowed_reports.EXACT_DAILY_SALES_SQL,
        UNITS_PER_PRODUCT,
    ),
    periodic_reports.week_to_date_profit: (periodic_reports.EXACT_WEEK_TO_DATE_SQL, {}),
    periodic_reports.previous_week_profit: (
        periodic_reports.EXACT_WEEKLY_HISTORY_SQL,
        {},
    ),
}

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected tests' queries concurrently, since a single small query leaves most cores idle."""

    def run_query(query, data_dir):
        return from_spark(query(spark, data_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["dataset"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, dataset): pool.submit(
            run_query, query, request.getfixturevalue(dataset)
        )
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(outcomes, request, query, dataset):
    expected = query_duckdb(request.getfixturevalue(dataset), EXACT_QUERIES[query])
    assert_same_table(outcomes[query, dataset].result(), expected)
    assert expected.num_rows or dataset == "empty"


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_report_matches_reference_sql_within_tolerance(
    outcomes, request, query, dataset
):
    sql, ratios = APPROXIMATE_QUERIES[query]
    actual = outcomes[query, dataset].result()
    expected = query_duckdb(request.getfixturevalue(dataset), sql)
    (count_col,) = [name for name in expected.column_names if name.startswith("uniq_")]
    assert actual.schema == expected.schema
    assert_same_table(
        actual.drop([count_col, *ratios]), expected.drop([count_col, *ratios])
    )

    columns = [expected.column_names[0], "region_id", count_col]
    for (*_, approx_count), (*_, exact_count) in zip(
        rows(actual, *columns), rows(expected, *columns), strict=True
    ):
        assert approx_count == pytest.approx(exact_count, rel=0.05)
    for ratio_col, numerator_col in ratios.items():
        for ratio, numerator, approx_count in rows(
            actual, ratio_col, numerator_col, count_col
        ):
            rounded = (
                (Decimal(numerator) / approx_count).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                if approx_count
                else None
            )
            assert ratio == (None if rounded is None else float(rounded))
