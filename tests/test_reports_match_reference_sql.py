"""Every report with an exact definition returns what its DuckDB statement returns."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from ordersift.plans import jobs, reports
from ordersift.plans import reference_sql as R

CASES = {
    "monthly_revenue": (reports.monthly_revenue, R.MONTHLY_REVENUE),
    "total_period_change": (reports.total_period_change, R.TOTAL_PERIOD_CHANGE),
    "category_quarter_revenue": (reports.category_quarter_revenue, R.CATEGORY_QUARTER_REVENUE),
    "category_change": (reports.category_change, R.CATEGORY_CHANGE),
    "product_change": (reports.product_change, R.PRODUCT_CHANGE),
    "return_rate_by_category": (reports.return_rate_by_category, R.RETURN_RATE_BY_CATEGORY),
    "new_vs_returning_revenue": (reports.new_vs_returning_revenue, R.NEW_VS_RETURNING_REVENUE),
    "category_change_aligned": (reports.category_change_aligned, R.CATEGORY_CHANGE_ALIGNED),
    "align_periods": (reports.align_periods, R.ALIGN_PERIODS),
    "order_count_matrix": (reports.order_count_matrix, R.ORDER_COUNT_MATRIX),
    "aov_matrix": (reports.aov_matrix, R.AOV_MATRIX),
    "customer_lifetime_value": (reports.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE),
    "drop_exact_duplicates": (reports.drop_exact_duplicates, R.DROP_EXACT_DUPLICATES),
    "normalize_labels": (reports.normalize_labels, R.NORMALIZE_LABELS),
    "nullify_sentinels": (reports.nullify_sentinels, R.NULLIFY_SENTINELS),
    "replace_country_aliases": (reports.replace_country_aliases, R.REPLACE_COUNTRY_ALIASES),
    "parse_mixed_dates": (reports.parse_mixed_dates, R.PARSE_MIXED_DATES),
    "fill_constants": (reports.fill_constants, R.FILL_CONSTANTS),
    "impute_category_median": (reports.impute_category_median, R.IMPUTE_CATEGORY_MEDIAN),
    "replace_price_outliers": (reports.replace_price_outliers, R.REPLACE_PRICE_OUTLIERS),
    "drop_undated_rows": (reports.drop_undated_rows, R.DROP_UNDATED_ROWS),
    "add_revenue_calendar": (reports.add_revenue_calendar, R.ADD_REVENUE_CALENDAR),
    "completed_orders": (reports.completed_orders, R.COMPLETED_ORDERS),
    "known_customers": (reports.known_customers, R.KNOWN_CUSTOMERS),
    "filter_period": (reports.filter_period, R.FILTER_PERIOD),
    "slice_orders": (reports.slice_orders, R.SLICE_ORDERS),
    "ntile_segments": (reports.ntile_segments, R.NTILE_SEGMENTS),
    "quantile_segments": (reports.quantile_segments, R.QUANTILE_SEGMENTS),
    "join_segments": (reports.join_segments, R.JOIN_SEGMENTS),
    "lookup_segments": (reports.lookup_segments, R.LOOKUP_SEGMENTS),
    "segment_quarter_revenue": (reports.segment_quarter_revenue, R.SEGMENT_QUARTER_REVENUE),
    "segment_change": (reports.segment_change, R.SEGMENT_CHANGE),
    "top_customers": (reports.top_customers, R.TOP_CUSTOMERS),
    "total_revenue_measure": (reports.total_revenue_measure, R.TOTAL_REVENUE_MEASURE),
    "period_revenue": (reports.period_revenue, R.PERIOD_REVENUE),
    "period_growth": (reports.period_growth, R.PERIOD_GROWTH),
    "total_orders_measure": (reports.total_orders_measure, R.TOTAL_ORDERS_MEASURE),
    "average_order_value_measure": (reports.average_order_value_measure, R.AVERAGE_ORDER_VALUE_MEASURE),
    "kpi_summary": (reports.kpi_summary, R.KPI_SUMMARY),
    "growth_alerts": (reports.growth_alerts, R.GROWTH_ALERTS),
    "measure_trend": (reports.measure_trend, R.MEASURE_TREND),
    "dashboard_refresh": (reports.dashboard_refresh, R.DASHBOARD_REFRESH),
    "profile_shape": (reports.profile_shape, R.PROFILE_SHAPE),
    "profile_schema": (reports.profile_schema, R.PROFILE_SCHEMA),
    "profile_nulls": (reports.profile_nulls, R.PROFILE_NULLS),
    "profile_nulls_cleaned": (reports.profile_nulls_cleaned, R.PROFILE_NULLS_CLEANED),
    "count_duplicate_rows": (reports.count_duplicate_rows, R.COUNT_DUPLICATE_ROWS),
    "count_duplicate_keys": (reports.count_duplicate_keys, R.COUNT_DUPLICATE_KEYS),
    "describe_numeric": (reports.describe_numeric, R.DESCRIBE_NUMERIC),
    "cleaning_audit": (reports.cleaning_audit, R.CLEANING_AUDIT),
    "preview_rows": (reports.preview_rows, R.PREVIEW_ROWS),
    "sort_rows": (reports.sort_rows, R.SORT_ROWS),
    "conflicting_order_ids": (reports.conflicting_order_ids, R.CONFLICTING_ORDER_IDS),
    "late_rows_report": (reports.late_rows_report, R.LATE_ROWS_REPORT),
    "cleaning_quality_report": (reports.cleaning_quality_report, R.CLEANING_QUALITY_REPORT),
    "revenue_decline_diagnosis": (reports.revenue_decline_diagnosis, R.REVENUE_DECLINE_DIAGNOSIS),
    "validate_orders_against_catalog": (jobs.validate_orders_against_catalog, R.VALIDATE_ORDERS_AGAINST_CATALOG),
    "upsert_latest_orders": (jobs.upsert_latest_orders, R.UPSERT_LATEST_ORDERS),
    "clean_orders_job": (jobs.clean_orders_job, R.CLEANED_ORDERS),
    "publish_orders_table": (jobs.publish_orders_table, R.CLEANED_ORDERS),
    "bi_extract_export": (jobs.bi_extract_export, R.COMPLETED_ORDERS),
    "write_raw_csv": (jobs.write_raw_csv, R.RAW_ORDER_COLUMNS),
    "query_table": (jobs.query_table, R.CATEGORY_CHANGE),
    "hidden_decline_search": (reports.hidden_decline_search, R.HIDDEN_DECLINES),
    "stockout_episodes": (reports.stockout_episodes, R.STOCKOUT_EPISODES),
    "revenue_completeness": (reports.revenue_completeness, R.REVENUE_COMPLETENESS),
    "price_volume_mix": (reports.price_volume_mix, R.PRICE_VOLUME_MIX),
    "customer_switching": (reports.customer_switching, R.CUSTOMER_SWITCHING),
    "cohort_retention": (reports.cohort_retention, R.COHORT_RETENTION),
}


def _frames(spark, data_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, data_dir).toPandas()
    want = duck(data_dir).sql(R.with_cleaning_steps(sql)).df()
    return got, want


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    got, want = _frames(spark, small_dir, name)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["category_change", "product_change", "return_rate_by_category", "new_vs_returning_revenue", "dashboard_refresh", "ntile_segments", "quantile_segments",
                                  "hidden_decline_search", "stockout_episodes", "revenue_completeness", "price_volume_mix",
                                  "customer_switching", "cohort_retention", "cleaning_audit", "upsert_latest_orders", "sort_rows", "conflicting_order_ids"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got, want = _frames(spark, odd_dir, name)
    assert_same_rows(got, want)
