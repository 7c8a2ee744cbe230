"""Tests comparing every named query that has an exact result with its reference SQL in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from tillhouse.customers import queries as customers
from tillhouse.customers import sql as customers_sql
from tillhouse.forecasting import queries as forecasting
from tillhouse.forecasting import sql as forecasting_sql
from tillhouse.plans import queries as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import queries as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import queries as reports
from tillhouse.reports import sql as reports_sql
from tillhouse.warehouse import queries as warehouse
from tillhouse.warehouse import sql as warehouse_sql

ORDERED_QUERIES = {
    reports.revenue_by_category: reports_sql.REVENUE_BY_CATEGORY,
    reports.revenue_by_region: reports_sql.REVENUE_BY_REGION,
    reports.top_customers: reports_sql.TOP_CUSTOMERS,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.monthly_trend: reports_sql.MONTHLY_TREND,
    reports.mom_growth: reports_sql.MOM_GROWTH,
    reports.mom_report: reports_sql.MOM_REPORT,
    reports.seasonality: reports_sql.SEASONALITY,
    reports.cumulative_revenue: reports_sql.CUMULATIVE_REVENUE,
    reports.chart_bar_labels: reports_sql.CHART_BAR_LABELS,
    customers.rfm_scores: customers_sql.RFM_SCORES,
    customers.rfm_segments: customers_sql.RFM_SEGMENTS,
    customers.rfm_segments_best_high: customers_sql.RFM_SEGMENTS_BEST_HIGH,
    customers.rfm_segment_counts: customers_sql.RFM_SEGMENT_COUNTS,
}
UNORDERED_QUERIES = {
    plans.load_and_chart_export: plans_sql.EXTRACT_CHARTS,
    plans.quarantine_replay: plans_sql.DAYS_AROUND_REPLAY,
    reports.products_bought_together: reports_sql.PRODUCT_PAIRS,
    plans.extract_load_and_export: plans_sql.EXTRACT_LOAD_REPORTS,
    plans.warehouse_full_reload: plans_sql.FULL_RELOAD_AUDIT,
    plans.incremental_warehouse_load: plans_sql.MONTHS_AFTER_INCREMENTAL_LOAD,
    plans.analysis_export: plans_sql.ANALYSIS_EXPORT_TOTALS,
    plans.flat_sales_export: plans_sql.FLAT_SALES,
    plans.scheduled_refresh: plans_sql.REFRESHED_SEGMENTS,
    quality.csv_header_check: quality_sql.CSV_HEADER_CHECK,
    quality.extract_quarantine: quality_sql.EXTRACT_QUARANTINE,
    quality.extract_batch_gate: quality_sql.EXTRACT_BATCH_GATE,
    quality.dimension_conflicts: quality_sql.DIMENSION_CONFLICTS,
    quality.repeated_lines_audit: quality_sql.REPEATED_LINES_AUDIT,
    quality.region_attribution_gap: quality_sql.REGION_ATTRIBUTION_GAP,
    quality.product_identity_groups: quality_sql.PRODUCT_IDENTITY_GROUPS,
    quality.warehouse_reconciliation: quality_sql.WAREHOUSE_RECONCILIATION,
    warehouse.dim_date: warehouse_sql.DIM_DATE,
    warehouse.dim_customer: warehouse_sql.DIM_CUSTOMER,
    warehouse.dim_product: warehouse_sql.DIM_PRODUCT,
    warehouse.fact_sales: warehouse_sql.FACT_SALES,
    warehouse.fact_key_lookup: warehouse_sql.FACT_KEY_LOOKUP,
    warehouse.merge_new_customers: warehouse_sql.MERGE_NEW_CUSTOMERS,
    warehouse.upsert_products: warehouse_sql.UPSERT_PRODUCTS,
    warehouse.monthly_revenue_upsert: warehouse_sql.MONTHLY_REVENUE_UPSERT,
    warehouse.customer_location_history: warehouse_sql.CUSTOMER_LOCATION_HISTORY,
    warehouse.publish_views: warehouse_sql.PUBLISHED_VIEW_TOTALS,
    reports.top_products_by_region: reports_sql.TOP_PRODUCTS_BY_REGION,
    reports.category_contribution: reports_sql.CATEGORY_CONTRIBUTION,
    reports.region_contribution: reports_sql.REGION_CONTRIBUTION,
    reports.product_revenue_concentration: reports_sql.PRODUCT_REVENUE_CONCENTRATION,
    reports.weekday_revenue: reports_sql.WEEKDAY_REVENUE,
    reports.product_mom_growth: reports_sql.PRODUCT_MOM_GROWTH,
    reports.state_yoy_growth: reports_sql.STATE_YOY_GROWTH,
    reports.revenue_cube: reports_sql.REVENUE_CUBE,
    reports.order_value_summary: reports_sql.ORDER_VALUE_SUMMARY,
    customers.rfm_metrics: customers_sql.RFM_METRICS,
    customers.rfm_scores_by_region: customers_sql.RFM_SCORES_BY_REGION,
    customers.rfm_segment_migration: customers_sql.RFM_SEGMENT_MIGRATION,
    customers.rfm_segment_history: customers_sql.RFM_SEGMENT_HISTORY,
    customers.rfm_segment_category_revenue: customers_sql.RFM_SEGMENT_CATEGORY_REVENUE,
    customers.customer_cohort_retention: customers_sql.CUSTOMER_COHORT_RETENTION,
    customers.customer_cumulative_spend: customers_sql.CUSTOMER_CUMULATIVE_SPEND,
    forecasting.monthly_sales_series: forecasting_sql.MONTHLY_SALES_SERIES,
    forecasting.weekly_product_series: forecasting_sql.WEEKLY_PRODUCT_SERIES,
    forecasting.daily_revenue_spikes: forecasting_sql.DAILY_REVENUE_SPIKES,
    forecasting.forecast_trend_seasonal: forecasting_sql.FORECAST_TREND_SEASONAL,
    forecasting.forecast_holt_winters: forecasting_sql.FORECAST_HOLT_WINTERS,
    forecasting.forecast_seasonal_naive: forecasting_sql.FORECAST_SEASONAL_NAIVE,
    forecasting.forecast_backtest: forecasting_sql.FORECAST_BACKTEST,
    forecasting.forecast_sparse_products: forecasting_sql.FORECAST_SPARSE_PRODUCTS,
}


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), ORDERED_QUERIES[query], data_dir, ordered=True
    )


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_unordered_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), UNORDERED_QUERIES[query], data_dir)
