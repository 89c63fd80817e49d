"""Reports over the raw tables against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starledger import jobs
from starledger.operators import integrity, scd
from starledger.plans import billing, funnel, recommendations, revenue, snapshots, usage
from starledger.sources import product_warehouse
from starledger.streaming import customer_feed, ingest, usage_stream

from conftest import assert_same_rows

CASES = [
    (jobs.daily_sales_rollup_job, revenue.DAILY_SALES_ROLLUP_SQL, False),
    (jobs.store_type_revenue_job, revenue.STORE_TYPE_REVENUE_SQL, False),
    (jobs.supplier_revenue_job, revenue.SUPPLIER_REVENUE_SQL, False),
    (jobs.brand_region_revenue_job, revenue.BRAND_REGION_REVENUE_SQL, False),
    (jobs.weekend_holiday_sales_job, revenue.WEEKEND_HOLIDAY_SALES_SQL, False),
    (jobs.fiscal_quarter_revenue_job, revenue.FISCAL_QUARTER_REVENUE_SQL, False),
    (jobs.discount_band_margin_job, revenue.DISCOUNT_BAND_MARGIN_SQL, False),
    (jobs.new_vs_returning_revenue_job, revenue.NEW_VS_RETURNING_REVENUE_SQL, False),
    (jobs.customer_rfm_scores_job, revenue.CUSTOMER_RFM_SCORES_SQL, False),
    (jobs.customer_spend_quartiles_job, revenue.CUSTOMER_SPEND_QUARTILES_SQL, False),
    (jobs.rep_commission_by_month_job, revenue.REP_COMMISSION_BY_MONTH_SQL, False),
    (jobs.year_over_year_category_growth_job, revenue.YEAR_OVER_YEAR_CATEGORY_GROWTH_SQL, False),
    (jobs.inactive_catalog_sales_job, revenue.INACTIVE_CATALOG_SALES_SQL, False),
    (jobs.customer_revenue_concentration_job, revenue.CUSTOMER_REVENUE_CONCENTRATION_SQL, False),
    (jobs.hourly_sales_pattern_job, revenue.HOURLY_SALES_PATTERN_SQL, False),
    (jobs.late_sales_report_job, revenue.LATE_SALES_REPORT_SQL, False),
    (jobs.daily_revenue_anomalies_job, revenue.DAILY_REVENUE_ANOMALIES_SQL, False),
    (jobs.supplier_country_revenue_job, revenue.SUPPLIER_COUNTRY_REVENUE_SQL, False),
    (jobs.events_per_dau_job, usage.EVENTS_PER_DAU_SQL, False),
    (jobs.monthly_active_customers_job, usage.MONTHLY_ACTIVE_CUSTOMERS_SQL, False),
    (jobs.platform_usage_mix_job, usage.PLATFORM_USAGE_MIX_SQL, False),
    (jobs.usage_anomalies_job, usage.USAGE_ANOMALIES_SQL, False),
    (jobs.usage_sessions_job, usage.USAGE_SESSIONS_SQL, False),
    (jobs.feature_adoption_job, usage.FEATURE_ADOPTION_SQL, False),
    (jobs.weekly_feature_retention_job, usage.WEEKLY_FEATURE_RETENTION_SQL, False),
    (jobs.retention_30_60_90_job, usage.RETENTION_30_60_90_SQL, False),
    (jobs.declining_usage_job, usage.DECLINING_USAGE_SQL, True),
    (jobs.usage_rating_correlation_job, usage.USAGE_RATING_CORRELATION_SQL, False),
    (jobs.lowest_rated_features_job, usage.LOWEST_RATED_FEATURES_SQL, True),
    (jobs.feature_rating_trend_job, usage.FEATURE_RATING_TREND_SQL, False),
    (jobs.feature_rating_by_usage_job, usage.FEATURE_RATING_BY_USAGE_SQL, False),
    (jobs.feature_usage_by_plan_job, usage.FEATURE_USAGE_BY_PLAN_SQL, False),
    (jobs.upgrade_triggers_job, usage.UPGRADE_TRIGGERS_SQL, False),
    (jobs.arpu_by_region_plan_job, usage.ARPU_BY_REGION_PLAN_SQL, False),
    (jobs.adoption_speed_segments_job, usage.ADOPTION_SPEED_SEGMENTS_SQL, False),
    (jobs.customer_profile_job, usage.CUSTOMER_PROFILE_SQL, False),
    (jobs.plan_mrr_by_month_job, billing.PLAN_MRR_BY_MONTH_SQL, False),
    (jobs.payment_retry_recovery_job, billing.PAYMENT_RETRY_RECOVERY_SQL, False),
    (jobs.plan_churn_by_month_job, billing.PLAN_CHURN_BY_MONTH_SQL, False),
    (jobs.revenue_decomposition_job, billing.REVENUE_DECOMPOSITION_SQL, False),
    (jobs.check_not_null_job, integrity.CHECK_NOT_NULL_SQL, False),
    (jobs.check_unique_job, integrity.CHECK_UNIQUE_SQL, False),
    (jobs.check_foreign_keys_job, integrity.CHECK_FOREIGN_KEYS_SQL, False),
    (jobs.check_domains_job, integrity.CHECK_DOMAINS_SQL, False),
    (jobs.derive_profit_job, integrity.DERIVE_PROFIT_SQL, False),
    (jobs.assign_surrogate_keys_job, integrity.ASSIGN_SURROGATE_KEYS_SQL, False),
    (jobs.quarantine_invalid_sales_job, integrity.QUARANTINE_INVALID_SALES_SQL, False),
    (jobs.dedupe_sales_job, integrity.DEDUPE_SALES_SQL, False),
    (jobs.upsert_customers_job, scd.UPSERT_CUSTOMERS_SQL, False),
    (jobs.customer_history_scd2_job, scd.CUSTOMER_HISTORY_SCD2_SQL, False),
    (jobs.usage_hourly_counts_stream_job, usage_stream.HOURLY_FEATURE_COUNTS_SQL, False),
    (jobs.sales_stream_running_totals_job, usage_stream.DAILY_SALES_TOTALS_SQL, False),
    (jobs.ingest_sales_incremental_job, ingest.INGESTED_SALES_SQL, False),
    (jobs.ingest_usage_events_job, ingest.INGESTED_USAGE_EVENTS_SQL, False),
    (jobs.apply_customer_feed_job, customer_feed.CHANGED_HISTORIES_SQL, False),
    (jobs.load_product_warehouse_job, product_warehouse.PRODUCT_WAREHOUSE_SQL, False),
    (jobs.product_recommendations_job, recommendations.PRODUCT_RECOMMENDATIONS_SQL, False),
    (jobs.feature_paths_job, usage.FEATURE_PATHS_SQL, False),
    (jobs.payment_failure_by_plan_job, billing.PAYMENT_FAILURE_BY_PLAN_SQL, False),
    (jobs.subscription_survival_job, billing.SUBSCRIPTION_SURVIVAL_SQL, False),
    (jobs.unpaid_product_use_job, billing.UNPAID_PRODUCT_USE_SQL, False),
    (jobs.store_opening_cohort_revenue_job, revenue.STORE_OPENING_COHORT_REVENUE_SQL, False),
    (jobs.customer_month_snapshot_job, snapshots.CUSTOMER_MONTH_SNAPSHOT_SQL, False),
    (jobs.signup_to_paid_funnel_job, funnel.SIGNUP_TO_PAID_FUNNEL_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)
