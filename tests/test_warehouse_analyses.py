"""The warehouse analyses against DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from starledger import jobs
from starledger.plans import customers, reps, sales
from starledger.sources import warehouse

from conftest import assert_same_rows

CASES = [
    (jobs.top_products_job, sales.TOP_PRODUCTS_SQL, True),
    (jobs.monthly_sales_trend_job, sales.MONTHLY_SALES_TREND_SQL, True),
    (jobs.quarterly_category_growth_job, sales.QUARTERLY_CATEGORY_GROWTH_SQL, True),
    (jobs.category_dashboard_job, sales.CATEGORY_DASHBOARD_SQL, True),
    (jobs.customer_type_summary_job, customers.CUSTOMER_TYPE_SUMMARY_SQL, True),
    (jobs.customer_value_segments_job, customers.CUSTOMER_VALUE_SEGMENTS_SQL, True),
    (jobs.cohort_retention_job, customers.COHORT_RETENTION_SQL, True),
    (jobs.clv_churn_risk_job, customers.CLV_CHURN_RISK_SQL, True),
    (jobs.customer_tier_revenue_job, customers.CUSTOMER_TIER_REVENUE_SQL, True),
    (jobs.top_sales_reps_job, reps.TOP_SALES_REPS_SQL, True),
    (jobs.rep_scorecard_job, reps.REP_SCORECARD_SQL, True),
    (jobs.calendar_dimension_job, warehouse.CALENDAR_DIMENSION_SQL, False),
    (jobs.sales_summary_view_job, warehouse.SALES_SUMMARY_VIEW_SQL, False),
    (jobs.load_warehouse_job, warehouse.LOAD_WAREHOUSE_SQL, False),
    (jobs.table_row_counts_job, warehouse.TABLE_ROW_COUNTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)
