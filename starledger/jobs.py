"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler calls.  Each reads the raw Parquet
tables it needs with their declared schemas, runs one analysis or pipeline
step with its default parameters, and returns the result DataFrame.  Jobs
that write (the warehouse load, rollups, streams) write under the shared
checkpoint folder unless given another location.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import calendar_dimension, day_from_id
from starledger.operators import integrity, scd
from starledger.operators.cleaning import (distinct_events, distinct_feedback, distinct_sales,
                                           drop_copies, spread_by_key)
from starledger.plans import billing, buyer_summaries, models, usage
from starledger.plans import customers as cust
from starledger.plans import recommendations as recommend
from starledger.plans import reps
from starledger.plans import revenue as rev
from starledger.plans import sales
from starledger.plans import synthetic as synth
from starledger.plans.feedback import feature_complaint_terms
from starledger.plans.funnel import signup_to_paid_funnel
from starledger.plans.snapshots import customer_month_snapshot, write_by_month
from starledger.session import checkpoint_dir
from starledger.sources import warehouse as whm
from starledger.sources.product_warehouse import load_product_warehouse
from starledger.streaming import customer_feed as feed
from starledger.streaming import ingest
from starledger.streaming import usage_stream as stream
from starledger.sources.raw import RawTables
from starledger.sources.warehouse import Warehouse


def _wh(spark: SparkSession, location: str) -> Warehouse:
    """The validated warehouse of the raw tables, loaded once and then read."""
    return whm.open_warehouse(spark, location)


# --- warehouse analyses -------------------------------------------------------

def top_products_job(spark: SparkSession, location: str) -> DataFrame:
    """Products ranked by the year's revenue; namesakes stay separate rows."""
    return sales.top_products(_wh(spark, location))


def customer_type_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Buyers, mean sale, sales and revenue per customer type, all time."""
    return cust.customer_type_summary(_wh(spark, location))


def monthly_sales_trend_job(spark: SparkSession, location: str) -> DataFrame:
    """Per month of ``year`` with sales: count, revenue and mean sale."""
    return sales.monthly_sales_trend(_wh(spark, location))


def top_sales_reps_job(spark: SparkSession, location: str) -> DataFrame:
    """Active reps ranked by the year's revenue."""
    return reps.top_sales_reps(_wh(spark, location))


def quarterly_category_growth_job(spark: SparkSession, location: str) -> DataFrame:
    """Category revenue per calendar quarter and growth over the category's previous
    observed quarter (crossing years, skipping empty quarters)."""
    return sales.quarterly_category_growth(_wh(spark, location))


def customer_value_segments_job(spark: SparkSession, location: str) -> DataFrame:
    """Buyers banded by lifetime spend within each customer type."""
    return cust.customer_value_segments(_wh(spark, location))


def cohort_retention_job(spark: SparkSession, location: str) -> DataFrame:
    """Acquisition-month cohorts and the share buying N months later."""
    return cust.cohort_retention(_wh(spark, location))


def category_dashboard_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly category revenue with running total, three-row moving average, rank within
    the category and share of the month's revenue."""
    return sales.category_dashboard(_wh(spark, location))


def clv_churn_risk_job(spark: SparkSession, location: str) -> DataFrame:
    """Repeat buyers with historical lifetime value, churn risk, spend quartile and
    retention priority."""
    return cust.clv_churn_risk(_wh(spark, location))


def rep_scorecard_job(spark: SparkSession, location: str) -> DataFrame:
    """Each rep and category against the year's sale statistics."""
    return reps.rep_scorecard(_wh(spark, location))


# --- warehouse building -------------------------------------------------------

def calendar_dimension_job(spark: SparkSession, location: str) -> DataFrame:
    """One row per day of 2020-2024 with calendar, ISO-week, fiscal and holiday fields."""
    return calendar_dimension(spark, holidays=RawTables(spark, location).holiday_dates)


def load_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    """Create, validate and write the warehouse, then report per table."""
    return whm.load_warehouse(spark, location)


def table_row_counts_job(spark: SparkSession, location: str) -> DataFrame:
    """Audit: rows in each of the seven loaded tables."""
    return whm.table_row_counts(_wh(spark, location))


def describe_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    """Register the loaded tables and the sales view in the catalog; return the data
    dictionary of the tables."""
    return whm.describe_warehouse(_wh(spark, location))


def sales_summary_view_job(spark: SparkSession, location: str) -> DataFrame:
    """Each sale with product, customer, store, date and rep labels; registered as a
    temporary view named ``view_name``."""
    return whm.sales_summary_view(_wh(spark, location))


# --- shared inputs --------------------------------------------------------------

def _raw(spark: SparkSession, location: str) -> RawTables:
    return RawTables(spark, location)


def _sales(raw: RawTables) -> DataFrame:
    return distinct_sales(raw.fact_sales)


def _events(raw: RawTables) -> DataFrame:
    return distinct_events(raw.fact_usage)


def _feedback(raw: RawTables) -> DataFrame:
    return distinct_feedback(raw.fact_feedback)


def _out(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _cols(df: DataFrame, names: str) -> DataFrame:
    return df.select(*[c.strip() for c in names.split(",")])


# --- sales reports ----------------------------------------------------------------

def daily_sales_rollup_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the daily rollup of the sales that arrived within 30 days, then bring the
    months that later ones touch up to date, and read it back."""
    raw = _raw(spark, location)
    target = _out(spark, "daily_sales_rollup")
    late = F.coalesce(F.datediff(F.to_date("created_at"), day_from_id(F.col("date_id"))) > 30,
                      F.lit(False))
    rev.write_daily_rollup(raw.fact_sales.where(~late), raw.dim_product, target)
    rev.write_daily_rollup(raw.fact_sales, raw.dim_product, target,
                           touched_days=raw.fact_sales.where(late).select("date_id"))
    return rev.read_daily_rollup(spark, target)


def store_type_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Yearly revenue per store type and its share of the year."""
    raw = _raw(spark, location)
    return _cols(rev.store_type_revenue(_sales(raw), raw.dim_store),
                 "year, store_type, stores, sales, revenue, share_pct")


def supplier_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and products sold per supplier; unknown suppliers fold into one row
    with a NULL supplier."""
    raw = _raw(spark, location)
    return _cols(rev.supplier_revenue(_sales(raw), raw.dim_product, raw.dim_supplier),
                 "supplier_id, supplier_name, rating, products_sold, sales, revenue, profit")


def brand_region_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Brand revenue per customer region, ranked within the region."""
    raw = _raw(spark, location)
    return _cols(rev.brand_region_revenue(_sales(raw), raw.dim_product, raw.dim_customer),
                 "region, brand, customers, sales, revenue, brand_rank")


def weekend_holiday_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per day on holidays, weekends and working days, per year."""
    raw = _raw(spark, location)
    return _cols(rev.weekend_holiday_sales(spark, _sales(raw), raw.holiday_dates),
                 "year, day_kind, days, sales, revenue, revenue_per_day")


def fiscal_quarter_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Sales, revenue and profit per category and fiscal quarter (year from April)."""
    raw = _raw(spark, location)
    return _cols(rev.fiscal_quarter_revenue(_sales(raw), raw.dim_product),
                 "fiscal_year, fiscal_quarter, product_category, sales, revenue, profit")


def discount_band_margin_job(spark: SparkSession, location: str) -> DataFrame:
    """Discount depth (discount per unit over unit price) against margin."""
    raw = _raw(spark, location)
    return _cols(rev.discount_band_margin(_sales(raw), raw.dim_product),
                 "product_category, discount_band, sales, revenue, profit, margin_pct")


def new_vs_returning_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue from buyers in their first month against the rest."""
    return _cols(rev.new_vs_returning_revenue(_sales(_raw(spark, location))),
                 "month, new_customers, new_revenue, returning_customers, returning_revenue")


def customer_rfm_scores_job(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buyer."""
    return rev.customer_rfm_scores(_sales(_raw(spark, location)))


def customer_spend_quartiles_job(spark: SparkSession, location: str) -> DataFrame:
    """Every buyer in one of four equal-count spend tiles, whole data set."""
    return _cols(rev.customer_spend_quartiles(_sales(_raw(spark, location))),
                 "customer_id, total_spent, quartile")


def rep_commission_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales, revenue and commission (revenue x the rep's rate) per rep."""
    raw = _raw(spark, location)
    return _cols(rev.rep_commission_by_month(_sales(raw), raw.dim_sales_rep),
                 "sales_rep_id, month, sales, revenue, commission_rate, commission")


def year_over_year_category_growth_job(spark: SparkSession, location: str) -> DataFrame:
    """Category revenue per year against the category's revenue the year before."""
    raw = _raw(spark, location)
    return _cols(rev.year_over_year_category_growth(_sales(raw), raw.dim_product),
                 "product_category, year, revenue, previous_year_revenue, yoy_pct")


def inactive_catalog_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Yearly sales and revenue through inactive products and through inactive reps."""
    raw = _raw(spark, location)
    return _cols(rev.inactive_catalog_sales(_sales(raw), raw.dim_product, raw.dim_sales_rep),
                 "year, inactive_product_sales, inactive_product_revenue, inactive_rep_sales, "
                 "inactive_rep_revenue")


def customer_revenue_concentration_job(spark: SparkSession, location: str) -> DataFrame:
    """Share of each year's revenue held by its top customer and top tenth."""
    return rev.customer_revenue_concentration(_sales(_raw(spark, location)))


def hourly_sales_pattern_job(spark: SparkSession, location: str) -> DataFrame:
    """Sales, revenue and mean sale by weekday (Monday 1) and hour of the sale time."""
    return _cols(rev.hourly_sales_pattern(_sales(_raw(spark, location))),
                 "day_of_week, hour, sales, revenue, avg_sale")


def late_sales_report_job(spark: SparkSession, location: str) -> DataFrame:
    """How many days after the sale day each sale arrived, per arrival month."""
    return _cols(rev.late_sales_report(_sales(_raw(spark, location))),
                 "arrival_month, lag_bucket, sales, revenue")


def daily_revenue_anomalies_job(spark: SparkSession, location: str) -> DataFrame:
    """Category-days whose revenue is ``threshold`` deviations from the mean of the
    previous ``window_days`` days (empty days count as zero)."""
    raw = _raw(spark, location)
    return rev.daily_revenue_anomalies(_sales(raw), raw.dim_product)


def approx_distinct_buyers_per_product_job(spark: SparkSession, location: str) -> DataFrame:
    """Exact sales and a HyperLogLog (DataSketches) estimate of distinct buyers per
    product; relative error about ``1.04 / sqrt(2**lg_k)``, exact while a product's
    buyers still fit the sketch's list mode."""
    return rev.approx_distinct_buyers_per_product(_sales(_raw(spark, location)))


def approx_sale_amount_quantiles_job(spark: SparkSession, location: str) -> DataFrame:
    """Approximate p50, p90 and p99 of sale amount per category (rank error about
    1/accuracy of the category's sales)."""
    raw = _raw(spark, location)
    return rev.approx_sale_amount_quantiles(_sales(raw), raw.dim_product)


def sample_sales_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Keep each sale independently with probability ``fraction``."""
    raw = _raw(spark, location)
    return rev.sample_sales_by_category(_sales(raw), raw.dim_product)


def rep_team_rollup_job(spark: SparkSession, location: str) -> DataFrame:
    """Walk the manager hierarchy: depth, root, team size and team revenue."""
    raw = _raw(spark, location)
    return rev.rep_team_rollup(raw.dim_sales_rep, _sales(raw))


# --- product usage and billing -----------------------------------------------------

def events_per_dau_job(spark: SparkSession, location: str) -> DataFrame:
    """Per day: events, daily active users and events per active user."""
    return usage.events_per_dau(_events(_raw(spark, location)))


def approx_daily_active_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """HyperLogLog estimate of distinct active customers per day."""
    return usage.approx_daily_active_customers(_raw(spark, location).fact_usage)


def monthly_active_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly active users split into new, retained and resurrected."""
    return _cols(usage.monthly_active_customers(_raw(spark, location).fact_usage),
                 "month, active_users, new_users, retained_users, resurrected_users")


def platform_usage_mix_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly events and users per normalised platform and each platform's share."""
    return _cols(usage.platform_usage_mix(_raw(spark, location).fact_usage),
                 "month, platform, events, users, share_pct")


def usage_anomalies_job(spark: SparkSession, location: str) -> DataFrame:
    """Customer-days whose event count is ``threshold`` population deviations from the
    customer's mean daily count, over every day from its first to its last active day
    (silent days count as zero)."""
    return usage.usage_anomalies(_events(_raw(spark, location)))


def usage_sessions_job(spark: SparkSession, location: str) -> DataFrame:
    """Sessions: runs of a customer's events with gaps of at most ``gap_minutes``."""
    return _cols(usage.usage_sessions(_events(_raw(spark, location))),
                 "customer_id, session_start, session_end, events, features, duration_seconds")


def feature_adoption_job(spark: SparkSession, location: str) -> DataFrame:
    """Share of eligible new users using each feature within ``days`` of signup."""
    raw = _raw(spark, location)
    return usage.feature_adoption(raw.dim_customer, raw.fact_usage)


def weekly_feature_retention_job(spark: SparkSession, location: str) -> DataFrame:
    """Per feature and Monday week of first use, share active n weeks later."""
    return usage.weekly_feature_retention(_raw(spark, location).fact_usage)


def retention_30_60_90_job(spark: SparkSession, location: str) -> DataFrame:
    """Per signup month and horizon n: share of eligible users active in days ``[n, n +
    window_days)`` after signup."""
    raw = _raw(spark, location)
    return _cols(usage.retention_30_60_90(raw.dim_customer, raw.fact_usage),
                 "signup_month, horizon_days, eligible_users, retained_users, retention_rate")


def declining_usage_job(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose events fell most from the prior window to the latest."""
    return usage.declining_usage(_raw(spark, location).fact_usage)


def usage_rating_correlation_job(spark: SparkSession, location: str) -> DataFrame:
    """Pearson correlation of a customer's event count and mean rating, over customers that
    gave feedback."""
    raw = _raw(spark, location)
    return usage.usage_rating_correlation(_events(raw), _feedback(raw))


def lowest_rated_features_job(spark: SparkSession, location: str) -> DataFrame:
    """Features with at least ``min_ratings`` ratings, lowest mean rating first."""
    return usage.lowest_rated_features(_feedback(_raw(spark, location)))


def feature_rating_trend_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly ratings and mean rating per feature, against the previous month's mean."""
    return _cols(usage.feature_rating_trend(_feedback(_raw(spark, location))),
                 "feature_id, month, ratings, avg_rating, previous_avg, change")


def feature_usage_by_plan_job(spark: SparkSession, location: str) -> DataFrame:
    """Events and users per feature and the plan in effect at each event."""
    raw = _raw(spark, location)
    return usage.feature_usage_by_plan(_events(raw), raw.fact_upgrades, raw.fact_usage)


def upgrade_triggers_job(spark: SparkSession, location: str) -> DataFrame:
    """Credit each Free upgrade to the feature of the customer's latest event in the
    ``lookback_days`` before it (ties: larger event_id)."""
    raw = _raw(spark, location)
    return usage.upgrade_triggers(raw.fact_upgrades, raw.fact_usage)


def arpu_by_region_plan_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per user by region and plan at ``as_of``, non-paying users included."""
    raw = _raw(spark, location)
    return usage.arpu_by_region_plan(raw.dim_customer, raw.fact_payments, raw.fact_upgrades)


def adoption_speed_segments_job(spark: SparkSession, location: str) -> DataFrame:
    """Bands new users by time from signup to first use of ``feature_id``; revenue per user
    and churn rate per band."""
    raw = _raw(spark, location)
    return usage.adoption_speed_segments(raw.dim_customer, raw.fact_usage, raw.fact_payments)


def customer_profile_job(spark: SparkSession, location: str) -> DataFrame:
    """Build the wide customer profile, write it, and read it back."""
    raw = _raw(spark, location)
    profile = usage.customer_profile(raw.dim_customer, _sales(raw), _events(raw),
                                     raw.fact_upgrades, raw.fact_payments, _feedback(raw))
    target = _out(spark, "customer_profile")
    profile.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def plan_mrr_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Paid revenue and paying customers per month and plan."""
    raw = _raw(spark, location)
    return _cols(billing.plan_mrr_by_month(raw.fact_payments, raw.fact_upgrades),
                 "month, plan, paying_customers, payments, mrr")


def payment_retry_recovery_job(spark: SparkSession, location: str) -> DataFrame:
    """Failed charges recovered by a paid charge of the same amount within ``within_days``,
    per month of the failure."""
    return billing.payment_retry_recovery(_raw(spark, location).fact_payments)


def revenue_decomposition_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue change split into new, expansion, recovered, contraction and churned
    parts; the parts sum to the change."""
    return billing.revenue_decomposition(_raw(spark, location).fact_payments)


# --- models -----------------------------------------------------------------------

def churn_propensity_job(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each recently active customer goes silent for ``horizon_days``
    after ``cutoff``."""
    raw = _raw(spark, location)
    return models.churn_propensity(raw.dim_customer, _events(raw), raw.fact_payments,
                                   raw.fact_upgrades, _feedback(raw))


def monthly_revenue_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    """Forecast ``horizon`` months after ``train_end`` per category from a log-linear trend
    fitted to the last ``fit_months`` training months, and set it beside the actual
    revenue."""
    raw = _raw(spark, location)
    return models.monthly_revenue_forecast(_sales(raw), raw.dim_product)


def customer_segments_kmeans_job(spark: SparkSession, location: str) -> DataFrame:
    """Lloyd's k-means over standardised RFM features."""
    return models.customer_segments_kmeans(_sales(_raw(spark, location)))


# --- integrity and loading ------------------------------------------------------------

_CHECKED = ("dim_supplier", "dim_product", "dim_store", "dim_sales_rep", "dim_customer",
            "fact_sales")


def _checked_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {name: raw[name] for name in _CHECKED}


def check_not_null_job(spark: SparkSession, location: str) -> DataFrame:
    """``table_name, column_name, null_rows`` for required columns holding NULLs."""
    return integrity.check_not_null(_checked_tables(_raw(spark, location)))


def check_unique_job(spark: SparkSession, location: str) -> DataFrame:
    """``table_name, key_column, key_value, occurrences`` for repeated keys."""
    return integrity.check_unique(_checked_tables(_raw(spark, location)))


def check_foreign_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """``fk_name, key_value, child_rows`` for references that name no parent."""
    return integrity.check_foreign_keys(_checked_tables(_raw(spark, location)))


def check_domains_job(spark: SparkSession, location: str) -> DataFrame:
    """``table_name, column_name, violations`` for enum, length and precision breaks.

    The files are read with their own types: a scan with the declared ones fails on
    the very values that this check reports."""
    return integrity.check_domains({name: spark.read.parquet(f"{location}/{name}.parquet")
                                    for name in _CHECKED})


def derive_profit_job(spark: SparkSession, location: str) -> DataFrame:
    """``sale_id, profit_margin, stored_matches`` per distinct sale."""
    return integrity.derive_profit(_raw(spark, location).fact_sales)


def assign_surrogate_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """Number distinct ``key`` values by ``order`` from ``start`` without gaps."""
    sales = _raw(spark, location).fact_sales.select("sale_id", "created_at")
    return _cols(integrity.assign_surrogate_keys(
        sales, "sale_id", [F.col("created_at").asc(), F.col("sale_id").asc()], start=1),
        "sale_id, seq")


def quarantine_invalid_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Write valid sales and the quarantine to separate tables; return the quarantine."""
    raw = _raw(spark, location)
    target = _out(spark, "sales_validation")
    integrity.classify_sales(raw.fact_sales, raw.dim_product, raw.dim_customer, raw.dim_store,
                             raw.dim_sales_rep).write.parquet(f"{target}/classified")
    valid, quarantined = integrity.split_classified(spark.read.parquet(f"{target}/classified"))
    valid.write.mode("overwrite").parquet(f"{target}/valid")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def dedupe_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Write one row per sale and return how many copies of each arrived."""
    raw = _raw(spark, location)
    target = _out(spark, "sales_deduplicated")
    drop_copies(raw.fact_sales, "sale_id").write.mode("overwrite").parquet(target)
    return integrity.sale_copies(raw.fact_sales)


def upsert_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """Merge the change feed into dim_customer, write it, and read it back."""
    raw = _raw(spark, location)
    target = _out(spark, "dim_customer_merged")
    scd.upsert_customers(raw.dim_customer, raw.customer_updates).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)


def customer_history_scd2_job(spark: SparkSession, location: str) -> DataFrame:
    """Dated versions of every customer (type 2 slowly changing dimension)."""
    raw = _raw(spark, location)
    target = _out(spark, "customer_history")
    scd.customer_history(raw.dim_customer, raw.customer_updates).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)


FEED_BATCHES = 4


def apply_customer_feed_job(spark: SparkSession, location: str) -> DataFrame:
    """Store the customers' history, apply the change feed in ``FEED_BATCHES`` deliveries, and
    return which histories each one changed."""
    raw = _raw(spark, location)
    target = _out(spark, "customer_feed")
    feed.start_history(raw.dim_customer, target)
    for batch in range(FEED_BATCHES):
        arriving = raw.customer_updates.where(F.pmod("update_id", F.lit(FEED_BATCHES)) == batch)
        feed.apply_changes(spark, target, arriving, batch)
    return feed.changed_histories(spark, target)


def load_product_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the product-analytics warehouse and report loaded and rejected rows per table."""
    return load_product_warehouse(spark, location, _out(spark, "product_warehouse"))


def product_recommendations_job(spark: SparkSession, location: str) -> DataFrame:
    """Write five recommended products for every buying customer, and read them back."""
    raw = _raw(spark, location)
    target = _out(spark, "recommendations")
    recommend.baskets(raw.fact_sales, raw.dim_product, raw.dim_customer).write.parquet(f"{target}/baskets")
    recommend.product_recommendations(spark.read.parquet(f"{target}/baskets"), raw.dim_product).write.parquet(
        f"{target}/table")
    return spark.read.parquet(f"{target}/table")


def feature_complaint_terms_job(spark: SparkSession, location: str) -> DataFrame:
    """Per feature, the ten words that set comments with low ratings apart from the others."""
    return feature_complaint_terms(_feedback(_raw(spark, location)))


def signup_to_paid_funnel_job(spark: SparkSession, location: str) -> DataFrame:
    """Per signup month, how many new users use the product, upgrade from the free plan and pay."""
    raw = _raw(spark, location)
    return signup_to_paid_funnel(raw.dim_customer, raw.fact_usage, raw.fact_upgrades, raw.fact_payments)


def feature_paths_job(spark: SparkSession, location: str) -> DataFrame:
    """Per feature, how often users go on to which other one or end their session."""
    return usage.feature_paths(_events(_raw(spark, location)))


def payment_failure_by_plan_job(spark: SparkSession, location: str) -> DataFrame:
    """Per month and plan, the share of charges that fail and what paid retries recover."""
    raw = _raw(spark, location)
    return billing.payment_failure_by_plan(raw.fact_payments, raw.fact_upgrades)


def subscription_survival_job(spark: SparkSession, location: str) -> DataFrame:
    """Per first plan, the share of subscribers still paying after each 30-day period."""
    return billing.subscription_survival(_raw(spark, location).fact_payments)


def unpaid_product_use_job(spark: SparkSession, location: str) -> DataFrame:
    """Customers who used the product on a paid plan while no successful payment covered them."""
    raw = _raw(spark, location)
    return billing.unpaid_product_use(_events(raw), raw.fact_upgrades, raw.fact_payments, raw_events=raw.fact_usage)


def store_opening_cohort_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per store by opening year, against stores that opened in earlier years."""
    raw = _raw(spark, location)
    return rev.store_opening_cohort_revenue(_sales(raw), raw.dim_store)


def customer_month_snapshot_job(spark: SparkSession, location: str) -> DataFrame:
    """Write the month-end snapshot of every customer, one folder a month, and read it back."""
    raw = _raw(spark, location)
    history = scd.customer_history(raw.dim_customer, raw.customer_updates)
    sales = distinct_sales(spread_by_key(raw.fact_sales, "sale_id"))
    events = distinct_events(spread_by_key(raw.fact_usage, "event_id"))
    return write_by_month(customer_month_snapshot(history, sales, events, raw.fact_upgrades, raw.fact_payments),
                          _out(spark, "customer_months"))


def buyers_over_any_period_job(spark: SparkSession, location: str) -> DataFrame:
    """Store one summary of buyers per sale day, and estimate from these the distinct buyers
    of the week, month, quarter and year that end with each day of 2020 to 2024."""
    target = _out(spark, "buyer_summaries")
    buyer_summaries.add_sales(_raw(spark, location).fact_sales.where("date_id between 1 and 1827"), target)
    periods = buyer_summaries.trailing_periods(spark, "2020-01-01", "2024-12-31", (7, 30, 90, 365))
    return buyer_summaries.distinct_buyers(buyer_summaries.stored_summaries(spark, target), periods).select(
        F.col("last_day").alias("end_date"), "window_days", "approx_buyers")


# --- streams and incremental loads -------------------------------------------------------

def usage_hourly_counts_stream_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the hourly count stream over the usage-event files in ``folder`` until all
    available input is processed; return the result table."""
    base = _out(spark, "usage_hourly_counts")
    return stream.run_hourly_feature_counts(spark, location, f"{base}/table", f"{base}/checkpoint")


def sales_stream_running_totals_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the daily totals stream over the sales files in ``folder``."""
    base = _out(spark, "sales_daily_totals")
    return stream.run_daily_sales_totals(spark, location, f"{base}/table", f"{base}/checkpoint")


def ingest_usage_events_job(spark: SparkSession, location: str) -> DataFrame:
    """Stream usage-event files from ``folder`` into ``target``, partitioned by event day,
    until all available input is processed. Restartable."""
    base = _out(spark, "usage_events")
    return ingest.ingest_usage_events(spark, location, f"{base}/table", f"{base}/checkpoint")


def ingest_sales_incremental_job(spark: SparkSession, location: str) -> DataFrame:
    """Append the pending arrival batches of ``arriving`` to ``target``."""
    base = _out(spark, "sales_incremental")
    ingest.ingest_sales_incremental(spark, _raw(spark, location).fact_sales,
                                    f"{base}/table", f"{base}/progress", days_per_append=92)
    return ingest.read_ingested_sales(spark, f"{base}/table", f"{base}/progress")


# --- synthetic data ----------------------------------------------------------------

MAX_VALUES = 1000


def _domains(raw: RawTables) -> dict[str, list[str]]:
    """Value lists observed in the given dimensions: the ``MAX_VALUES`` most frequent."""
    def values(df, col):
        named = df.select(F.col(col).alias("value") if isinstance(col, str) else col.alias("value"))
        return sorted(r[0] for r in named.where("value is not null").groupBy("value").count()
                      .orderBy(F.desc("count"), "value").limit(MAX_VALUES).collect())

    def last_word(col):
        return F.element_at(F.split(F.trim(col), " +"), -1)
    return {"category": values(raw.dim_product, "product_category"),
            "brand": values(raw.dim_product, "brand"),
            "country": values(raw.dim_customer, "country"),
            "region": values(raw.dim_customer, "region"),
            "territory": values(raw.dim_sales_rep, "territory"),
            "product_ending": values(raw.dim_product, last_word("product_name")),
            "store_ending": values(raw.dim_store, last_word("store_name")),
            "industry": values(raw.dim_customer, "industry")}


def _sizes(raw: RawTables) -> dict[str, int]:
    return {name: raw[name].count() for name in
            ("dim_supplier", "dim_product", "dim_customer", "dim_store", "dim_sales_rep")}


def synthesize_dimensions_job(spark: SparkSession, location: str) -> DataFrame:
    """Generate and write five dimensions the size of the given ones; return one row per
    table and generated key, with its name and the written row as JSON."""
    raw = _raw(spark, location)
    target = _out(spark, "synthetic_dimensions")
    parts = []
    for name, rows in synth.synthesize_dimensions(spark, _sizes(raw), _domains(raw)).items():
        rows.write.parquet(f"{target}/{name}")
        key, label = rows.columns[:2]
        parts.append(spark.read.schema(rows.schema).parquet(f"{target}/{name}").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
            F.col(label).alias("row_name"), F.to_json(F.struct("*")).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def synthesize_sales_job(spark: SparkSession, location: str) -> DataFrame:
    """Generate forty sales per given customer over generated dimensions
    drawn from the given products, reps, customers and stores."""
    raw = _raw(spark, location)
    rows = raw.dim_customer.count() * 40
    return synth.synthesize_sales(raw.dim_product, raw.dim_customer, raw.dim_store,
                                  raw.dim_sales_rep, rows)


def supplier_country_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Yearly revenue, profit, suppliers and products sold per supplier country; products
    without a known supplier or country fall under NULL."""
    raw = _raw(spark, location)
    return rev.supplier_country_revenue(_sales(raw), raw.dim_product, raw.dim_supplier)


def customer_tier_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Per year and customer tier: buyers, sales, revenue, mean sale and the tier's share
    of the year's revenue (tiers as loaded; NULL when unset)."""
    return cust.customer_tier_revenue(_wh(spark, location))


def plan_churn_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Per month and plan: customers who paid the month before on that plan (their latest
    charge of that month decides the plan), how many of them paid nothing this month,
    and the churn rate."""
    raw = _raw(spark, location)
    return _cols(billing.plan_churn_by_month(raw.fact_payments, raw.fact_upgrades),
                 "month, plan, paying_customers, churned_customers, churn_rate")


def rep_team_share_job(spark: SparkSession, location: str) -> DataFrame:
    """Per year, each rep's team revenue as a share of its root's team revenue."""
    raw = _raw(spark, location)
    return rev.rep_team_share(raw.dim_sales_rep, _sales(raw))


def feature_rating_by_usage_job(spark: SparkSession, location: str) -> DataFrame:
    """Per feature, mean rating of heavy users (5+ use days) against light users."""
    raw = _raw(spark, location)
    return usage.feature_rating_by_usage(raw.fact_usage, _feedback(raw))
