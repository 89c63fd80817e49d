"""From signup to payment: how far new users get."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import half_up_ratio, sql_half_up_ratio

FIRST_SIGNUP, LAST_SIGNUP = dt.date(2023, 7, 1), dt.date(2024, 12, 31)


def signup_to_paid_funnel(users: DataFrame, events: DataFrame, upgrades: DataFrame, payments: DataFrame,
                          first=FIRST_SIGNUP, last=LAST_SIGNUP) -> DataFrame:
    """Per signup month: users, and how many were activated, upgraded and paying.

    Users signed up from ``first`` to ``last``; later rows of the other tables
    are ignored.  A user is activated by any usage since signup.  An activated
    user is upgraded by its first upgrade from the free plan since signup, and
    paying if a payment succeeded at or after that upgrade.  Each percentage
    is of the step before.  Repeated rows make no difference.
    """
    end = F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    signups = (users.where(F.col("acquisition_date").between(F.lit(first), F.lit(last))).select(
        "customer_id", "acquisition_date", F.col("acquisition_date").cast("timestamp_ntz").alias("signup")))
    # one row for each customer is all that the following steps need of usage and payments
    used = events.where(F.col("event_ts") < end).groupBy("customer_id").agg(F.max("event_ts").alias("last_use"))
    starts = (upgrades.where((F.col("from_plan") == "Free") & (F.col("upgraded_at") < end))
              .join(signups.select("customer_id", "signup"), "customer_id").where("upgraded_at >= signup")
              .groupBy("customer_id").agg(F.min("upgraded_at").alias("upgraded_at")))
    paid = payments.where((F.col("status") == "paid") & (F.col("paid_at") < end)).groupBy("customer_id").agg(
        F.max("paid_at").alias("last_payment"))
    steps = (signups.join(used, "customer_id", "left").join(starts, "customer_id", "left")
             .join(paid, "customer_id", "left"))
    activated = F.col("last_use") >= F.col("signup")
    upgraded = activated & F.col("upgraded_at").isNotNull()
    paying = upgraded & (F.col("last_payment") >= F.col("upgraded_at"))
    months = steps.groupBy(F.trunc("acquisition_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(activated).alias("activated"),
        F.count_if(upgraded).alias("upgraded"), F.count_if(paying).alias("paying"))
    return months.select(
        "*", half_up_ratio("activated", "users", 100, num_scale=0).alias("activation_pct"),
        half_up_ratio("upgraded", "activated", 100, num_scale=0).alias("upgrade_pct"),
        half_up_ratio("paying", "upgraded", 100, num_scale=0).alias("payment_pct"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

SIGNUP_TO_PAID_FUNNEL_SQL = f"""
WITH u AS (SELECT customer_id, acquisition_date AS day FROM dim_customer
           WHERE acquisition_date BETWEEN DATE '{FIRST_SIGNUP}' AND DATE '{LAST_SIGNUP}'),
s AS (SELECT u.*,
             EXISTS (SELECT 1 FROM fact_usage e WHERE e.customer_id = u.customer_id
                     AND e.event_ts >= u.day AND e.event_ts < TIMESTAMP '2025-01-01') AS activated,
             (SELECT min(upgraded_at) FROM fact_upgrades g
              WHERE g.customer_id = u.customer_id AND g.from_plan = 'Free'
                AND g.upgraded_at >= u.day AND g.upgraded_at < TIMESTAMP '2025-01-01') AS upgraded_at
      FROM u),
p AS (SELECT s.*, EXISTS (SELECT 1 FROM fact_payments f WHERE f.customer_id = s.customer_id
                          AND f.status = 'paid' AND f.paid_at >= s.upgraded_at
                          AND f.paid_at < TIMESTAMP '2025-01-01') AS paid FROM s),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS signup_month, count(*) AS users,
             count(*) FILTER (activated) AS activated,
             count(*) FILTER (activated AND upgraded_at IS NOT NULL) AS upgraded,
             count(*) FILTER (activated AND paid) AS paying
      FROM p GROUP BY 1)
SELECT *, {sql_half_up_ratio('activated', 'users', 100, 0)} AS activation_pct,
       {sql_half_up_ratio('upgraded', 'activated', 100, 0)} AS upgrade_pct,
       {sql_half_up_ratio('paying', 'upgraded', 100, 0)} AS payment_pct
FROM m
"""
