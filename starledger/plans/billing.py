"""Subscription billing analyses over payments and plan upgrades."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.money import half_up_ratio, sql_half_up_ratio
from starledger.operators.asof import asof_lookup, validity_intervals
from starledger.plans.usage import plan_intervals


def _zero():
    return F.lit(Decimal("0.00"))


def charges_with_plan(charges: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Charges with their plan: the charge's own plan, else the plan in effect at
    its time (latest upgrade at or before it), else 'unknown'."""
    cols = ["payment_id", "customer_id", "paid_at", "amount", "status"]
    known = charges.where(F.col("plan").isNotNull()).select(*cols, "plan")
    unknown = asof_lookup(charges.where(F.col("plan").isNull()).select(*cols), "paid_at",
                          "customer_id", plan_intervals(upgrades), "plan", F.lit("unknown"))
    return known.unionByName(unknown)


def paid_with_plan(payments: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Paid charges with their plan."""
    return charges_with_plan(payments.where(F.col("status") == "paid"), upgrades)


def plan_mrr_by_month(payments: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Paid revenue and paying customers per month and plan.

    A payment without a plan takes the plan in effect when it was paid
    (latest upgrade at or before it), else 'unknown'.
    """
    return (paid_with_plan(payments, upgrades)
            .groupBy(F.trunc(F.to_date("paid_at"), "month").alias("month"), "plan")
            .agg(F.count_distinct("customer_id").alias("paying_customers"),
                 F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(22,2)").alias("mrr")))


def plan_churn_by_month(payments: DataFrame, upgrades: DataFrame) -> DataFrame:
    """Per month and plan: customers who paid the month before on that plan
    (their latest charge of that month decides the plan), how many of them
    paid nothing this month, and the churn rate."""
    per = (paid_with_plan(payments, upgrades)
           .groupBy("customer_id", F.trunc(F.to_date("paid_at"), "month").alias("_m"))
           .agg(F.max_by("plan", F.struct("paid_at", "payment_id")).alias("plan")))
    paid_next = per.select("customer_id", F.add_months("_m", -1).alias("_m"),
                           F.lit(True).alias("_stayed"))
    last = per.agg(F.max("_m")).scalar()
    cohort = (per.join(paid_next, ["customer_id", "_m"], "left")
              .withColumn("month", F.add_months("_m", 1))
              .where(F.col("month") <= last))
    return (cohort.groupBy("month", "plan")
            .agg(F.count(F.lit(1)).alias("paying_customers"),
                 F.count_if(F.col("_stayed").isNull()).alias("churned_customers"))
            .withColumn("churn_rate", half_up_ratio("churned_customers", "paying_customers",
                                                    factor=100, num_scale=0)))


def recovered_charges(payments: DataFrame, within_days: int = 7) -> DataFrame:
    """``payment_id`` of the failed charges that a paid charge of the same customer
    and amount followed within ``within_days``.

    Each failed charge lists the days its retry window touches (a bounded
    fan-out), so it meets only paid charges of the same customer, amount and
    day, never every charge of a subscriber paying the same amount monthly.
    """
    window = F.expr(f"INTERVAL {int(within_days)} DAYS")
    failed = payments.where(F.col("status") == "failed").select(
        "payment_id", "customer_id", "amount", "paid_at")
    reach = failed.select("*", F.explode(F.sequence(
        F.to_date("paid_at"), F.to_date(F.col("paid_at") + window))).alias("_day"))
    paid = payments.where(F.col("status") == "paid").select(
        "customer_id", "amount", F.col("paid_at").alias("_retry_at"),
        F.to_date("paid_at").alias("_day"))
    return (reach.join(paid, ["customer_id", "amount", "_day"])
            .where((F.col("_retry_at") > F.col("paid_at"))
                   & (F.col("_retry_at") <= F.col("paid_at") + window))
            .select("payment_id").distinct())


def payment_failure_by_plan(payments: DataFrame, upgrades: DataFrame, within_days: int = 7) -> DataFrame:
    """Per month and plan: how many charges fail, and how much of it paid retries recover.

    Every row is a charge, retries and refunded ones included.  A recovery counts
    in the month and plan of the failed charge.
    """
    recovered = recovered_charges(payments, within_days).withColumn("_ok", F.lit(True))
    failed, ok = F.col("status") == "failed", F.col("_ok").isNotNull()
    return (charges_with_plan(payments, upgrades).join(recovered, "payment_id", "left")
            .groupBy(F.trunc(F.to_date("paid_at"), "month").alias("month"), "plan")
            .agg(F.count(F.lit(1)).alias("charges"), F.count_if(failed).alias("failed"),
                 F.coalesce(F.sum(F.when(failed, F.col("amount"))), _zero())
                 .cast("decimal(22,2)").alias("failed_amount"),
                 F.count_if(ok).alias("recovered"),
                 F.coalesce(F.sum(F.when(ok, F.col("amount"))), _zero())
                 .cast("decimal(22,2)").alias("recovered_amount"))
            .select("month", "plan", "charges", "failed",
                    half_up_ratio("failed", "charges", factor=100, num_scale=0).alias("failure_rate"),
                    "failed_amount", "recovered", "recovered_amount",
                    half_up_ratio("recovered", "failed", factor=100, num_scale=0).alias("recovery_rate")))


def unpaid_product_use(events: DataFrame, upgrades: DataFrame, payments: DataFrame,
                       cover_days: int = 35, raw_events: DataFrame | None = None) -> DataFrame:
    """Use on a paid plan that no successful payment of the ``cover_days`` before it covers.

    One row per customer, month and plan.  ``last_paid_at`` is the latest
    successful payment before the row's first unpaid event, if there is one.
    """
    planned = asof_lookup(events.select("customer_id", "event_ts"), "event_ts", "customer_id",
                          plan_intervals(upgrades), "plan", F.lit("Free"), horizon_source=raw_events)
    paid = validity_intervals(payments.where("status = 'paid'").withColumn("time", F.col("paid_at")),
                              "customer_id", "paid_at", "payment_id", "time")
    used = asof_lookup(planned.where("plan <> 'Free'"), "event_ts", "customer_id", paid, "last_paid",
                       horizon_source=raw_events)
    covered = F.col("event_ts") < F.col("last_paid") + F.make_dt_interval(F.lit(cover_days))
    return (used.where(~F.coalesce(covered, F.lit(False)))
            .groupBy("customer_id", F.trunc(F.to_date("event_ts"), "month").alias("month"), "plan")
            .agg(F.count(F.lit(1)).alias("unpaid_events"),
                 F.count_distinct(F.to_date("event_ts")).alias("unpaid_days"),
                 F.min_by("last_paid", "event_ts").alias("last_paid_at")))


def subscription_survival(payments: DataFrame, end: str = "2025-01-01", left_after_days: int = 60,
                          period_days: int = 30) -> DataFrame:
    """Kaplan-Meier estimate of how long subscribers keep paying, per first plan.

    A subscriber's tenure is the number of whole periods from the first to the
    last paid charge before ``end``.  Who paid nothing in the last
    ``left_after_days`` days has left; the others are known only to have stayed
    that long, and count as at risk up to there.  Subscribers are counted per
    plan and tenure first, so later steps see one row for each period.
    """
    end_ts = F.lit(end).cast("timestamp_ntz")
    subscribers = payments.where((F.col("status") == "paid") & (F.col("paid_at") < end_ts)).groupBy(
        "customer_id").agg(
        F.coalesce(F.min_by("plan", F.struct("paid_at", "payment_id")), F.lit("unknown")).alias("first_plan"),
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last"))
    seconds = F.timestamp_diff("SECOND", F.col("first"), F.col("last"))
    counts = subscribers.groupBy("first_plan", F.floor(seconds / (period_days * 86400)).cast("int").alias("period")).agg(
        F.count(F.lit(1)).alias("stayed"),
        F.count_if(F.col("last") < end_ts - F.expr(f"INTERVAL {int(left_after_days)} DAYS")).alias("left_count"))
    periods = counts.groupBy("first_plan").agg(F.max("period").alias("longest")).select(
        "first_plan", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("period"))
    by_plan = Window.partitionBy("first_plan").orderBy("period")
    onwards = by_plan.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (periods.join(counts, ["first_plan", "period"], "left")
            .withColumns({"at_risk": F.sum("stayed").over(onwards),
                          "left_count": F.coalesce("left_count", F.lit(0))})
            .select("first_plan", "period", "at_risk", "left_count",
                    F.product(1 - F.col("left_count") / F.col("at_risk")).over(by_plan).alias("survival")))


def payment_retry_recovery(payments: DataFrame, within_days: int = 7) -> DataFrame:
    """Failed charges and their recovery by paid retries, per month of the failure."""
    failed = payments.where(F.col("status") == "failed").select("payment_id", "amount", "paid_at")
    recovered = recovered_charges(payments, within_days).withColumn("_ok", F.lit(True))
    ok = F.col("_ok").isNotNull()
    return (failed.join(recovered, "payment_id", "left")
            .groupBy(F.trunc(F.to_date("paid_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("failed_payments"),
                 F.count_if(ok).alias("recovered"),
                 F.coalesce(F.sum(F.when(ok, F.col("amount"))), _zero())
                 .cast("decimal(22,2)").alias("recovered_amount"))
            .withColumn("recovery_rate", half_up_ratio("recovered", "failed_payments",
                                                       factor=100, num_scale=0)))


def revenue_decomposition(payments: DataFrame) -> DataFrame:
    """Monthly revenue change split into new, expansion, recovered,
    contraction and churned parts; the parts sum to the change."""
    cm = (payments.where(F.col("status") == "paid")
          .groupBy("customer_id", F.trunc(F.to_date("paid_at"), "month").alias("month"))
          .agg(F.sum("amount").alias("rev")))
    first = cm.groupBy("customer_id").agg(F.min("month").alias("_first"))
    shifted = cm.select("customer_id", F.add_months("month", 1).alias("month"),
                        F.col("rev").alias("prev"))
    pairs = (cm.join(shifted, ["customer_id", "month"], "full")
             .join(first, "customer_id"))
    cur, prev = F.col("rev"), F.col("prev")
    zero = _zero()
    parts = pairs.select(
        "month",
        F.coalesce(cur, zero).alias("_rev"),
        F.coalesce(prev, zero).alias("_prev"),
        F.when(cur.isNotNull() & (F.col("month") == F.col("_first")), cur).alias("_new"),
        F.when(cur.isNotNull() & prev.isNull() & (F.col("month") > F.col("_first")), cur)
        .alias("_recovered"),
        F.when(cur.isNotNull() & prev.isNotNull() & (cur > prev), cur - prev).alias("_expansion"),
        F.when(cur.isNotNull() & prev.isNotNull() & (cur < prev), cur - prev).alias("_contraction"),
        F.when(cur.isNull() & prev.isNotNull(), -prev).alias("_churned"))
    span = cm.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month")))
                         .alias("month"))

    def total(c):
        return F.coalesce(F.sum(c), zero).cast("decimal(22,2)")

    sums = parts.groupBy("month").agg(
        total("_rev").alias("revenue"), total("_prev").alias("previous_revenue"),
        total("_new").alias("new_revenue"), total("_expansion").alias("expansion_revenue"),
        total("_recovered").alias("recovered_revenue"),
        total("_contraction").alias("contraction_revenue"),
        total("_churned").alias("churned_revenue"))
    cols = ["revenue", "previous_revenue", "new_revenue", "expansion_revenue",
            "recovered_revenue", "contraction_revenue", "churned_revenue"]
    return (months.join(sums, "month", "left")
            .select("month", *[F.coalesce(F.col(c), zero).cast("decimal(22,2)").alias(c)
                               for c in cols]))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

PLAN_MRR_BY_MONTH_SQL = """
WITH pp AS (
  SELECT p.*, coalesce(p.plan,
           (SELECT u.to_plan FROM fact_upgrades u
            WHERE u.customer_id = p.customer_id AND u.upgraded_at <= p.paid_at
            ORDER BY u.upgraded_at DESC, u.upgrade_id DESC LIMIT 1), 'unknown') AS pl
  FROM fact_payments p WHERE status = 'paid')
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, pl AS plan,
       count(DISTINCT customer_id) AS paying_customers, count(*) AS payments, sum(amount) AS mrr
FROM pp GROUP BY 1, 2
"""

PLAN_CHURN_BY_MONTH_SQL = f"""
WITH pp AS (
  SELECT p.*, coalesce(p.plan,
           (SELECT u.to_plan FROM fact_upgrades u
            WHERE u.customer_id = p.customer_id AND u.upgraded_at <= p.paid_at
            ORDER BY u.upgraded_at DESC, u.upgrade_id DESC LIMIT 1), 'unknown') AS pl
  FROM fact_payments p WHERE status = 'paid'),
ranked AS (SELECT customer_id, CAST(date_trunc('month', paid_at) AS DATE) AS m, pl,
                  row_number() OVER (PARTITION BY customer_id, date_trunc('month', paid_at)
                                     ORDER BY paid_at DESC, payment_id DESC) AS rn
           FROM pp),
last_plan AS (SELECT customer_id, m, pl AS plan FROM ranked WHERE rn = 1)
SELECT CAST(a.m + INTERVAL 1 MONTH AS DATE) AS month, a.plan, count(*) AS paying_customers,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS churned_customers,
       {sql_half_up_ratio('count(*) FILTER (WHERE b.customer_id IS NULL)', 'count(*)', 100, 0)}
         AS churn_rate
FROM last_plan a
LEFT JOIN (SELECT DISTINCT customer_id, m FROM last_plan) b
  ON a.customer_id = b.customer_id AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
WHERE a.m + INTERVAL 1 MONTH <= (SELECT max(m) FROM last_plan)
GROUP BY 1, 2
"""

PAYMENT_RETRY_RECOVERY_SQL = f"""
WITH r AS (
  SELECT f.amount, f.paid_at,
         EXISTS (SELECT 1 FROM fact_payments p
                 WHERE p.status = 'paid' AND p.customer_id = f.customer_id
                   AND p.amount = f.amount AND p.paid_at > f.paid_at
                   AND p.paid_at <= f.paid_at + INTERVAL 7 DAY) AS ok
  FROM fact_payments f WHERE f.status = 'failed')
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, count(*) AS failed_payments,
       count(*) FILTER (WHERE ok) AS recovered,
       coalesce(sum(amount) FILTER (WHERE ok), 0.00) AS recovered_amount,
       {sql_half_up_ratio('count(*) FILTER (WHERE ok)', 'count(*)', 100, 0)} AS recovery_rate
FROM r GROUP BY 1
"""

REVENUE_DECOMPOSITION_SQL = """
WITH cm AS (SELECT customer_id, CAST(date_trunc('month', paid_at) AS DATE) AS m,
                   sum(amount) AS rev
            FROM fact_payments WHERE status = 'paid' GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
           FROM cm),
firsts AS (SELECT customer_id, min(m) AS f FROM cm GROUP BY 1),
x AS (SELECT mo.m, c.f, cur.rev AS cur, prv.rev AS prv
      FROM months mo JOIN firsts c ON c.f <= mo.m
      LEFT JOIN cm cur ON cur.customer_id = c.customer_id AND cur.m = mo.m
      LEFT JOIN cm prv ON prv.customer_id = c.customer_id
                      AND prv.m = CAST(mo.m - INTERVAL 1 MONTH AS DATE))
SELECT m AS month, coalesce(sum(cur), 0.00) AS revenue, coalesce(sum(prv), 0.00) AS previous_revenue,
       coalesce(sum(cur) FILTER (WHERE m = f), 0.00) AS new_revenue,
       coalesce(sum(cur - prv) FILTER (WHERE cur > prv), 0.00) AS expansion_revenue,
       coalesce(sum(cur) FILTER (WHERE prv IS NULL AND m > f), 0.00) AS recovered_revenue,
       coalesce(sum(cur - prv) FILTER (WHERE cur < prv), 0.00) AS contraction_revenue,
       coalesce(-sum(prv) FILTER (WHERE cur IS NULL), 0.00) AS churned_revenue
FROM x GROUP BY m
"""

PAYMENT_FAILURE_BY_PLAN_SQL = f"""
WITH c AS (
  SELECT p.*, coalesce(p.plan, (SELECT u.to_plan FROM fact_upgrades u
      WHERE u.customer_id = p.customer_id AND u.upgraded_at <= p.paid_at
      ORDER BY u.upgraded_at DESC, u.upgrade_id DESC LIMIT 1), 'unknown') AS in_plan,
    p.status = 'failed' AS fails,
    p.status = 'failed' AND EXISTS (SELECT 1 FROM fact_payments r
      WHERE r.customer_id = p.customer_id AND r.amount = p.amount AND r.status = 'paid'
        AND r.paid_at > p.paid_at AND r.paid_at <= p.paid_at + INTERVAL 7 DAY) AS mended
  FROM fact_payments p),
g AS (
  SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, in_plan AS plan, count(*) AS charges,
    count(*) FILTER (fails) AS failed,
    CAST(coalesce(sum(amount) FILTER (fails), 0) AS DECIMAL(22,2)) AS failed_amount,
    count(*) FILTER (mended) AS recovered,
    CAST(coalesce(sum(amount) FILTER (mended), 0) AS DECIMAL(22,2)) AS recovered_amount
  FROM c GROUP BY 1, 2)
SELECT month, plan, charges, failed, {sql_half_up_ratio("failed", "charges", 100, 0)} AS failure_rate,
  failed_amount, recovered, recovered_amount, {sql_half_up_ratio("recovered", "failed", 100, 0)} AS recovery_rate
FROM g
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH s AS (
  SELECT customer_id, coalesce(first(plan ORDER BY paid_at, payment_id), 'unknown') AS first_plan,
    CAST(floor(epoch(max(paid_at) - min(paid_at)) / 2592000) AS INTEGER) AS tenure,
    max(paid_at) < TIMESTAMP '2024-11-02' AS has_left
  FROM fact_payments WHERE status = 'paid' AND paid_at < TIMESTAMP '2025-01-01' GROUP BY customer_id),
p AS (SELECT first_plan, CAST(unnest(range(0, max(tenure) + 1)) AS INTEGER) AS period FROM s GROUP BY first_plan),
r AS (
  SELECT p.first_plan, p.period, count(*) AS at_risk,
    count(*) FILTER (s.tenure = p.period AND s.has_left) AS left_count
  FROM p JOIN s ON s.first_plan = p.first_plan AND s.tenure >= p.period GROUP BY 1, 2)
SELECT a.first_plan, a.period, a.at_risk, a.left_count, product(1 - b.left_count / b.at_risk) AS survival
FROM r a JOIN r b ON a.first_plan = b.first_plan AND b.period <= a.period GROUP BY 1, 2, 3, 4
"""

UNPAID_PRODUCT_USE_SQL = """
WITH used AS (
  SELECT e.customer_id, e.event_ts, coalesce((
      SELECT arg_max(u.to_plan, (u.upgraded_at, u.upgrade_id)) FROM fact_upgrades u
      WHERE u.customer_id = e.customer_id AND u.upgraded_at <= e.event_ts), 'Free') AS plan
  FROM (SELECT DISTINCT ON (event_id) * FROM fact_usage) e),
unpaid AS (
  SELECT * FROM used WHERE plan <> 'Free' AND NOT EXISTS (
    SELECT 1 FROM fact_payments p WHERE p.customer_id = used.customer_id AND p.status = 'paid'
      AND p.paid_at <= used.event_ts AND used.event_ts < p.paid_at + INTERVAL 35 DAY)),
g AS (
  SELECT customer_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, plan, count(*) AS unpaid_events,
    count(DISTINCT CAST(event_ts AS DATE)) AS unpaid_days, min(event_ts) AS first_at
  FROM unpaid GROUP BY 1, 2, 3)
SELECT customer_id, month, plan, unpaid_events, unpaid_days,
  (SELECT max(p.paid_at) FROM fact_payments p
   WHERE p.customer_id = g.customer_id AND p.status = 'paid' AND p.paid_at <= g.first_at) AS last_paid_at
FROM g
"""
