"""Customer analyses over the warehouse: type summary, value bands, cohort
retention and lifetime value with churn risk.

Facts are first reduced to one row per customer (or per customer and month)
with partial aggregation, so a customer holding a large share of all sales
never lands in one task; only then are they joined to ``dim_customer``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import day_from_id
from starledger.functions.money import half_up_ratio
from starledger.functions.money import sql_half_up_ratio as _r
from starledger.functions.ranking import ntile
from starledger.plans.sales import mean_6dp
from starledger.sources.warehouse import VALIDATED_WAREHOUSE_SQL as _WH
from starledger.sources.warehouse import Warehouse


def _per_customer(wh: Warehouse) -> DataFrame:
    return (wh.sales().groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").alias("spent"),
                 F.min("date_id").alias("first_id"),
                 F.max("date_id").alias("last_id")))


def customer_type_summary(wh: Warehouse) -> DataFrame:
    """Buyers, mean sale, sales and revenue per customer type, all time."""
    per = _per_customer(wh).join(
        wh.dim_customer.select("customer_id", "customer_type"), "customer_id")
    return (per.groupBy("customer_type")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("orders").alias("total_orders"),
                 F.sum("spent").cast("decimal(22,2)").alias("total_revenue"))
            .select("customer_type", "customer_count",
                    mean_6dp("total_revenue", "total_orders").alias("avg_order_value"),
                    "total_orders", "total_revenue")
            .orderBy(F.col("avg_order_value").desc(), "customer_type"))


SEGMENT_ORDER = ("High Value", "Medium Value", "Low Value")


def customer_value_segments(wh: Warehouse, medium=5000, high=10000) -> DataFrame:
    """Buyers banded by lifetime spend within each customer type."""
    medium, high = Decimal(str(medium)), Decimal(str(high))
    per = _per_customer(wh).join(
        wh.dim_customer.select("customer_id", "customer_type"), "customer_id")
    banded = per.withColumn(
        "customer_segment",
        F.when(F.col("spent") > F.lit(high), "High Value")
        .when(F.col("spent") >= F.lit(medium), "Medium Value")
        .otherwise("Low Value"))
    seg = (banded.groupBy("customer_type", "customer_segment")
           .agg(F.count(F.lit(1)).alias("customer_count"),
                F.sum("spent").alias("_spent")))
    # at most (types x 3) rows: a global window is fine here
    all_buyers = F.sum("customer_count").over(Window.partitionBy())
    order = F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]),
                             F.col("customer_segment"))
    return (seg.select(
        "customer_type", "customer_segment", "customer_count",
        half_up_ratio("_spent", "customer_count").alias("avg_spent_in_segment"),
        half_up_ratio("customer_count", all_buyers, factor=100, num_scale=0)
        .alias("percentage_of_total"), order.alias("_o"))
        .orderBy("customer_type", "_o").drop("_o"))


def cohort_retention(wh: Warehouse, max_months: int = 12, min_months: int | None = None,
                     limit: int | None = 50) -> DataFrame:
    """Acquisition-month cohorts and the share buying N months later."""
    customers = (wh.dim_customer.where(F.col("acquisition_date").isNotNull())
                 .select("customer_id",
                         F.date_format("acquisition_date", "yyyy-MM").alias("cohort_month"),
                         (F.year("acquisition_date") * 12 + F.month("acquisition_date"))
                         .alias("_acq_m")))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # one row for each buyer holds its months with sales, so that sales are shuffled once:
    # the join and the count of distinct buyers find each customer's months together
    months = (wh.sales().join(F.broadcast(wh.dim_date.select("date_id", "year", "month")),
                              "date_id")
              .groupBy("customer_id")
              .agg(F.collect_set(F.col("year") * 12 + F.col("month")).alias("_sale_months")))
    offsets = (months.join(customers, "customer_id")
               .withColumn("_sale_m", F.explode("_sale_months"))
               .withColumn("months_since_acquisition",
                           (F.col("_sale_m") - F.col("_acq_m")).cast("int")))
    keep = F.col("months_since_acquisition") <= max_months
    if min_months is not None:
        keep = keep & (F.col("months_since_acquisition") >= min_months)
    cells = (offsets.where(keep)
             .groupBy("cohort_month", "months_since_acquisition")
             .agg(F.count_distinct("customer_id").alias("active_customers")))
    out = (cells.join(sizes, "cohort_month")
           .select("cohort_month", "cohort_size", "months_since_acquisition",
                   "active_customers",
                   half_up_ratio("active_customers", "cohort_size", factor=100, num_scale=0)
                   .alias("retention_rate"))
           .orderBy("cohort_month", "months_since_acquisition"))
    return out.limit(limit) if limit is not None else out


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def clv_churn_risk(wh: Warehouse, as_of="2025-01-01", margin="0.3", min_orders: int = 2,
                   min_clv=500, risk_days=(90, 180), limit: int | None = 100) -> DataFrame:
    """Repeat buyers with historical lifetime value, churn risk, spend quartile
    and retention priority."""
    as_of = _as_date(as_of)
    medium_days, high_days = risk_days
    per = (_per_customer(wh).where(F.col("orders") >= min_orders)
           .join(wh.dim_customer.select("customer_id", "customer_name", "customer_type"),
                 "customer_id"))
    quart = ntile(per, 4, [F.col("spent").asc(), F.col("customer_id").asc()], "quartile")
    first_day = day_from_id(F.col("first_id"), wh.start)
    last_day = day_from_id(F.col("last_id"), wh.start)
    idle = F.datediff(F.lit(as_of), last_day)
    risk = (F.when(F.col("days_since_last_purchase") > high_days, "High Risk")
            .when(F.col("days_since_last_purchase") > medium_days, "Medium Risk")
            .otherwise("Low Risk"))
    segment = (F.when(F.col("quartile") == 4, "VIP").when(F.col("quartile") == 3, "High Value")
               .when(F.col("quartile") == 2, "Medium Value").otherwise("Low Value"))
    priority = (F.when((F.col("quartile") == 4) & (F.col("churn_risk") == "High Risk"),
                       "URGENT - High Value at Risk")
                .when((F.col("quartile") == 4) & (F.col("churn_risk") == "Medium Risk"),
                      "High Priority")
                .when((F.col("quartile") >= 3) & (F.col("churn_risk") != "Low Risk"),
                      "Medium Priority")
                .otherwise("Low Priority"))
    out = (quart.select(
        "customer_id", "customer_name", "customer_type",
        F.col("orders").alias("total_orders"),
        F.col("spent").cast("decimal(22,2)").alias("total_spent"),
        half_up_ratio("spent", "orders").alias("avg_order_value"),
        F.datediff(last_day, first_day).alias("customer_lifespan_days"),
        idle.alias("days_since_last_purchase"),
        F.round(F.col("spent") * F.lit(Decimal(str(margin))), 2).cast("decimal(38,2)")
        .alias("calculated_clv"),
        "quartile")
        .withColumn("churn_risk", risk)
        .withColumn("customer_segment", segment)
        .withColumn("retention_priority", priority)
        .where(F.col("calculated_clv") > F.lit(Decimal(str(min_clv))))
        .orderBy(F.col("calculated_clv").desc(), F.col("days_since_last_purchase").desc(),
                 "customer_id")
        .drop("quartile"))
    return out.limit(limit) if limit is not None else out


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------


CUSTOMER_TYPE_SUMMARY_SQL = _WH + f"""
SELECT c.customer_type, count(DISTINCT s.customer_id) AS customer_count,
       CAST({_r('sum(s.total_amount)', 'count(*)', out_scale=6)} AS DECIMAL(16,6))
         AS avg_order_value,
       count(*) AS total_orders, sum(s.total_amount) AS total_revenue
FROM wh_sales s JOIN wh_customer c USING (customer_id)
GROUP BY c.customer_type ORDER BY avg_order_value DESC
"""

CUSTOMER_VALUE_SEGMENTS_SQL = _WH + f"""
SELECT customer_type, customer_segment, count(*) AS customer_count,
       {_r('sum(spent)', 'count(*)')} AS avg_spent_in_segment,
       {_r('count(*)', 'sum(count(*)) OVER ()', 100, 0)} AS percentage_of_total
FROM (SELECT c.customer_type, sum(s.total_amount) AS spent,
             CASE WHEN sum(s.total_amount) > 10000 THEN 'High Value'
                  WHEN sum(s.total_amount) >= 5000 THEN 'Medium Value'
                  ELSE 'Low Value' END AS customer_segment
      FROM wh_sales s JOIN wh_customer c USING (customer_id)
      GROUP BY c.customer_id, c.customer_type)
GROUP BY customer_type, customer_segment
ORDER BY customer_type, CASE customer_segment WHEN 'High Value' THEN 1
                                              WHEN 'Medium Value' THEN 2 ELSE 3 END
"""

COHORT_RETENTION_SQL = _WH + f"""
, cohorts AS (
  SELECT customer_id, strftime(acquisition_date, '%Y-%m') AS cohort_month,
         year(acquisition_date) * 12 + month(acquisition_date) AS acq_m
  FROM wh_customer WHERE acquisition_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
cells AS (
  SELECT c.cohort_month, CAST(d.year * 12 + d.month - c.acq_m AS INTEGER)
           AS months_since_acquisition, count(DISTINCT s.customer_id) AS active_customers
  FROM wh_sales s JOIN wh_date d USING (date_id) JOIN cohorts c USING (customer_id)
  WHERE d.year * 12 + d.month - c.acq_m <= 12
  GROUP BY ALL)
SELECT cohort_month, cohort_size, months_since_acquisition, active_customers,
       {_r('active_customers', 'cohort_size', 100, 0)} AS retention_rate
FROM cells JOIN sizes USING (cohort_month)
ORDER BY cohort_month, months_since_acquisition
LIMIT 50
"""

CLV_CHURN_RISK_SQL = _WH + f"""
, per AS (
  SELECT s.customer_id, c.customer_name, c.customer_type, count(*) AS total_orders,
         sum(s.total_amount) AS spent, min(d.full_date) AS first_day, max(d.full_date) AS last_day
  FROM wh_sales s JOIN wh_customer c USING (customer_id) JOIN wh_date d USING (date_id)
  GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT *, ntile(4) OVER (ORDER BY spent, customer_id) AS quartile,
         CAST(DATE '2025-01-01' - last_day AS INTEGER) AS idle
  FROM per),
labelled AS (
  SELECT customer_id, customer_name, customer_type, total_orders,
         CAST(spent AS DECIMAL(22,2)) AS total_spent,
         {_r('spent', 'total_orders')} AS avg_order_value,
         CAST(last_day - first_day AS INTEGER) AS customer_lifespan_days,
         idle AS days_since_last_purchase,
         CAST(round(spent * 0.3, 2) AS DECIMAL(38,2)) AS calculated_clv,
         CASE WHEN idle > 180 THEN 'High Risk' WHEN idle > 90 THEN 'Medium Risk'
              ELSE 'Low Risk' END AS churn_risk,
         CASE quartile WHEN 4 THEN 'VIP' WHEN 3 THEN 'High Value' WHEN 2 THEN 'Medium Value'
              ELSE 'Low Value' END AS customer_segment,
         quartile
  FROM scored)
SELECT * EXCLUDE (quartile),
       CASE WHEN quartile = 4 AND churn_risk = 'High Risk' THEN 'URGENT - High Value at Risk'
            WHEN quartile = 4 AND churn_risk = 'Medium Risk' THEN 'High Priority'
            WHEN quartile >= 3 AND churn_risk <> 'Low Risk' THEN 'Medium Priority'
            ELSE 'Low Priority' END AS retention_priority
FROM labelled
WHERE calculated_clv > 500
ORDER BY calculated_clv DESC, days_since_last_purchase DESC, customer_id
LIMIT 100
"""


def customer_tier_revenue(wh: Warehouse) -> DataFrame:
    """Per year and customer tier: buyers, sales, revenue, mean sale and the
    tier's share of the year's revenue (tiers as loaded; NULL when unset)."""
    per = (wh.sales().join(F.broadcast(wh.dim_date.select("date_id", "year")), "date_id")
           .groupBy("year", "customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev")))
    cells = (per.join(wh.dim_customer.select("customer_id", "customer_tier"), "customer_id")
             .groupBy("year", "customer_tier")
             .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_n").alias("sales"),
                  F.sum("_rev").cast("decimal(22,2)").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return (cells.select("year", "customer_tier", "buyers", "sales", "revenue",
                         half_up_ratio("revenue", "sales").alias("avg_sale"),
                         half_up_ratio("revenue", year_total, factor=100, num_scale=2,
                                       den_scale=2).alias("share_pct"))
            .orderBy("year", "customer_tier"))


CUSTOMER_TIER_REVENUE_SQL = _WH + f"""
SELECT year, customer_tier, buyers, sales, revenue, {_r('revenue', 'sales')} AS avg_sale,
       {_r('revenue', 'sum(revenue) OVER (PARTITION BY year)', 100, 2, 2)} AS share_pct
FROM (SELECT d.year, c.customer_tier, count(DISTINCT s.customer_id) AS buyers, count(*) AS sales,
             sum(s.total_amount) AS revenue
      FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_customer c USING (customer_id)
      GROUP BY ALL)
ORDER BY year, customer_tier NULLS FIRST
"""
