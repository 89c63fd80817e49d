"""Month-end snapshots: every customer as it was at the time, without hindsight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import month_start
from starledger.operators.cleaning import DISTINCT_INPUTS_SQL, spread_by_key
from starledger.operators.scd import CUSTOMER_HISTORY_SCD2_SQL
from starledger.plans.usage import plan_intervals


def _months_in_effect(start: str, stop: str, first: Column, last: Column) -> Column:
    """The months at whose end a state that began at ``start`` and ended at ``stop`` was in effect."""
    begin = F.greatest(F.coalesce(month_start(F.to_date(start)), first), first)
    end = F.least(F.coalesce(F.add_months(month_start(F.to_date(stop)), -1), last), last)
    return F.explode(F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month"))))


def customer_month_snapshot(history: DataFrame, sales: DataFrame, events: DataFrame, upgrades: DataFrame,
                            payments: DataFrame, first="2023-07-01", last="2024-12-01") -> DataFrame:
    """One row per month and customer known by its end: tier, region, plan, revenue, events, payments.

    ``history`` holds dated customer versions; sales and events are free of
    copies.  Sales before the first month count towards the running total only.

    Facts are summed on their own, where all values are numbers and a hash
    aggregate does not sort them; only sums meet the customers' tiers and plans.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    def monthly(rows: DataFrame, day: Column, value: Column, name: str) -> DataFrame:
        return rows.select("customer_id", month_start(day).alias("month"), value.alias(name)).where(
            F.col("month") <= last)

    facts = [
        monthly(sales, F.col("sale_date"), F.col("total_amount"), "revenue"),
        monthly(events, F.to_date("event_ts"), F.lit(1), "events").where(F.col("month") >= first),
        monthly(payments.where("status = 'paid'"), F.to_date("paid_at"), F.col("amount"), "paid")
        .where(F.col("month") >= first)]
    states = [
        history.select("customer_id", _months_in_effect("valid_from", "valid_to", first, last).alias("month"),
                       "customer_tier", "region", F.lit(True).alias("known")),
        plan_intervals(upgrades).select(
            "customer_id", _months_in_effect("valid_from", "valid_to", first, last).alias("month"),
            F.col("value").alias("plan"))]

    def together(parts: list[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def money(total: Column) -> Column:
        return F.coalesce(total, F.lit(0)).cast("decimal(22,2)")

    sums = together(facts).groupBy("customer_id", "month").agg(
        *[F.sum(name).alias(name) for name in ("revenue", "events", "paid")])
    cells = spread_by_key(together([sums, *states]), "customer_id").groupBy("customer_id", "month").agg(
        F.max("known").alias("known"), F.max("customer_tier").alias("customer_tier"), F.max("region").alias("region"),
        F.coalesce(F.max("plan"), F.lit("Free")).alias("plan"), money(F.sum("revenue")).alias("month_revenue"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("month_events"),
        money(F.sum("paid")).alias("month_paid"))
    # a customer has one row for each month at most
    so_far = Window.partitionBy("customer_id").orderBy("month")
    return (cells.withColumn("total_revenue", F.sum("month_revenue").over(so_far).cast("decimal(22,2)"))
            .where("known").select("month", "customer_id", "customer_tier", "region", "plan", "month_revenue",
                                   "total_revenue", "month_events", "month_paid"))


def write_by_month(snapshot: DataFrame, folder: str) -> DataFrame:
    """Write a snapshot with one folder for each month, and return it as read from there."""
    snapshot.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    return snapshot.sparkSession.read.schema(snapshot.schema).parquet(folder).select(snapshot.columns)


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

CUSTOMER_MONTH_SNAPSHOT_SQL = f"""
{DISTINCT_INPUTS_SQL},
months AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS month_end
           FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)),
known AS (
  SELECT month, month_end, customer_id, arg_max(struct_pack(tier := customer_tier, region := region), version) AS own
  FROM months JOIN ({CUSTOMER_HISTORY_SCD2_SQL}) h ON h.valid_from IS NULL OR h.valid_from < month_end
  GROUP BY ALL),
plans AS (
  SELECT month, customer_id, arg_max(to_plan, (upgraded_at, upgrade_id)) AS plan
  FROM months JOIN fact_upgrades ON upgraded_at < month_end GROUP BY ALL),
sold AS (
  SELECT month, customer_id, sum(total_amount) AS total, sum(total_amount) FILTER (sale_date >= month) AS own
  FROM months JOIN sales ON sale_date < month_end GROUP BY ALL),
used AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, customer_id, count(*) AS n FROM events GROUP BY ALL),
paid AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, customer_id, sum(amount) AS total
         FROM fact_payments WHERE status = 'paid' GROUP BY ALL)
SELECT k.month, k.customer_id, k.own.tier AS customer_tier, k.own.region AS region, coalesce(p.plan, 'Free') AS plan,
  coalesce(s.own, 0) AS month_revenue, coalesce(s.total, 0) AS total_revenue, coalesce(u.n, 0) AS month_events,
  coalesce(d.total, 0) AS month_paid
FROM known k LEFT JOIN plans p USING (month, customer_id) LEFT JOIN sold s USING (month, customer_id)
LEFT JOIN used u USING (month, customer_id) LEFT JOIN paid d USING (month, customer_id)
"""
