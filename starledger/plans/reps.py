"""Sales-rep analyses: revenue ranking and the rep-by-category scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import half_up_ratio
from starledger.functions.money import sql_half_up_ratio as _r
from starledger.plans.sales import _year_sales, mean_6dp
from starledger.sources.warehouse import VALIDATED_WAREHOUSE_SQL as _WH
from starledger.sources.warehouse import Warehouse


def top_sales_reps(wh: Warehouse, year: int = 2024, limit: int = 10) -> DataFrame:
    """Active reps ranked by the year's revenue."""
    per_rep = (_year_sales(wh, [year]).groupBy("sales_rep_id")
               .agg(F.sum("total_amount").alias("total_revenue"),
                    F.count(F.lit(1)).alias("total_sales"),
                    F.sum("profit_margin").alias("_profit")))
    reps = wh.dim_sales_rep.where(F.col("is_active")).select(
        "sales_rep_id", "rep_name", "territory", "performance_tier")
    return (per_rep.join(reps, "sales_rep_id")
            .orderBy(F.col("total_revenue").desc(), F.col("sales_rep_id").asc())
            .limit(limit)
            .select("rep_name", "territory", "performance_tier", "total_revenue",
                    "total_sales", mean_6dp("total_revenue", "total_sales").alias("avg_deal_size"),
                    F.round("_profit", 2).cast("decimal(22,2)").alias("total_profit")))


def rep_scorecard(wh: Warehouse, year: int = 2024, min_sales: int = 10,
                  limit: int | None = 50) -> DataFrame:
    """Each rep and category against the year's sale statistics.

    The z-score compares the group's mean sale with the mean of all the
    year's sales, in units of their population standard deviation.  A
    high-value deal is one above twice that mean, tested exactly as
    ``n * amount > 2 * sum``.
    """
    sales = _year_sales(wh, [year]).join(
        wh.dim_product.select("product_id", "product_category"), "product_id")
    stats = (sales.groupBy("year")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_sum"),
                  F.stddev_pop(F.col("total_amount").cast("double")).alias("_sigma")))
    # one row of statistics per year: broadcasting it is always safe
    scored = sales.join(F.broadcast(stats), "year").withColumns({
        "_high": (F.col("total_amount") * F.col("_n")) > (F.col("_sum") * 2),
        "_ratio": F.when(F.col("total_amount") != 0,
                         F.col("profit_margin").cast("double")
                         / F.col("total_amount").cast("double")),
    })
    groups = (scored.groupBy("sales_rep_id", "product_category")
              .agg(F.count(F.lit(1)).alias("sales_count"),
                   F.sum("total_amount").alias("total_revenue"),
                   F.avg("_ratio").alias("_mean_ratio"),
                   F.count_if("_high").alias("high_value_deals"),
                   F.first("_n").alias("_n"), F.first("_sum").alias("_sum"),
                   F.first("_sigma").alias("_sigma")))
    mu = F.col("_sum").cast("double") / F.col("_n")
    z = F.when(F.col("_sigma") != 0,
               (F.col("total_revenue").cast("double") / F.col("sales_count") - mu)
               / F.col("_sigma"))
    rating = (F.when((F.col("_z") > 1.5) & (F.col("high_value_deals") > 5), "Top Performer")
              .when(F.col("_z") > 0.5, "Above Average")
              .when(F.col("_z") > -0.5, "Average")
              .otherwise("Below Average"))
    advice = (F.when((F.col("_z") < -1) & F.col("performance_tier").isNotNull()
                     & (F.col("performance_tier") != "Trainee"), "Needs coaching and support")
              .when(F.col("high_value_deals") == 0, "Focus on enterprise deals")
              .when(F.col("_mean_ratio") < 0.1, "Improve pricing strategy")
              .otherwise("Continue current approach"))
    reps = wh.dim_sales_rep.select("sales_rep_id", "rep_name", "territory", "performance_tier")
    out = (groups.where(F.col("sales_count") >= min_sales)
           .join(reps, "sales_rep_id")
           .withColumn("_z", z)
           .select("sales_rep_id", "rep_name", "territory", "performance_tier",
                   "product_category", "sales_count",
                   F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                   half_up_ratio("total_revenue", "sales_count").alias("avg_deal_size"),
                   F.round(F.col("_mean_ratio") * 100, 2).alias("avg_profit_margin_pct"),
                   F.round("_z", 2).alias("performance_z_score"),
                   "high_value_deals",
                   rating.alias("performance_rating"),
                   advice.alias("recommendation"))
           .orderBy(F.col("total_revenue").desc(), F.col("performance_z_score").desc(),
                    "sales_rep_id", "product_category")
           .drop("sales_rep_id"))
    return out.limit(limit) if limit is not None else out


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------


TOP_SALES_REPS_SQL = _WH + f"""
SELECT r.rep_name, r.territory, r.performance_tier, sum(s.total_amount) AS total_revenue,
       count(*) AS total_sales,
       CAST({_r('sum(s.total_amount)', 'count(*)', out_scale=6)} AS DECIMAL(16,6))
         AS avg_deal_size,
       sum(s.profit_margin) AS total_profit
FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_rep r USING (sales_rep_id)
WHERE d.year = 2024 AND r.is_active
GROUP BY r.sales_rep_id, r.rep_name, r.territory, r.performance_tier
ORDER BY total_revenue DESC, r.sales_rep_id
LIMIT 10
"""

REP_SCORECARD_SQL = _WH + f"""
, yr AS (
  SELECT s.*, p.product_category
  FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_product p USING (product_id)
  JOIN wh_rep r USING (sales_rep_id)
  WHERE d.year = 2024),
st AS (SELECT count(*) AS n, sum(total_amount) AS total,
              stddev_pop(CAST(total_amount AS DOUBLE)) AS sigma FROM yr),
g AS (
  SELECT yr.sales_rep_id, yr.product_category, count(*) AS sales_count,
         sum(total_amount) AS total_revenue,
         avg(CASE WHEN total_amount <> 0 THEN CAST(profit_margin AS DOUBLE)
                  / CAST(total_amount AS DOUBLE) END) AS mean_ratio,
         count(*) FILTER (WHERE total_amount * st.n > 2 * st.total) AS high_value_deals,
         CASE WHEN any_value(st.sigma) <> 0 THEN
           (CAST(sum(total_amount) AS DOUBLE) / count(*)
            - CAST(any_value(st.total) AS DOUBLE) / any_value(st.n)) / any_value(st.sigma)
         END AS z
  FROM yr, st GROUP BY 1, 2)
SELECT r.rep_name, r.territory, r.performance_tier, g.product_category, g.sales_count,
       g.total_revenue, {_r('g.total_revenue', 'g.sales_count')} AS avg_deal_size,
       round(g.mean_ratio * 100, 2) AS avg_profit_margin_pct,
       round(g.z, 2) AS performance_z_score, g.high_value_deals,
       CASE WHEN g.z > 1.5 AND g.high_value_deals > 5 THEN 'Top Performer'
            WHEN g.z > 0.5 THEN 'Above Average' WHEN g.z > -0.5 THEN 'Average'
            ELSE 'Below Average' END AS performance_rating,
       CASE WHEN g.z < -1 AND r.performance_tier IS NOT NULL AND r.performance_tier <> 'Trainee'
              THEN 'Needs coaching and support'
            WHEN g.high_value_deals = 0 THEN 'Focus on enterprise deals'
            WHEN g.mean_ratio < 0.1 THEN 'Improve pricing strategy'
            ELSE 'Continue current approach' END AS recommendation
FROM g JOIN wh_rep r USING (sales_rep_id)
WHERE g.sales_count >= 10
ORDER BY g.total_revenue DESC, performance_z_score DESC NULLS LAST, r.sales_rep_id,
         g.product_category
LIMIT 50
"""
