"""Product and category revenue analyses over the warehouse.

Each function takes a :class:`Warehouse` and returns a lazy DataFrame.  Year
parameters become a ``date_id`` range, so the filter reaches the fact scan;
the calendar (bounded by its date range) joins by broadcast, other
dimensions as the planner's size check decides, and facts are aggregated by
key before names are attached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import year_id_range
from starledger.functions.money import half_up_ratio, sql_half_up_ratio
from starledger.sources.warehouse import VALIDATED_WAREHOUSE_SQL, Warehouse


def _year_sales(wh: Warehouse, years: Sequence[int]) -> DataFrame:
    """Sales whose dim_date row falls in one of ``years``."""
    lo = year_id_range(min(years), wh.start)[0]
    hi = year_id_range(max(years), wh.start)[1]
    days = wh.dim_date.where(F.col("year").isin(*years))
    return wh.sales(lo, hi).join(F.broadcast(days), "date_id")


def top_products(wh: Warehouse, year: int = 2024, limit: int = 20) -> DataFrame:
    """Products ranked by the year's revenue; namesakes stay separate rows."""
    per_product = (_year_sales(wh, [year]).groupBy("product_id")
                   .agg(F.sum("total_amount").alias("total_revenue"),
                        F.count(F.lit(1)).alias("total_transactions")))
    return (per_product.join(wh.dim_product.select("product_id", "product_name"), "product_id")
            .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
            .limit(limit)
            .select("product_name", "total_revenue", "total_transactions"))


def mean_6dp(total: str, count: str):
    """Mean of money at six decimals, rounded half up once."""
    return half_up_ratio(total, count, num_scale=2, out_scale=6).cast("decimal(16,6)")


def monthly_sales_trend(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Per month of ``year`` with sales: count, revenue and mean sale."""
    return (_year_sales(wh, [year]).groupBy("month", "month_name")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("total_amount").alias("monthly_revenue"))
            .select("month", "month_name", "total_transactions", "monthly_revenue",
                    mean_6dp("monthly_revenue", "total_transactions")
                    .alias("avg_transaction_value"))
            .orderBy("month"))


def quarterly_category_growth(wh: Warehouse) -> DataFrame:
    """Category revenue per calendar quarter and growth over the category's
    previous observed quarter (crossing years, skipping empty quarters)."""
    q = (wh.sales().join(F.broadcast(wh.dim_date.select("date_id", "year", "quarter")),
                         "date_id")
         .join(wh.dim_product.select("product_id", "product_category"), "product_id")
         .groupBy("product_category", "year", "quarter")
         .agg(F.sum("total_amount").alias("quarterly_revenue")))
    w = Window.partitionBy("product_category").orderBy("year", "quarter")
    prev = F.lag("quarterly_revenue").over(w)
    return (q.withColumn("previous_quarter_revenue", prev)
            .withColumn("growth_rate_percent", half_up_ratio(
                F.col("quarterly_revenue") - F.col("previous_quarter_revenue"),
                F.col("previous_quarter_revenue"), factor=100, num_scale=2, den_scale=2))
            .select("product_category", "year", "quarter", "quarterly_revenue",
                    "previous_quarter_revenue", "growth_rate_percent")
            .orderBy("product_category", "year", "quarter"))


def category_dashboard(wh: Warehouse, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Monthly category revenue with running total, three-row moving average,
    rank within the category and share of the month's revenue."""
    monthly = (_year_sales(wh, years)
               .join(wh.dim_product.select("product_id", "product_category"), "product_id")
               .groupBy("product_category", "year", "month", "month_name")
               .agg(F.sum("total_amount").alias("monthly_revenue")))
    by_time = Window.partitionBy("product_category").orderBy("year", "month")
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = by_time.rowsBetween(-2, Window.currentRow)
    by_revenue = Window.partitionBy("product_category").orderBy(
        F.col("monthly_revenue").desc(), "year", "month")
    month_total = Window.partitionBy("year", "month")
    return (monthly.select(
        "product_category", "year", "month", "month_name", "monthly_revenue",
        F.sum("monthly_revenue").over(running).cast("decimal(22,2)").alias("running_total"),
        half_up_ratio(F.sum("monthly_revenue").over(trailing),
                      F.count(F.lit(1)).over(trailing)).alias("three_month_avg"),
        F.row_number().over(by_revenue).alias("performance_rank"),
        half_up_ratio("monthly_revenue", F.sum("monthly_revenue").over(month_total),
                      factor=100, num_scale=2, den_scale=2).alias("pct_of_monthly_total"))
        .orderBy("product_category", "year", "month"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _sql_ratio(num: str, den: str, factor: int = 1, num_scale: int = 2, den_scale: int = 0,
               out_scale: int = 2) -> str:
    return sql_half_up_ratio(num, den, factor, num_scale, den_scale, out_scale)


def _wh_sql() -> str:
    return VALIDATED_WAREHOUSE_SQL


TOP_PRODUCTS_SQL = _wh_sql() + """
SELECT p.product_name, sum(s.total_amount) AS total_revenue, count(*) AS total_transactions
FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_product p USING (product_id)
WHERE d.year = 2024
GROUP BY p.product_id, p.product_name
ORDER BY total_revenue DESC, p.product_id
LIMIT 20
"""

MONTHLY_SALES_TREND_SQL = _wh_sql() + f"""
SELECT month, month_name, count(*) AS total_transactions,
       sum(total_amount) AS monthly_revenue,
       CAST({_sql_ratio('sum(total_amount)', 'count(*)', out_scale=6)} AS DECIMAL(16,6))
         AS avg_transaction_value
FROM wh_sales JOIN wh_date USING (date_id)
WHERE year = 2024
GROUP BY month, month_name ORDER BY month
"""

QUARTERLY_CATEGORY_GROWTH_SQL = _wh_sql() + f"""
SELECT product_category, year, quarter, quarterly_revenue, previous_quarter_revenue,
       {_sql_ratio('quarterly_revenue - previous_quarter_revenue', 'previous_quarter_revenue',
                   100, 2, 2)} AS growth_rate_percent
FROM (
  SELECT *, lag(quarterly_revenue) OVER (PARTITION BY product_category ORDER BY year, quarter)
            AS previous_quarter_revenue
  FROM (SELECT p.product_category, d.year, d.quarter, sum(s.total_amount) AS quarterly_revenue
        FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_product p USING (product_id)
        GROUP BY ALL))
ORDER BY product_category, year, quarter
"""

CATEGORY_DASHBOARD_SQL = _wh_sql() + f"""
SELECT product_category, year, month, month_name, monthly_revenue,
       sum(monthly_revenue) OVER (PARTITION BY product_category ORDER BY year, month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_total,
       {_sql_ratio('sum(monthly_revenue) OVER (PARTITION BY product_category ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
                   'count(*) OVER (PARTITION BY product_category ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')}
         AS three_month_avg,
       CAST(row_number() OVER (PARTITION BY product_category
                               ORDER BY monthly_revenue DESC, year, month) AS INTEGER)
         AS performance_rank,
       {_sql_ratio('monthly_revenue', 'sum(monthly_revenue) OVER (PARTITION BY year, month)', 100, 2, 2)}
         AS pct_of_monthly_total
FROM (SELECT p.product_category, d.year, d.month, d.month_name,
             sum(s.total_amount) AS monthly_revenue
      FROM wh_sales s JOIN wh_date d USING (date_id) JOIN wh_product p USING (product_id)
      WHERE d.year IN (2023, 2024)
      GROUP BY ALL)
ORDER BY product_category, year, month
"""
