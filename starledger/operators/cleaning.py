"""Row-level cleaning shared by many jobs.

Raw fact tables arrive with exact repeated copies of a row (same key, same
values).  ``drop_copies`` keeps one row per key with a hash aggregate, which
collapses copies map-side before the shuffle, so even a key delivered many
times moves at most one row per map task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import CALENDAR_START, day_from_id


def zero_money():
    return F.lit(Decimal("0.00")).cast("decimal(10,2)")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies of one another."""
    return df.dropDuplicates([key])


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` in all of the session's shuffle partitions, equal keys together.

    Spark merges partitions by their compressed size. Many short rows that
    compress well would then meet in one task and need far more memory there.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), key)


def fill_sale_measures(sales: DataFrame) -> DataFrame:
    """Omitted discount means 0.00; a missing profit is total minus cost."""
    return sales.withColumns({
        "discount_amount": F.coalesce(F.col("discount_amount"), zero_money()),
        "profit_margin": F.coalesce(
            F.col("profit_margin"),
            (F.col("total_amount") - F.col("cost_of_goods")).cast("decimal(12,2)")),
    })


def distinct_sales(fact_sales: DataFrame, start=CALENDAR_START,
                   with_day: bool = True) -> DataFrame:
    """Sales, one row per ``sale_id``, with filled measures and ``sale_date``."""
    sales = fill_sale_measures(drop_copies(fact_sales, "sale_id"))
    if with_day:
        sales = sales.withColumn("sale_date", day_from_id(F.col("date_id"), start))
    return sales


def distinct_events(fact_usage: DataFrame) -> DataFrame:
    """Usage events, one row per ``event_id``."""
    return drop_copies(fact_usage, "event_id")


def distinct_feedback(fact_feedback: DataFrame) -> DataFrame:
    return drop_copies(fact_feedback, "feedback_id")


def normalise_platform(col) -> F.Column:
    """'Web', 'WEB ' and 'web' are one platform."""
    return F.lower(F.trim(col))


# DuckDB text of the cleaned inputs, a WITH prefix for reference SQL in tests:
# sales (one row per sale_id, filled measures, sale_date), events (one row per
# event_id) and feedback (one row per feedback_id).
DISTINCT_INPUTS_SQL = """
WITH sales AS (
  SELECT DISTINCT ON (sale_id) * REPLACE (
           coalesce(discount_amount, 0.00) AS discount_amount,
           coalesce(profit_margin, total_amount - cost_of_goods) AS profit_margin),
         CAST(DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER) AS DATE) AS sale_date
  FROM fact_sales),
events AS (SELECT DISTINCT ON (event_id) * FROM fact_usage),
feedback AS (SELECT DISTINCT ON (feedback_id) * FROM fact_feedback)
"""
