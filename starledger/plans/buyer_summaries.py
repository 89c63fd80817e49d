"""Distinct buyers over any period, from stored daily summaries.

A summary is a sketch of the customers who bought something on a day.  Sketches
of several days merge into that of all of them, and merging a customer twice
changes nothing, so late and repeated deliveries need no special care.  The
store has one row for each day with sales, at most 16 KiB large, whatever the
number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import day_from_id

SKETCH_BITS = 14  # a standard error of 0.8 %
BLOCK_DAYS = 16


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row for each day with sales: ``sale_date`` and the sketch ``buyers``.

    Sales without a day or a customer take no part.
    """
    known = sales.where("date_id is not null and customer_id is not null")
    days = known.groupBy(day_from_id(F.col("date_id")).alias("sale_date")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    # a sketch estimates a little differently before its first merge
    return days.withColumn("buyers", F.hll_union("buyers", "buyers"))


def _versions(spark: SparkSession, location: str, file: str = "") -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/version=*{file}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(str(s.getPath()).split("version=")[1].split("/")[0]) for s in found or [])


def stored_summaries(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete version of the summaries at ``location``."""
    return spark.read.parquet(f"{location}/version={_versions(spark, location, '/_SUCCESS')[-1]}")


def add_sales(sales: DataFrame, location: str) -> None:
    """Bring the summaries at ``location`` up to date with newly arrived ``sales``.

    Only the summaries of their own days change, and no earlier sale is read.
    The table is small, so each call writes it anew as the next version; one
    that was stopped midway leaves the version before in force.  One call may
    run at a time.  Old versions stay until somebody removes them.
    """
    spark = sales.sparkSession
    days = daily_summaries(sales)
    if _versions(spark, location, "/_SUCCESS"):
        days = stored_summaries(spark, location).unionByName(days).groupBy("sale_date").agg(
            F.hll_union_agg("buyers").alias("buyers"))
    number = max(_versions(spark, location), default=-1) + 1
    days.write.parquet(f"{location}/version={number}")


def _numbers(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def distinct_buyers(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``approx_buyers`` to ``periods`` (``first_day``, ``last_day``, both included).

    Days are first merged into blocks of ``BLOCK_DAYS``.  A period takes the
    blocks that lie in it and the single days before and after them, so a year
    merges some 40 sketches instead of 365.  A period without sales, or one that
    ends before it begins, has 0 buyers.
    """
    days = summaries.select(F.lit(1).alias("length"), F.unix_date("sale_date").alias("number"), "buyers")
    blocks = days.groupBy(F.floor(F.col("number") / BLOCK_DAYS).cast("int").alias("number")).agg(
        F.hll_union_agg("buyers").alias("buyers")).withColumn("length", F.lit(BLOCK_DAYS))
    first, last = F.unix_date("first_day"), F.unix_date("last_day")
    block = F.ceil(first / BLOCK_DAYS).cast("int")
    after = F.greatest(F.floor((last + 1) / BLOCK_DAYS).cast("int"), block)
    single = F.concat(_numbers(first, F.least(last, block * BLOCK_DAYS - 1)),
                      _numbers(F.greatest(first, after * BLOCK_DAYS), last))
    parts = F.concat(
        F.transform(single, lambda n: F.struct(F.lit(1).alias("length"), n.alias("number"))),
        F.transform(_numbers(block, after - 1),
                    lambda n: F.struct(F.lit(BLOCK_DAYS).alias("length"), n.alias("number"))))
    asked = periods.select("first_day", "last_day").distinct().select("first_day", "last_day", F.inline(parts))
    merged = asked.join(days.unionByName(blocks), ["length", "number"]).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))
    return periods.join(merged, ["first_day", "last_day"], "left").withColumn(
        "approx_buyers", F.coalesce("approx_buyers", F.lit(0)))


def trailing_periods(spark: SparkSession, first_end: str, last_end: str, lengths: tuple[int, ...]) -> DataFrame:
    """For every day from ``first_end`` to ``last_end``, the periods of ``lengths`` days that end with it."""
    ends = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_end).cast("date"), F.lit(last_end).cast("date"))).alias("last_day"))
    return ends.withColumn("window_days", F.explode(F.array(*[F.lit(n) for n in lengths]))).withColumn(
        "first_day", F.date_sub("last_day", F.col("window_days") - 1))
