"""The product-analytics warehouse: usage, billing and feedback as a star schema.

Six dimensions are drawn from the raw tables, and five fact tables refer to
them.  A fact row of an unknown user goes to the quarantine with a reason.
Parents are written before children, and every write replaces its target, so a
load that was stopped can simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.cleaning import drop_copies
from starledger.sources.raw import RawTables

# fact table: its raw table, its key, and the time that places it in the calendar
FACTS = {
    "fact_events": ("fact_usage", "event_id", "event_ts"),
    "fact_upgrades": ("fact_upgrades", "upgrade_id", "upgraded_at"),
    "fact_payments": ("fact_payments", "payment_id", "paid_at"),
    "fact_feedback": ("fact_feedback", "feedback_id", "submitted_at"),
}
DIMENSIONS = ("dim_users", "dim_products", "dim_features", "dim_regions", "dim_subscription_plans", "dim_time")
PRODUCT_TABLES = (*DIMENSIONS, "fact_cohorts", *FACTS)
UNKNOWN_USER = "customer_id is not in dim_users"


def members(name: str, *columns: DataFrame) -> DataFrame:
    """The distinct values of one-column tables; NULL is no member."""
    values = reduce(DataFrame.union, columns).toDF(name)
    return values.where(F.col(name).isNotNull()).distinct()


def days(raw: RawTables) -> DataFrame:
    """Every day from the earliest to the latest one in the facts, with its calendar parts."""
    ends = reduce(DataFrame.union, [raw[table].agg(F.min(at), F.max(at)) for table, _, at in FACTS.values()])
    span = ends.toDF("first", "last").agg(F.to_date(F.min("first")).alias("first"), F.to_date(F.max("last")).alias("last"))
    return span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.trunc("day", "month").alias("month"), F.quarter("day").alias("quarter"), F.year("day").alias("year"),
        (F.weekday("day") + 1).alias("day_of_week"))


def dimensions(raw: RawTables) -> dict[str, DataFrame]:
    """The six dimensions, drawn from all raw rows."""
    return {
        "dim_users": raw.dim_customer,
        "dim_products": raw.dim_product,
        "dim_features": members("feature_id", raw.fact_usage.select("feature_id"),
                                raw.fact_feedback.select("feature_id")),
        "dim_regions": members("region", raw.dim_customer.select("region")),
        "dim_subscription_plans": members("plan", raw.fact_upgrades.select("from_plan"),
                                          raw.fact_upgrades.select("to_plan"), raw.fact_payments.select("plan")),
        "dim_time": days(raw),
    }


def load_product_warehouse(spark: SparkSession, raw_location: str, location: str) -> DataFrame:
    """Write the eleven tables and the quarantine to ``location`` and report on them.

    Returns ``table_name``, ``loaded_rows`` and ``rejected_rows``.  Facts have
    one row for each id, and copies count once, also among the rejected.
    ``fact_cohorts`` has the signup month of every user with an acquisition date.
    """
    raw = RawTables(spark, raw_location)
    for name, rows in dimensions(raw).items():
        rows.write.mode("overwrite").parquet(f"{location}/{name}")
    users = spark.read.parquet(f"{location}/dim_users")
    users.where("acquisition_date is not null").select(
        "customer_id", F.trunc("acquisition_date", "month").alias("cohort_month")).write.mode(
        "overwrite").parquet(f"{location}/fact_cohorts")
    known = users.select(F.col("customer_id").alias("user")).distinct()
    for name, (table, key, _) in FACTS.items():
        # one pass validates the rows; the table and its quarantine are read from there
        checked = f"{location}/_checked/{name}"
        (drop_copies(raw[table], key).join(known, F.col("customer_id") == F.col("user"), "left")
         .withColumn("reason", F.when(F.col("user").isNull(), F.lit(UNKNOWN_USER))).drop("user")
         .write.mode("overwrite").parquet(checked))
        rows = spark.read.parquet(checked)
        rows.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{location}/{name}")
        rows.where("reason is not null").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "reason",
            F.to_json(F.struct(*raw[table].columns)).alias("row")).write.mode("overwrite").parquet(
            f"{location}/_quarantine/{name}")
    return product_load_report(spark, location)


def product_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Loaded and rejected rows of each table, counted in what was written."""
    def rows(path: str, name: str, loaded: int) -> DataFrame:
        return spark.read.parquet(f"{location}/{path}").agg(
            F.lit(name).alias("table_name"), (F.count(F.lit(1)) * loaded).alias("loaded_rows"),
            (F.count(F.lit(1)) * (1 - loaded)).alias("rejected_rows"))

    counts = [rows(name, name, 1) for name in PRODUCT_TABLES] + [rows(f"_quarantine/{name}", name, 0) for name in FACTS]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        F.sum("loaded_rows").alias("loaded_rows"), F.sum("rejected_rows").alias("rejected_rows"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _fact_sql(name: str, table: str, key: str) -> str:
    known = "customer_id IN (SELECT customer_id FROM dim_customer)"
    return (f"SELECT '{name}', count(DISTINCT {key}) FILTER ({known}), "
            f"count(DISTINCT {key}) FILTER (NOT {known}) FROM {table}")


_TIMES = " UNION ALL ".join(f"SELECT CAST({at} AS DATE) AS day FROM {table}" for table, _, at in FACTS.values())
PRODUCT_WAREHOUSE_SQL = f"""
SELECT 'dim_users' AS table_name, count(*) AS loaded_rows, 0 AS rejected_rows FROM dim_customer
UNION ALL SELECT 'dim_products', count(*), 0 FROM dim_product
UNION ALL SELECT 'dim_features', count(DISTINCT feature_id), 0
          FROM (SELECT feature_id FROM fact_usage UNION SELECT feature_id FROM fact_feedback)
UNION ALL SELECT 'dim_regions', count(DISTINCT region), 0 FROM dim_customer
UNION ALL SELECT 'dim_subscription_plans', count(DISTINCT plan), 0
          FROM (SELECT from_plan AS plan FROM fact_upgrades UNION SELECT to_plan FROM fact_upgrades
                UNION SELECT plan FROM fact_payments)
UNION ALL SELECT 'dim_time', max(day) - min(day) + 1, 0 FROM ({_TIMES})
UNION ALL SELECT 'fact_cohorts', count(acquisition_date), 0 FROM dim_customer
UNION ALL """ + " UNION ALL ".join(_fact_sql(name, table, key) for name, (table, key, _) in FACTS.items())
