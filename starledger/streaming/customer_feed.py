"""Keeping a stored customer history up to date with an arriving change feed.

The store holds the customers as they were at the start, every change received,
and for each customer its versions.  A batch recomputes only the customers it
names, from all their changes, so that a late change finds its place among the
versions already stored.  It writes their new versions to a folder of its own;
the newest folder that names a customer has its history.

The versions are written last and make a batch count.  A batch that was stopped
before leaves nothing that readers see, and running it again replaces what it
had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.cleaning import drop_copies
from starledger.operators.scd import BUSINESS, CUSTOMER_HISTORY_SCD2_SQL, customer_history
from starledger.sources.schemas import RAW_SCHEMAS

START = -1
VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current", *BUSINESS]


def finished_batches(spark: SparkSession, location: str) -> list[int]:
    """Numbers of the batches whose versions are completely written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/versions/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(s.getPath().getParent().getName().removeprefix("batch=")) for s in found or [])


def read_finished(spark: SparkSession, location: str, table: str, batches: list[int]) -> DataFrame:
    return spark.read.option("basePath", f"{location}/{table}").parquet(
        *[f"{location}/{table}/batch={b}" for b in batches])


def with_versions(history: DataFrame) -> DataFrame:
    """One row for each customer, with its versions in order."""
    return history.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(*VERSION_COLUMNS))).alias("versions"))


def start_history(current: DataFrame, location: str) -> None:
    """Store ``current`` as the first version of every customer."""
    spark = current.sparkSession
    current.select("customer_id", *BUSINESS, "created_at").write.mode("overwrite").parquet(f"{location}/customers")
    none = spark.createDataFrame([], RAW_SCHEMAS["customer_updates"])
    none.write.mode("overwrite").parquet(f"{location}/changes/batch={START}")
    first = customer_history(spark.read.parquet(f"{location}/customers"), none)
    with_versions(first).withColumn("versions_before", F.lit(0)).write.mode("overwrite").parquet(
        f"{location}/versions/batch={START}")


def latest_versions(spark: SparkSession, location: str, batches: list[int]) -> DataFrame:
    return read_finished(spark, location, "versions", batches).groupBy("customer_id").agg(
        F.max_by("versions", "batch").alias("versions"))


def apply_changes(spark: SparkSession, location: str, arriving: DataFrame, batch: int) -> None:
    """Apply the changes of ``arriving`` to the history at ``location`` as batch number ``batch``.

    Batches have growing numbers from 0.  One that is finished already is left
    alone, and changes that an earlier batch brought count once.  Changes
    without a customer are not applied.
    """
    finished = finished_batches(spark, location)
    if batch in finished:
        return
    known = read_finished(spark, location, "changes", finished)
    fresh = drop_copies(arriving, "update_id").join(known.select("update_id"), "update_id", "left_anti")
    fresh.select(*RAW_SCHEMAS["customer_updates"].names).write.mode("overwrite").parquet(
        f"{location}/changes/batch={batch}")
    changes = read_finished(spark, location, "changes", [*finished, batch])
    named = changes.where(F.col("batch") == batch).select("customer_id").distinct()
    after = with_versions(customer_history(
        spark.read.parquet(f"{location}/customers").join(named, "customer_id", "left_semi"),
        changes.drop("batch").join(named, "customer_id", "left_semi")))
    before = latest_versions(spark, location, finished).withColumnRenamed("versions", "old")
    (after.join(before, "customer_id", "left").where(~F.col("versions").eqNullSafe(F.col("old")))
     .select("customer_id", "versions", F.coalesce(F.size("old"), F.lit(0)).alias("versions_before"))
     .write.mode("overwrite").parquet(f"{location}/versions/batch={batch}"))


def stored_history(spark: SparkSession, location: str) -> DataFrame:
    """The history after all finished batches: one row for each customer and version."""
    latest = latest_versions(spark, location, finished_batches(spark, location))
    return latest.select("customer_id", F.inline("versions"))


def changed_histories(spark: SparkSession, location: str) -> DataFrame:
    """One row for each batch and customer whose versions it added to, removed or altered."""
    rows = read_finished(spark, location, "versions", finished_batches(spark, location))
    return rows.where(F.col("batch") > START).select(
        F.col("batch").cast("int").alias("batch"), "customer_id",
        F.coalesce("versions_before", F.lit(0)).alias("versions_before"),
        F.size("versions").alias("versions_after"),
        F.element_at("versions", -1)["valid_from"].alias("current_from"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _state_sql(batches: int) -> str:
    """Each customer's versions when the first ``batches`` of four batches are applied."""
    history = CUSTOMER_HISTORY_SCD2_SQL.replace(
        "FROM customer_updates", f"FROM (SELECT * FROM customer_updates WHERE update_id % 4 < {batches})")
    columns = ", ".join(VERSION_COLUMNS)
    return (f"SELECT customer_id, list(row({columns}) ORDER BY version) AS versions, "
            f"max(valid_from) FILTER (is_current) AS current_from FROM ({history}) GROUP BY customer_id")


CHANGED_HISTORIES_SQL = " UNION ALL ".join(f"""
SELECT {batch} AS batch, customer_id, CAST(coalesce(len(b.versions), 0) AS INTEGER) AS versions_before,
       CAST(len(a.versions) AS INTEGER) AS versions_after, a.current_from
FROM ({_state_sql(batch + 1)}) a LEFT JOIN ({_state_sql(batch)}) b USING (customer_id)
WHERE a.versions IS DISTINCT FROM b.versions""" for batch in range(4))
