"""Restartable ingestion of arriving facts.

``ingest_usage_events`` is a Structured Streaming job.  Every micro-batch adds
the events that no earlier one brought, in a folder of its own that a replay
after a stop replaces.

``ingest_sales_incremental`` appends sales in arrival batches, one for each
calendar day of ``created_at``, oldest first, and sales without an arrival time
last.  An append goes to a new folder and becomes visible when the progress log
records its days, after the data is committed.  A run that stops midway leaves
at most one ignored folder, and the next run goes on after the last recorded
day.  That day is looked at again, since more of it may have arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.cleaning import fill_sale_measures, normalise_platform
from starledger.session import checkpoint_dir
from starledger.sources.schemas import RAW_SCHEMAS
from starledger.streaming.usage_stream import (exists, read_batches, read_stream, run_to_end,
                                               store_new_rows)

SALES_COLUMNS = RAW_SCHEMAS["fact_sales"].names
PROGRESS_SCHEMA = "batch_day date, run_id string, committed_at timestamp"


def committed_batches(spark: SparkSession, progress: str) -> DataFrame:
    if not exists(spark, progress):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress)


def read_ingested_sales(spark: SparkSession, target: str, progress: str, since=None) -> DataFrame:
    """The committed rows: the union of the appends the progress log records.

    With ``since``, only appends with sales that arrived on that day or later, or
    without an arrival time.
    """
    batches = committed_batches(spark, progress)
    if since is not None:
        batches = batches.where((F.col("batch_day") >= F.lit(since)) | F.col("batch_day").isNull())
    runs = sorted({r[0] for r in batches.select("run_id").distinct().collect()})
    if not runs:
        return spark.createDataFrame([], RAW_SCHEMAS["fact_sales"])
    return (spark.read.schema(RAW_SCHEMAS["fact_sales"])
            .parquet(*[f"{target}/run={r}" for r in runs]).select(*SALES_COLUMNS))


def pending_sales(spark: SparkSession, arriving: DataFrame, target: str, progress: str) -> DataFrame:
    """Sales that are not stored yet, each once, with the day it first arrived.

    Sales that arrived before the last committed day count as stored: load a
    backfill of older days into a table of its own.  All copies of a sale have the
    same arrival time, so only the appends from that day on are compared.
    """
    last = committed_batches(spark, progress).agg(F.max("batch_day")).first()[0]
    rows = arriving.withColumn("batch_day", F.to_date("created_at"))
    if last is not None:
        rows = rows.where((F.col("batch_day") >= F.lit(last)) | F.col("batch_day").isNull())
    others = [F.col(c) for c in (*SALES_COLUMNS, "batch_day") if c != "sale_id"]
    first = rows.groupBy("sale_id").agg(F.min_by(
        F.struct(*others), F.struct(F.col("created_at").isNull(), "created_at")).alias("_row"))
    stored = read_ingested_sales(spark, target, progress, since=last).select(F.col("sale_id").alias("_stored"))
    return (first.select("sale_id", "_row.*")
            .join(stored, F.col("sale_id").eqNullSafe(F.col("_stored")), "left_anti"))


def ingest_sales_incremental(spark: SparkSession, arriving: DataFrame, target: str, progress: str,
                             max_batches: int | None = None, days_per_append: int = 1) -> int:
    """Append the pending arrival batches of ``arriving`` to ``target``.

    Takes at most ``max_batches`` of the oldest pending days (all by default)
    and returns how many it committed.  A long backlog goes faster with more
    ``days_per_append``; a stop then loses the work on that many days instead
    of one.
    """
    staged = f"{checkpoint_dir(spark).rstrip('/')}/pending-sales-{uuid.uuid4().hex}"
    (pending_sales(spark, arriving, target, progress).repartitionByRange("batch_day")
     .sortWithinPartitions("batch_day").write.parquet(staged))
    pending = spark.read.parquet(staged)
    # one value for each calendar day at most
    days = [r[0] for r in pending.select("batch_day").distinct()
            .orderBy(F.col("batch_day").asc_nulls_last()).collect()][:max_batches]
    dated = [d for d in days if d is not None]
    appends = [dated[i:i + days_per_append] for i in range(0, len(dated), days_per_append)]
    for batch in appends + [[None]] * (None in days):
        rows = pending.where(F.col("batch_day").isNull() if batch == [None] else
                             F.col("batch_day").between(F.lit(batch[0]), F.lit(batch[-1])))
        run_id = uuid.uuid4().hex
        fill_sale_measures(rows).select(*SALES_COLUMNS).write.parquet(f"{target}/run={run_id}")
        (spark.createDataFrame([(d, run_id) for d in batch], "batch_day date, run_id string")
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(progress))
    path = spark._jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return len(days)


def ingest_usage_events(spark: SparkSession, folder: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream usage-event files from ``folder`` into ``target`` until all available
    input is processed: one row for each event, platform normalised, partitioned
    by event day.  Files may land in any order.  Restartable."""
    stream = read_stream(spark, "fact_usage", folder, max_files_per_trigger=max_files_per_trigger)
    events = stream.withColumn("platform", normalise_platform(F.col("platform")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, target, "event_id", F.to_date("event_ts"), "event_date")

    run_to_end(events, checkpoint, write_batch)
    columns = RAW_SCHEMAS["fact_usage"].names
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS["fact_usage"].fields)
    return read_batches(spark, target, f"{schema}, event_date date").select(*columns, "event_date")


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

INGESTED_SALES_SQL = """
SELECT DISTINCT ON (sale_id) * REPLACE (
         coalesce(discount_amount, 0.00) AS discount_amount,
         coalesce(profit_margin, total_amount - cost_of_goods) AS profit_margin)
FROM fact_sales
"""

INGESTED_USAGE_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) * REPLACE (lower(trim(platform)) AS platform),
       CAST(event_ts AS DATE) AS event_date
FROM fact_usage
"""
