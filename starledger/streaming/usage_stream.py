"""Streaming jobs over usage events and sales.

Each job reads its source with Structured Streaming and a declared schema and
hands every micro-batch to a store of distinct rows.  The store drops what an
earlier batch already holds, so a repeated delivery counts once however late it
comes, and a late original is never lost.  Copies are exact, so they are looked
for in their own month only.

A batch writes into folders named by its batch id, here and in the result.  If
it is replayed after a stop it replaces just these, and a restart neither loses
nor double-counts rows.  The result holds one small table of additions for each
batch; readers add them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import CALENDAR_START, day_from_id, hour_start
from starledger.sources.schemas import RAW_SCHEMAS


def exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_batches(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """All batches written under ``location``, with their number as ``batch``."""
    if not exists(spark, location):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(location)


def stored_periods(spark: SparkSession, store: str, schema: str, batch_id: int, periods: DataFrame) -> DataFrame:
    """What batches before ``batch_id`` stored in the given periods (a one-column table of dates).

    There are no more periods than the calendar has, so they are listed in the
    filter, and other folders are not read.
    """
    name = periods.columns[0]
    values = [r[0] for r in periods.distinct().collect()]
    wanted = F.col(name).isin([v for v in values if v is not None])
    if None in values:
        wanted = wanted | F.col(name).isNull()
    return read_batches(spark, store, schema).where((F.col("batch") < batch_id) & wanted)


def store_new_rows(batch: DataFrame, batch_id: int, store: str, key: str, period: Column,
                   period_col: str = "period") -> DataFrame:
    """Add to ``store`` the rows of ``batch`` whose ``key`` no earlier batch has.

    Rows are partitioned by ``period``, a value that all copies of a row share;
    only the periods of this batch are searched.  Returns the new rows as they
    were stored.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key]).withColumn(period_col, period)
    kind = fresh.schema[period_col].dataType.simpleString()
    schema = f"{batch._jdf.schema().toDDL()}, {period_col} {kind}"
    stored = stored_periods(spark, store, schema, batch_id, batch.select(period.alias(period_col))).select(
        F.col(key).alias("_key"), F.col(period_col).alias("_period"))
    fresh = fresh.join(stored, F.col(key).eqNullSafe(F.col("_key"))
                       & F.col(period_col).eqNullSafe(F.col("_period")), "left_anti")
    own = f"{store}/batch={batch_id:012d}"
    (fresh.hint("rebalance", period_col).write.mode("overwrite")
     .partitionBy(period_col).parquet(own))
    return spark.read.schema(schema).parquet(own)


def read_stream(spark: SparkSession, table: str, folder: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` (files whose
    name matches ``pattern``, by default ``{table}*.parquet``)."""
    reader = (spark.readStream.schema(RAW_SCHEMAS[table])
              .option("pathGlobFilter", pattern or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, checkpoint: str, write_batch) -> None:
    """Process all available input of ``stream``, batch by batch."""
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
     .trigger(availableNow=True).start().awaitTermination())


HOURLY_SCHEMA = "window_start timestamp_ntz, feature_id int, events bigint"


def run_hourly_feature_counts(spark: SparkSession, folder: str, output: str, checkpoint: str,
                              allowance_hours: int = 2) -> DataFrame:
    """Count events per one-hour window of ``event_ts`` and feature.

    An event counts only if it arrived (``received_ts``) before its window
    closed plus the allowance; that depends on the event alone, not on the
    order in which files land.  Runs until all input in ``folder`` is processed
    and returns the result table.
    """
    start = hour_start(F.col("event_ts"))
    allowed = start + F.expr(f"INTERVAL {1 + int(allowance_hours)} HOURS")
    on_time = (read_stream(spark, "fact_usage", folder).where(F.col("received_ts") < allowed)
               .select("event_id", "feature_id", start.alias("window_start")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, f"{output}/events", "event_id",
                             F.trunc(F.to_date("window_start"), "month"))
        (new.groupBy("window_start", "feature_id").agg(F.count(F.lit(1)).alias("events"))
         .write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id:012d}"))

    run_to_end(on_time, checkpoint, write_batch)
    return (read_batches(spark, f"{output}/counts", HOURLY_SCHEMA)
            .groupBy("window_start", "feature_id").agg(F.sum("events").alias("events")))


DAILY_SCHEMA = "sale_date date, sales bigint, revenue decimal(22,2), units bigint"


def run_daily_sales_totals(spark: SparkSession, folder: str, output: str, checkpoint: str,
                           start=CALENDAR_START) -> DataFrame:
    """Keep distinct sales, revenue and units per sale day.

    A late sale updates its own sale day, however late it arrives.
    """
    day = day_from_id(F.col("date_id"), start)
    sales = read_stream(spark, "fact_sales", folder).select(
        "sale_id", day.alias("sale_date"), "total_amount", "quantity_sold")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, f"{output}/sales", "sale_id",
                             F.trunc("sale_date", "month"))
        (new.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            F.sum("quantity_sold").cast("bigint").alias("units"))
         .write.mode("overwrite").parquet(f"{output}/totals/batch={batch_id:012d}"))

    run_to_end(sales, checkpoint, write_batch)
    return (read_batches(spark, f"{output}/totals", DAILY_SCHEMA).groupBy("sale_date")
            .agg(F.sum("sales").alias("sales"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                 F.sum("units").alias("units")))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

HOURLY_FEATURE_COUNTS_SQL = """
SELECT date_trunc('hour', event_ts) AS window_start, feature_id, count(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM fact_usage
      WHERE received_ts < date_trunc('hour', event_ts) + INTERVAL 3 HOUR)
GROUP BY 1, 2
"""

DAILY_SALES_TOTALS_SQL = """
SELECT CAST(DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER) AS DATE) AS sale_date,
       count(*) AS sales, sum(total_amount) AS revenue, sum(quantity_sold) AS units
FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales) GROUP BY 1
"""
