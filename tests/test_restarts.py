"""Streams and incremental loads survive stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starledger.operators.cleaning import distinct_sales
from starledger.sources.raw import RawTables
from starledger.streaming import ingest, usage_stream

from conftest import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-restart-", dir="/tmp")


def _land_in_two_files(spark, sf_dir, table, ts_col, folder):
    """Split a table by arrival time into two files landing one after another."""
    df = RawTables(spark, sf_dir)[table]
    cut = df.select(F.percentile_approx(ts_col, 0.5)).first()[0]
    first = df.where(F.col(ts_col) < F.lit(cut))
    second = df.where(~(F.col(ts_col) < F.lit(cut)) | F.col(ts_col).isNull())
    first.coalesce(1).write.parquet(f"{folder}/tmp1")
    second.coalesce(1).write.parquet(f"{folder}/tmp2")
    return [f"{folder}/tmp1", f"{folder}/tmp2"]


def _move_parts(src: str, dest: str, name: str):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src, f), os.path.join(dest, name))


def test_hourly_counts_restart_without_double_counting(spark, duck, sf_dir):
    base = _scratch()
    land = os.path.join(base, "landing")
    os.makedirs(land)
    parts = _land_in_two_files(spark, sf_dir, "fact_usage", "received_ts", base)
    out, chk = f"{base}/out", f"{base}/chk"
    _move_parts(parts[0], land, "fact_usage-1.parquet")
    usage_stream.run_hourly_feature_counts(spark, land, out, chk)
    _move_parts(parts[1], land, "fact_usage-2.parquet")
    usage_stream.run_hourly_feature_counts(spark, land, out, chk)
    final = usage_stream.run_hourly_feature_counts(spark, land, out, chk)
    assert_same_rows(final, duck, usage_stream.HOURLY_FEATURE_COUNTS_SQL)


def test_daily_totals_restart(spark, duck, sf_dir):
    base = _scratch()
    land = os.path.join(base, "landing")
    os.makedirs(land)
    parts = _land_in_two_files(spark, sf_dir, "fact_sales", "created_at", base)
    out, chk = f"{base}/out", f"{base}/chk"
    _move_parts(parts[0], land, "fact_sales-1.parquet")
    usage_stream.run_daily_sales_totals(spark, land, out, chk)
    _move_parts(parts[1], land, "fact_sales-2.parquet")
    final = usage_stream.run_daily_sales_totals(spark, land, out, chk)
    assert_same_rows(final, duck, usage_stream.DAILY_SALES_TOTALS_SQL)


def test_incremental_sales_resume_batch_by_batch(spark, duck, sf_dir):
    base = _scratch()
    arriving = RawTables(spark, sf_dir).fact_sales
    target, progress = f"{base}/table", f"{base}/progress"
    assert ingest.ingest_sales_incremental(spark, arriving, target, progress, max_batches=1) == 1
    assert ingest.ingest_sales_incremental(spark, arriving, target, progress, max_batches=300,
                                           days_per_append=100) == 300
    # a stop in the middle of a run: rows written, progress not recorded
    (distinct_sales(arriving, with_day=False).limit(50).select(*ingest.SALES_COLUMNS)
     .write.parquet(f"{target}/run=stopped"))
    ingest.ingest_sales_incremental(spark, arriving, target, progress, days_per_append=400)
    assert ingest.ingest_sales_incremental(spark, arriving, target, progress) == 0
    assert_same_rows(ingest.read_ingested_sales(spark, target, progress), duck,
                     ingest.INGESTED_SALES_SQL)


def test_usage_ingest_restart(spark, duck, sf_dir):
    base = _scratch()
    land = os.path.join(base, "landing")
    os.makedirs(land)
    parts = _land_in_two_files(spark, sf_dir, "fact_usage", "received_ts", base)
    target, chk = f"{base}/table", f"{base}/chk"
    _move_parts(parts[0], land, "fact_usage-1.parquet")
    ingest.ingest_usage_events(spark, land, target, chk)
    _move_parts(parts[1], land, "fact_usage-2.parquet")
    ingest.ingest_usage_events(spark, land, target, chk)
    final = ingest.ingest_usage_events(spark, land, target, chk)
    assert_same_rows(final, duck, ingest.INGESTED_USAGE_EVENTS_SQL)


@pytest.mark.parametrize("run, table, ts, sql", [
    (usage_stream.run_hourly_feature_counts, "fact_usage", "received_ts", usage_stream.HOURLY_FEATURE_COUNTS_SQL),
    (usage_stream.run_daily_sales_totals, "fact_sales", "created_at", usage_stream.DAILY_SALES_TOTALS_SQL),
    (ingest.ingest_usage_events, "fact_usage", "received_ts", ingest.INGESTED_USAGE_EVENTS_SQL)])
def test_newer_file_landing_first_loses_nothing(spark, duck, sf_dir, run, table, ts, sql):
    base = _scratch()
    land = os.path.join(base, "landing")
    os.makedirs(land)
    older, newer = _land_in_two_files(spark, sf_dir, table, ts, base)
    _move_parts(newer, land, f"{table}-1.parquet")
    run(spark, land, f"{base}/out", f"{base}/chk")
    _move_parts(older, land, f"{table}-2.parquet")
    assert_same_rows(run(spark, land, f"{base}/out", f"{base}/chk"), duck, sql)


def test_a_day_that_arrives_in_parts_is_completed(spark):
    """Made-up sales: half a day, then the rest of it, and one without an arrival time."""
    import datetime as dt

    sales = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).fact_sales.limit(1)
    hours = [None, 0, 9, 13, 30, 60]
    rows = [sales.withColumns({"sale_id": F.lit(i).cast("bigint"), "created_at": F.lit(
        None if h is None else dt.datetime(2024, 5, 1) + dt.timedelta(hours=h)).cast("timestamp_ntz")})
        for i, h in enumerate(hours)]
    some, all_ = rows[1].union(rows[2]), rows[0]
    for row in rows[1:]:
        all_ = all_.union(row)
    base = _scratch()
    where = (f"{base}/table", f"{base}/progress")
    assert ingest.ingest_sales_incremental(spark, some, *where) == 1
    taken = []
    while ingest.ingest_sales_incremental(spark, all_, *where, max_batches=1):
        taken.append(sorted(r[0] for r in ingest.read_ingested_sales(spark, *where).select("sale_id").collect()))
    assert taken == [[1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 5]]
