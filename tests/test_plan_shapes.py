"""Physical plans stay on the JVM and never pair rows without a key."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger import jobs
from starledger.operators.cleaning import distinct_events, distinct_sales
from starledger.operators.scd import customer_history
from starledger.plans.snapshots import customer_month_snapshot
from starledger.sources.raw import RawTables
from starledger.streaming.usage_stream import stored_periods

from conftest import data_dir

# jobs that run streams or write as a side effect are checked elsewhere
WRITERS = {"usage_hourly_counts_stream", "sales_stream_running_totals", "ingest_usage_events",
           "ingest_sales_incremental", "load_warehouse", "table_row_counts",
           "daily_sales_rollup", "customer_profile", "quarantine_invalid_sales",
           "upsert_customers", "customer_history_scd2", "customer_segments_kmeans",
           "churn_propensity", "synthesize_sales"}
NAMES = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and n[:-4] not in WRITERS)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_a_batch_reads_only_its_own_periods_of_the_store(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "event_id long, period date"
    rows = [(i, dt.date(2024, 1 + i % 12, 1)) for i in range(24)]
    spark.createDataFrame(rows, schema).write.partitionBy("period").parquet(f"{store}/batch=000000000000")
    arriving = spark.createDataFrame([(30, dt.date(2024, 3, 1)), (31, dt.date(2024, 4, 1))], schema)
    stored = stored_periods(spark, store, schema, 1, arriving.select("period"))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):plan.index("PushedFilters")]
    assert "2024-03-01" in filters and "2024-04-01" in filters and "2024-05-01" not in filters
    assert sorted(r["event_id"] for r in stored.collect()) == [2, 3, 14, 15]


def test_month_snapshot_does_not_sort_single_facts(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    snapshot = customer_month_snapshot(customer_history(raw.dim_customer, raw.customer_updates),
                                       distinct_sales(raw.fact_sales), distinct_events(raw.fact_usage),
                                       raw.fact_upgrades, raw.fact_payments)
    plan = snapshot._jdf.queryExecution().executedPlan().toString().splitlines()
    sums = [line for line in plan if "partial_sum(revenue" in line]
    # the lowest step is the last line: it meets every sale and event
    assert " HashAggregate" in sums[-1], sums
