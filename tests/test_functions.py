"""Exact rounding, calendar attributes and distributed ranking."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import calendar_dimension
from starledger.functions.money import half_up_ratio
from starledger.functions.ranking import global_rank, ntile, rank_within, tile_of
from starledger.operators.integrity import conform_types

from conftest import data_dir


def _expected(num: Decimal, den: Decimal, factor: int) -> Decimal | None:
    if den == 0:
        return None
    return (Decimal(factor) * num / den).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**5, 10**5)),
                min_size=50, max_size=50))
def test_half_up_ratio_is_exact(spark, pairs):
    # fixed boundary cases plus random ones: cents over counts
    rows = [(Decimal(n) / 100, d) for n, d in pairs] + [
        (Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("1.00"), 3),
        (Decimal("2.00"), 3), (Decimal("0.05"), 0), (Decimal("-1.005"), 1)]
    df = spark.createDataFrame(rows, "n decimal(20,3), d bigint")
    got = df.select("n", "d", half_up_ratio("n", "d", factor=100, num_scale=3).alias("r")).collect()
    for r in got:
        assert r.r == _expected(r.n, Decimal(r.d), 100), (r.n, r.d, r.r)


def test_calendar_examples(spark):
    cal = {r.full_date: r for r in calendar_dimension(spark).collect()}
    assert len(cal) == 1827
    d = cal[dt.date(2021, 1, 1)]
    assert (d.day_name, d.day_of_week, d.week_of_year, d.fiscal_year, d.fiscal_quarter) == \
        ("Friday", 5, 53, 2020, 4)
    a, b = cal[dt.date(2024, 3, 31)], cal[dt.date(2024, 4, 1)]
    assert (a.fiscal_year, a.fiscal_quarter, a.is_weekend) == (2023, 4, True)
    assert (b.fiscal_year, b.fiscal_quarter, b.is_weekend) == (2024, 1, False)
    assert cal[dt.date(2020, 1, 1)].date_id == 1 and cal[dt.date(2024, 12, 31)].date_id == 1827


def test_tile_of_matches_ntile_for_small_sizes(spark):
    rows = [(n, r) for n in range(1, 41) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    w = Window.partitionBy("n").orderBy("r")
    out = df.select(tile_of(F.col("r"), F.col("n"), 4).alias("t"),
                    F.ntile(4).over(w).alias("want")).collect()
    assert all(r.t == r.want for r in out)


def test_global_rank_and_ntile_ignore_partitioning(spark):
    # made-up values with heavy ties so the tie-break key decides
    rows = [(i, i % 7, float(i % 3)) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "id long, v long, x double")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = {r.id: r.rk for r in df.select(
        "id", F.row_number().over(Window.orderBy(*order)).alias("rk")).collect()}
    for parts in (1, 3, 16):
        got = {r.id: r.rank for r in global_rank(df.repartition(parts), order,
                                                 partitions=parts).collect()}
        assert got == want
    tiles = {r.id: r.tile for r in ntile(df.repartition(5), 4, order).collect()}
    want_t = {r.id: r.t for r in df.select(
        "id", F.ntile(4).over(Window.orderBy(*order)).alias("t")).collect()}
    assert tiles == want_t


def test_rank_within_groups(spark):
    rows = [(i, i % 3, i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, g long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = {r.id: r.k for r in df.select(
        "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("k")).collect()}
    got = {r.id: r.k for r in rank_within(df, ["g"], order, "k").collect()}
    assert got == want


def test_catalog_describes_the_loaded_tables_and_can_be_rebuilt(spark, sf_dir):
    from starledger import jobs

    first, again = (sorted(map(tuple, jobs.describe_warehouse_job(spark, sf_dir).collect())) for _ in range(2))
    assert first == again and len({r[0] for r in first}) == 7
    found = {(r[0], r[2]): r for r in first}
    assert found["fact_sales", "unit_price"][3:5] == ("decimal(10,2)", True)
    assert found["dim_date", "date_id"][1] == 1 and not found["dim_date", "is_holiday"][4]
    assert found["dim_date", "date_id"][5] == 1827
    assert spark.table("sales_warehouse.v_sales_summary").count() == found["fact_sales", "sale_id"][5]


def test_values_that_do_not_parse_or_fit_become_null(spark):
    declared = T.StructType([T.StructField("price", T.DecimalType(5, 2)), T.StructField("units", T.IntegerType()),
                             T.StructField("day", T.DateType())])
    # made-up values, some of them broken on purpose
    loose = spark.createDataFrame(
        [("1.005", "7", "2024-02-29"), ("999.995", "7.5", "2024-02-30"), ("-0.125", "3000000000", "soon"),
         ("abc", "x", None), (None, None, "2024-01-01")], "price string, units string, day string")
    got = [tuple(r) for r in conform_types(loose, declared).collect()]
    assert got == [(Decimal("1.01"), 7, dt.date(2024, 2, 29)), (None, None, None), (Decimal("-0.13"), None, None),
                   (None, None, None), (None, None, dt.date(2024, 1, 1))]
