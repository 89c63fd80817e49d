"""The stored daily rollup after late sales, on made-up sales with odd rows, and what an update shuffles."""

from __future__ import annotations

from decimal import Decimal

from starledger.plans.revenue import read_daily_rollup, sales_of_touched_months, write_daily_rollup
from starledger.sources.schemas import RAW_SCHEMAS

PRODUCTS = [(1, "Toys"), (2, "Books")]


def _sales(spark, rows):
    """``sale_id, date_id, product_id`` with a total of 5.00, a cost of 2.00 and no stated profit."""
    given = spark.createDataFrame(rows, "sale_id long, date_id long, product_id long")
    fixed = {"store_id": 1, "quantity_sold": 3, "total_amount": 5, "cost_of_goods": 2}
    return given.selectExpr(*[
        f"cast({f.name if f.name in given.columns else fixed.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}"
        for f in RAW_SCHEMAS["fact_sales"]])


def test_only_touched_months_are_replaced(spark, tmp_path):
    # made up: day 1 and 31 are in January, 32 in February, 61 in March 2020
    first = [(1, 1, 1), (2, 32, 1), (3, 61, 1)]
    late = [(4, 31, 1), (4, 31, 1), (5, 1, 1), (6, None, 1), (7, 1, 99), (8, 32, 1), (9, 61, 2)]
    products = spark.createDataFrame(PRODUCTS, "product_id long, product_category string")
    place = str(tmp_path / "rollup")
    write_daily_rollup(_sales(spark, first), products, place)
    days = spark.createDataFrame([(31,), (31,), (None,), (61,)], "date_id long")
    write_daily_rollup(_sales(spark, first + late), products, place, touched_days=days)
    got = {(str(r.sale_date), r.product_category): (r.sales, r.units, r.profit)
           for r in read_daily_rollup(spark, place).collect()}
    one = (1, 3, Decimal("3.00"))
    assert got == {("2020-01-01", "Toys"): (2, 6, Decimal("6.00")), ("2020-01-31", "Toys"): one,
                   ("2020-02-01", "Toys"): one, ("2020-03-01", "Toys"): one, ("2020-03-01", "Books"): one}


def test_choosing_touched_months_does_not_shuffle_sales(spark):
    sales = _sales(spark, [(1, 1, 1), (2, 32, 1)])
    chosen = sales_of_touched_months(sales, sales.select("date_id").where("date_id = 32"))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    # the one shuffle is that of the distinct months
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan, plan
    assert [r.sale_id for r in chosen.collect()] == [2]
