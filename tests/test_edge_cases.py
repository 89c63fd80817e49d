"""Hand-computed cases for the warehouse analyses on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starledger.functions.calendar import calendar_dimension, date_id_of
from starledger.plans import customers, reps, sales
from starledger.sources.schemas import RAW_SCHEMAS
from starledger.sources.warehouse import Warehouse

D = Decimal


def _sale(i, product, customer, day, amount, rep=1, profit=None, qty=1):
    amount = D(str(amount))
    profit = D(str(profit)) if profit is not None else amount / 2
    return (i, product, customer, 1, date_id_of(day), rep, qty, amount, D("0.00"), amount,
            amount - profit, profit, None, None)


def _warehouse(spark, sale_rows, products=None, custs=None, rep_rows=None):
    """A made-up warehouse: products, customers, one store, reps and sales."""
    products = products or [(1, "Widget", "Cat A", None, "B1", None, D("1.00"), None, True, None, None),
                            (2, "Widget", "Cat B", None, "B1", None, D("1.00"), None, False, None, None)]
    custs = custs or [(c, f"C{c}", "B2B" if c % 2 else "B2C", None, "Small", "X", "R", "Y",
                       dt.date(2024, 3, 31), "Gold", None, None) for c in range(1, 9)]
    rep_rows = rep_rows or [(1, "Rep One", "r1@x", dt.date(2020, 1, 1), "T", None, D("0.05"),
                             "Senior", True, None, None)]
    t = {
        "dim_product": spark.createDataFrame(products, RAW_SCHEMAS["dim_product"]),
        "dim_customer": spark.createDataFrame(custs, RAW_SCHEMAS["dim_customer"]),
        "dim_store": spark.createDataFrame([(1, "S", "Online", "R", "X", "Y", None, None, None,
                                             None, None)], RAW_SCHEMAS["dim_store"]),
        "dim_sales_rep": spark.createDataFrame(rep_rows, RAW_SCHEMAS["dim_sales_rep"]),
        "dim_supplier": spark.createDataFrame([], RAW_SCHEMAS["dim_supplier"]),
        "fact_sales": spark.createDataFrame(sale_rows, RAW_SCHEMAS["fact_sales"]),
        "dim_date": calendar_dimension(spark),
    }
    return Warehouse(spark, t)


def test_namesakes_stay_separate_rows(spark):
    wh = _warehouse(spark, [_sale(1, 1, 1, dt.date(2024, 5, 1), 10),
                            _sale(2, 2, 1, dt.date(2024, 5, 1), 20)])
    rows = sales.top_products(wh).collect()
    assert [(r.product_name, r.total_revenue) for r in rows] == [("Widget", D("20.00")),
                                                                  ("Widget", D("10.00"))]


def test_months_without_sales_are_absent(spark):
    wh = _warehouse(spark, [_sale(1, 1, 1, dt.date(2024, 1, 5), 10),
                            _sale(2, 1, 1, dt.date(2024, 3, 5), 20)])
    assert [r.month for r in sales.monthly_sales_trend(wh).collect()] == [1, 3]


def test_quarterly_growth_skips_gaps_and_zero(spark):
    rows = [_sale(1, 1, 1, dt.date(2023, 2, 1), 100), _sale(2, 1, 1, dt.date(2023, 8, 1), 150),
            _sale(3, 1, 1, dt.date(2023, 11, 1), 0), _sale(4, 1, 1, dt.date(2024, 2, 1), 50)]
    got = [r.growth_rate_percent for r in sales.quarterly_category_growth(_warehouse(spark, rows)).collect()]
    assert got == [None, D("50.00"), D("-100.00"), None]


def test_value_band_boundaries(spark):
    rows = [_sale(i, 1, c, dt.date(2024, 1, 1), amt) for i, (c, amt) in
            enumerate([(1, "4999.99"), (3, "5000"), (5, "10000"), (7, "10000.01")], 1)]
    got = {(r.customer_segment, r.customer_count)
           for r in customers.customer_value_segments(_warehouse(spark, rows)).collect()}
    assert got == {("Low Value", 1), ("Medium Value", 2), ("High Value", 1)}


def test_cohort_offsets_keep_negative_and_drop_beyond_twelve(spark):
    custs = [(c, f"C{c}", "B2B", None, "Small", "X", "R", "Y", dt.date(2024, 3, 31), "Gold",
              None, None) for c in range(1, 5)]
    rows = [_sale(1, 1, 1, dt.date(2024, 2, 29), 1), _sale(2, 1, 2, dt.date(2024, 3, 31), 1),
            _sale(3, 1, 3, dt.date(2024, 3, 31), 1), _sale(4, 1, 4, dt.date(2024, 4, 1), 1),
            _sale(5, 1, 4, dt.date(2025, 4, 1) - dt.timedelta(days=1), 1)]
    wh = _warehouse(spark, rows[:4], custs=custs)
    got = [(r.months_since_acquisition, r.retention_rate)
           for r in customers.cohort_retention(wh).collect()]
    assert got == [(-1, D("25.00")), (0, D("50.00")), (1, D("25.00"))]


def test_cohorts_count_each_buyer_of_a_month_once(spark):
    # made up: customer 1 is listed three times, twice in one cohort; customer 3 has no acquisition date
    listed = [(1, dt.date(2024, 3, 1)), (1, dt.date(2024, 3, 9)), (1, dt.date(2024, 4, 1)),
              (2, dt.date(2024, 3, 5)), (3, None)]
    custs = [(c, f"C{c}", "B2B", None, "Small", "X", "R", "Y", day, "Gold", None, None) for c, day in listed]
    buyers = [1, 1, 1, 2, 3, None, 99]
    rows = [_sale(i, 1, c, dt.date(2024, 4, i), 1) for i, c in enumerate(buyers, 1)]
    got = [tuple(r)[:4] for r in customers.cohort_retention(_warehouse(spark, rows, custs=custs)).collect()]
    assert got == [("2024-03", 3, 1, 2), ("2024-04", 1, 0, 1)]


def test_cohorts_shuffle_sales_once(spark):
    wh = _warehouse(spark, [_sale(1, 1, 1, dt.date(2024, 4, 1), 1)])
    plan = customers.cohort_retention(wh)._jdf.queryExecution().executedPlan().toString()
    # one shuffle of the sales and one of the customers
    assert plan.count("Exchange hashpartitioning(customer_id") == 2, plan


def test_dashboard_windows(spark):
    rows = [_sale(1, 1, 1, dt.date(2023, 11, 1), 10), _sale(2, 1, 1, dt.date(2023, 12, 1), 20),
            _sale(3, 1, 1, dt.date(2024, 1, 1), 60), _sale(4, 1, 1, dt.date(2024, 3, 1), 40)]
    got = [(r.running_total, r.three_month_avg, r.performance_rank)
           for r in sales.category_dashboard(_warehouse(spark, rows)).collect()]
    assert got == [(D("10.00"), D("10.00"), 4), (D("30.00"), D("15.00"), 3),
                   (D("90.00"), D("30.00"), 1), (D("130.00"), D("40.00"), 2)]


def test_churn_risk_thresholds_and_clv_filter(spark):
    as_of = dt.date(2025, 1, 1)
    rows, i = [], 0
    for c, idle in zip((1, 2, 3, 4), (90, 91, 180, 181)):
        for _ in range(2):
            i += 1
            rows.append(_sale(i, 1, c, as_of - dt.timedelta(days=idle), 1000))
    got = {r.customer_id: r.churn_risk for r in customers.clv_churn_risk(
        _warehouse(spark, rows), as_of=as_of).collect()}
    assert got == {1: "Low Risk", 2: "Medium Risk", 3: "Medium Risk", 4: "High Risk"}
    rows = [_sale(1, 1, 1, dt.date(2024, 6, 1), "833.34"), _sale(2, 1, 1, dt.date(2024, 6, 1), "833.34"),
            _sale(3, 1, 2, dt.date(2024, 6, 1), "833.35"), _sale(4, 1, 2, dt.date(2024, 6, 1), "833.35"),
            _sale(5, 1, 3, dt.date(2024, 6, 1), "9000")]
    got = {r.customer_id: r.calculated_clv for r in customers.clv_churn_risk(
        _warehouse(spark, rows)).collect()}
    assert got == {2: D("500.01")}


def test_scorecard_z_score_and_labels(spark):
    amounts = [2, 4, 4, 4, 5, 5, 7, 9]
    rep_rows = [(1, "A", "a@x", dt.date(2020, 1, 1), "T", None, D("0.05"), "Senior", True, None, None),
                (2, "B", "b@x", dt.date(2020, 1, 1), "T", None, D("0.05"), "Trainee", False, None, None)]
    # rep 2 holds the 7 and the 9; rep 1 the rest
    rows = [_sale(i, 1, 1, dt.date(2024, 6, 1), a, rep=2 if a in (7, 9) else 1)
            for i, a in enumerate(amounts, 1)]
    got = {r.rep_name: r for r in reps.rep_scorecard(_warehouse(spark, rows, rep_rows=rep_rows),
                                                     min_sales=1).collect()}
    assert got["B"].performance_z_score == 1.5 and got["B"].performance_rating == "Above Average"
    assert got["A"].performance_z_score == -0.5 and got["A"].performance_rating == "Below Average"


def test_scorecard_equal_amounts_give_null_z(spark):
    rows = [_sale(i, 1, 1, dt.date(2024, 6, 1), 10) for i in range(1, 11)]
    (r,) = reps.rep_scorecard(_warehouse(spark, rows)).collect()
    assert r.performance_z_score is None and r.performance_rating == "Below Average"


def test_inactive_rep_absent_from_ranking_present_in_scorecard(spark):
    rep_rows = [(1, "Off", "o@x", dt.date(2020, 1, 1), "T", None, D("0.05"), "Senior", False,
                 None, None)]
    rows = [_sale(i, 1, 1, dt.date(2024, 6, 1), 10) for i in range(1, 11)]
    wh = _warehouse(spark, rows, rep_rows=rep_rows)
    assert reps.top_sales_reps(wh).count() == 0
    assert reps.rep_scorecard(wh).count() == 1


def test_empty_fact_table_gives_empty_analyses(spark):
    wh = _warehouse(spark, [])
    for fn in (sales.top_products, sales.monthly_sales_trend, customers.customer_type_summary,
               customers.cohort_retention, reps.rep_scorecard):
        assert fn(wh).count() == 0
