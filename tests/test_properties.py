"""Jobs whose result cannot be stated in SQL: checked against exact values,
brute force, round trips or held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators.cleaning import distinct_sales
from starledger.plans import models, revenue


def test_approx_distinct_buyers_within_five_percent(spark, duck, sf_dir):
    got = {r.product_id: (r.sales, r.approx_buyers)
           for r in jobs.approx_distinct_buyers_per_product_job(spark, sf_dir).collect()}
    exact = {p: (n, b) for p, n, b in duck.execute(
        "SELECT product_id, count(*), count(DISTINCT customer_id) FROM "
        "(SELECT DISTINCT ON (sale_id) * FROM fact_sales) GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    for p, (n, b) in exact.items():
        assert got[p][0] == n
        assert got[p][1] >= 1 and abs(got[p][1] - b) <= 0.05 * b


def test_approx_daily_active_within_three_percent(spark, duck, sf_dir):
    got = {r.event_date: r.approx_active_users
           for r in jobs.approx_daily_active_customers_job(spark, sf_dir).collect()}
    exact = dict(duck.execute("SELECT CAST(event_ts AS DATE), count(DISTINCT customer_id) "
                              "FROM fact_usage GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(got[d] >= 1 and abs(got[d] - n) <= 0.03 * n for d, n in exact.items())


def test_quantiles_lie_within_rank_tolerance(spark, duck, sf_dir):
    rows = jobs.approx_sale_amount_quantiles_job(spark, sf_dir).collect()
    amounts = defaultdict(list)
    for cat, amt in duck.execute(
            "SELECT p.product_category, s.total_amount FROM (SELECT DISTINCT ON (sale_id) * "
            "FROM fact_sales) s JOIN dim_product p USING (product_id)").fetchall():
        amounts[cat].append(amt)
    assert {r.product_category for r in rows} == set(amounts)
    for r in rows:
        vals = sorted(amounts[r.product_category])
        n = len(vals)
        assert r.sales == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark, duck, sf_dir):
    a = jobs.sample_sales_by_category_job(spark, sf_dir)
    b = jobs.sample_sales_by_category_job(spark, sf_dir).repartition(3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len({r[0] for r in rows_a}) == len(rows_a)
    per_cat = defaultdict(int)
    for _, cat in rows_a:
        per_cat[cat] += 1
    sizes = dict(duck.execute(
        "SELECT p.product_category, count(*) FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales)"
        " s JOIN dim_product p USING (product_id) GROUP BY 1").fetchall())
    for cat, n in sizes.items():
        mean = n * 0.01
        assert abs(per_cat.get(cat, 0) - mean) <= 4 * math.sqrt(mean * 0.99) + 2


def _walk_hierarchy(reps, revenue_by_rep):
    ids = {r for r, _ in reps}
    manager = {r: m for r, m in reps if m in ids and m != r}
    # reps on a loop of managers are roots
    on_loop = set()
    for start in ids:
        seen, node = [], start
        while node in manager and node not in seen:
            seen.append(node)
            node = manager[node]
        if node in seen:
            on_loop.update(seen[seen.index(node):])
    out = {}
    for r in ids:
        depth, node, chain = 0, r, [r]
        while node not in on_loop and node in manager:
            node = manager[node]
            depth += 1
            chain.append(node)
        out[r] = (depth, node, chain)
    teams = defaultdict(list)
    for r, (_, _, chain) in out.items():
        for a in chain:
            teams[a].append(r)
    return {r: (d, root, len(teams[r]), sum(revenue_by_rep.get(m, 0) for m in teams[r]))
            for r, (d, root, _) in out.items()}


def test_rep_team_rollup_matches_walk(spark, duck, sf_dir):
    reps = duck.execute("SELECT sales_rep_id, manager_id FROM dim_sales_rep").fetchall()
    rev = dict(duck.execute("SELECT sales_rep_id, sum(total_amount) FROM "
                            "(SELECT DISTINCT ON (sale_id) * FROM fact_sales) GROUP BY 1").fetchall())
    want = _walk_hierarchy(reps, rev)
    got = {r.sales_rep_id: (r.depth, r.root_id, r.team_size, r.team_revenue)
           for r in jobs.rep_team_rollup_job(spark, sf_dir).collect()}
    assert got == want


def test_rep_team_share_matches_walk(spark, duck, sf_dir):
    reps = duck.execute("SELECT sales_rep_id, manager_id FROM dim_sales_rep").fetchall()
    rows = duck.execute("SELECT sales_rep_id, year(DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER)),"
                        " sum(total_amount) FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales)"
                        " GROUP BY 1, 2").fetchall()
    years = sorted({y for _, y, _ in rows})
    got = {(r.year, r.sales_rep_id): (r.team_revenue, r.root_team_revenue)
           for r in jobs.rep_team_share_job(spark, sf_dir).collect()}
    want = {}
    for y in years:
        walk = _walk_hierarchy(reps, {r: v for r, yy, v in rows if yy == y})
        sellers = _walk_hierarchy(reps, {r: 1 for r, yy, _ in rows if yy == y})
        for rep, (_, root, _, team_rev) in walk.items():
            if sellers[rep][3]:
                want[(y, rep)] = (team_rev, walk[root][3])
    assert got == want


def test_rep_team_rollup_breaks_loops(spark):
    # made-up reps: 1 <- 2 <- 3 and a loop 4 -> 5 -> 4 with 6 reporting to 5
    reps = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (7, 99)],
                                 "sales_rep_id bigint, manager_id bigint")
    sales = spark.createDataFrame([(3, 10.0), (6, 5.0)], "sales_rep_id bigint, total_amount double")
    sales = sales.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
    got = {r.sales_rep_id: (r.depth, r.root_id, r.team_size, float(r.team_revenue))
           for r in revenue.rep_team_rollup(reps, sales).collect()}
    assert got[3] == (2, 1, 1, 10.0) and got[1] == (0, 1, 3, 10.0)
    assert got[4][:2] == (0, 4) and got[5][:2] == (0, 5) and got[6] == (1, 5, 1, 5.0)
    assert got[5][2] == 2 and got[7] == (0, 7, 1, 0.0)


def test_kmeans_matches_numpy_lloyd(spark, duck, sf_dir):
    rows = duck.execute(
        "SELECT customer_id, (DATE '2025-01-01' - max(DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER))) / 365.0,"
        " ln(1 + count(*)), ln(1 + CAST(sum(total_amount) AS DOUBLE))"
        " FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales) GROUP BY customer_id ORDER BY customer_id").fetchall()
    x = np.array([r[1:] for r in rows], dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centers = x[:5].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(5):
            if (assign == k).any():
                centers[k] = x[assign == k].mean(axis=0)
    got = {r.customer_id: r for r in jobs.customer_segments_kmeans_job(spark, sf_dir).collect()}
    assert got.keys() == {r[0] for r in rows}
    best = np.sort(d, axis=1)
    for row, cluster, (first, second) in zip(rows, assign, best[:, :2]):
        assert abs(got[row[0]].distance - first ** 0.5) < 1e-6
        # on a border between clusters the last digit decides
        assert got[row[0]].cluster == cluster or second - first < 1e-9


def test_churn_model_ranks_held_out_customers(spark, sf_dir):
    scored = jobs.churn_propensity_job(spark, sf_dir)
    held = scored.where(F.pmod("customer_id", F.lit(5)) == 0)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    rows = held.collect()
    pos = [r.churn_probability for r in rows if r.churned_label]
    neg = [r.churn_probability for r in rows if not r.churned_label]
    if len(rows) >= 100 and pos and neg:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) >= 0.65
    auc = models.roc_auc(held).first()["auc"]
    if pos and neg:
        assert abs(auc - sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
                   / (len(pos) * len(neg))) < 1e-9


def test_forecast_beats_trailing_mean(spark, duck, sf_dir):
    rows = jobs.monthly_revenue_forecast_job(spark, sf_dir).collect()
    monthly = duck.execute(
        "SELECT p.product_category, date_trunc('month', DATE '2020-01-01' + CAST(s.date_id - 1 AS INTEGER)) m,"
        " sum(s.total_amount) FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales) s"
        " JOIN dim_product p USING (product_id) GROUP BY ALL").fetchall()
    series = defaultdict(dict)
    for cat, m, rev in monthly:
        series[cat][(m.year, m.month)] = float(rev)
    ape_model, ape_base = [], []
    for r in rows:
        hist = [series[r.product_category].get((2024 - (i >= 9), (9 - i - 1) % 12 + 1), 0.0)
                for i in range(12)]
        base = sum(hist) / 12
        actual = float(r.actual)
        assert float(r.forecast) >= 0
        if actual:
            ape_model.append(abs(float(r.forecast) - actual) / actual)
            ape_base.append(abs(base - actual) / actual)
    assert len(rows) == 3 * len(series)
    assert sum(ape_model) <= sum(ape_base)
