"""Duplicate customers and distinct buyers over any period, against brute force.

All names and sales here are made up for the tests.
"""

from __future__ import annotations

import random
import uuid

from pyspark.sql import functions as F

from starledger import jobs
from starledger.operators.components import connected_components
from starledger.operators.matching import duplicate_groups, merge_duplicate_customers
from starledger.plans.buyer_summaries import add_sales, distinct_buyers, stored_summaries
from starledger.session import checkpoint_dir


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force_groups(records: list[tuple]) -> set[tuple]:
    known = [(i, " ".join(name.lower().split()), place) for i, name, place in records
             if name is not None and place is not None]
    master = {i: i for i, _, _ in known}
    changed = True
    while changed:
        changed = False
        for i, a, p in known:
            for j, b, q in known:
                if p == q and one_edit(a, b) and master[i] != master[j]:
                    master[i] = master[j] = min(master[i], master[j])
                    changed = True
    sizes = {m: list(master.values()).count(m) for m in master.values()}
    return {(i, m, sizes[m]) for i, m in master.items() if sizes[m] > 1}


def test_duplicate_groups_match_brute_force(spark):
    chance = random.Random(5)
    names = ["".join(chance.choices("abé", k=chance.randint(0, 6))) for _ in range(150)]
    names += ["Ann  Lee", " ann lee", "ann le", "anm lee", "an nlee", "ÉLAN", "elan", "", " ", "x", None]
    records = [(i, name, chance.choice(["Rome", "Oslo", "Rome ", "", None])) for i, name in enumerate(names)]
    got = duplicate_groups(spark.createDataFrame(records, "id long, name string, city string"), "id", "name", ["city"])
    assert {tuple(r) for r in got.collect()} == brute_force_groups(records)


def test_merged_table_keeps_masters_and_unmatched_records(spark):
    rows = [(1, "Acme", "Italy", "Rome"), (2, "Acmee", "Italy", "Rome"), (3, "Acmeee", "Italy", "Rome"),
            (4, "Acme", "Italy", "Pisa"), (5, None, "Italy", "Rome")]
    target = f"{checkpoint_dir(spark)}/merge-{uuid.uuid4().hex}"
    table = spark.createDataFrame(rows, "customer_id long, customer_name string, country string, city string")
    groups = merge_duplicate_customers(table, target)
    assert {tuple(r) for r in groups.collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}
    assert {r.customer_id for r in spark.read.parquet(f"{target}/customers").collect()} == {1, 4, 5}


def test_buyers_of_all_windows_are_close_to_exact(spark, duck, sf_dir):
    got = {(r.end_date, r.window_days): r.approx_buyers
           for r in jobs.buyers_over_any_period_job(spark, sf_dir).collect()}
    want = duck.execute("""
        WITH s AS (SELECT DISTINCT DATE '2020-01-01' + CAST(date_id - 1 AS INTEGER) AS d, customer_id
                   FROM fact_sales WHERE date_id BETWEEN 1 AND 1827),
        e AS (SELECT CAST(unnest(range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS e),
        w AS (SELECT e, unnest([7, 30, 90, 365]) AS n FROM e)
        SELECT e, n, count(DISTINCT customer_id) FROM w LEFT JOIN s ON d > e - n AND d <= e GROUP BY e, n""").fetchall()
    assert len(got) == len(want) == 1827 * 4
    assert all(abs(got[e, n] - exact) <= 0.05 * exact for e, n, exact in want)


def test_late_and_repeated_sales(spark):
    """Sketches of 20,000 buyers a day are past the size at which they count exactly."""
    def sales(day, first, last):
        return spark.range(first, last).select(F.lit(day).alias("date_id"), F.col("id").alias("customer_id"))

    store = f"{checkpoint_dir(spark)}/buyers-{uuid.uuid4().hex}"
    periods = spark.sql("""SELECT * FROM VALUES (DATE'2020-01-01', DATE'2020-01-01'), (DATE'2020-01-02', DATE'2020-01-02'),
        (DATE'2020-01-01', DATE'2020-03-31'), (DATE'2020-02-01', DATE'2020-02-20'), (DATE'2020-01-02', DATE'2020-01-01')
        AS t(first_day, last_day)""")

    def answers():
        rows = distinct_buyers(stored_summaries(spark, store), periods).orderBy("first_day", "last_day").collect()
        return [r.approx_buyers for r in rows]

    add_sales(sales(1, 0, 20_000).unionByName(sales(2, 10_000, 30_000)), store)
    first = answers()
    add_sales(sales(2, 10_000, 30_000), store)
    assert answers() == first
    add_sales(sales(2, 30_000, 50_000), store)
    late = answers()
    assert late[0] == first[0] and late[2:] != first[2:]
    for found, exact in zip(late, [20_000, 50_000, 0, 40_000, 0]):
        assert abs(found - exact) <= 0.05 * exact
    assert stored_summaries(spark, store).count() == 2


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, rng.randint(101, 160)) for _ in range(80)] + [(7, 7), (200, 201)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {got[i] for i in range(41)} == {0} and got[201] == 200
    assert {p for n, p in got.items() if 100 <= n <= 160} == {100}
