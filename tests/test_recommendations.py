"""Recommendations against brute force on made-up sales with odd rows, and what they shuffle."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from starledger.plans.recommendations import MILLION, baskets, product_recommendations


def _brute_force(bought, active, neighbours, limit):
    owned, buyers, both = defaultdict(set), Counter(), Counter()
    for c, p in bought:
        owned[c].add(p)
    for products in owned.values():
        buyers.update(products)
        both.update(itertools.permutations(products, 2))
    near = defaultdict(list)
    for (p, q), n in both.items():
        either = buyers[p] + buyers[q] - n
        likeness = (2 * MILLION * n + either) // (2 * either)
        if q in active and likeness:
            near[p].append((-likeness, q))
    out = set()
    for c, products in owned.items():
        totals = Counter()
        for p in products:
            for likeness, q in sorted(near[p])[:neighbours]:
                if q not in products:
                    totals[q] -= likeness
        best = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:limit]
        out |= {(c, rank, q, Decimal(total) / MILLION) for rank, (q, total) in enumerate(best, 1)}
    return out


def test_odd_rows_leave_recommendations_as_they_are(spark):
    # made up: repeated sales, missing and unknown ids, a product listed twice, one of unknown state
    rng = random.Random(3)
    sold = [(rng.randint(1, 40), rng.randint(1, 12)) for _ in range(200)]
    listed = [(p, p % 4 != 0) for p in range(1, 12)] + [(3, True), (12, None)]
    sales = spark.createDataFrame(sold + sold[:20] + [(None, 1), (5, None), (5, 99), (77, 2)],
                                  "customer_id long, product_id long")
    products = spark.createDataFrame(listed, "product_id long, is_active boolean")
    customers = spark.createDataFrame([(c,) for c in range(1, 42)], "customer_id long")
    got = product_recommendations(baskets(sales, products, customers), products, neighbours=4, limit=3)
    want = _brute_force(set(sold), {p for p, on in listed if on}, 4, 3)
    assert want and {tuple(r) for r in got.collect()} == want


def test_suggested_products_are_not_shuffled(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "customer_id long, product_id long")
    products = spark.createDataFrame([(1, True), (2, True)], "product_id long, is_active boolean")
    plan = product_recommendations(bought, products)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
