"""Sessionisation and as-of lookups against brute force on made-up events
built to hit slice and month boundaries, equal times and exact gaps."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starledger.operators.asof import asof_lookup, validity_intervals
from starledger.plans.usage import usage_sessions

T0 = dt.datetime(2024, 1, 31, 22, 0, 0)


def _made_up_events(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows, eid = [], 0
    for cust in (1, 2, 3):
        t = T0
        for _ in range(n // 3):
            step = rng.choice([0, 1, 59, 1799, 1800, 1801, 3600, 7200, 86400])
            t = t + dt.timedelta(seconds=step, microseconds=rng.choice([0, 1]))
            eid += 1
            rows.append((eid, cust, rng.randint(1, 4), t))
    rows.append((eid + 1, 1, 2, rows[5][3]))  # a second event at the same time
    return rows


def _sessions_brute(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_cust = {}
    for eid, c, f, t in rows:
        by_cust.setdefault(c, []).append((t, eid, f))
    for c, evs in by_cust.items():
        evs.sort()
        start, last, feats, n = None, None, set(), 0
        for t, _, f in evs:
            if last is None or t - last > gap:
                if start is not None:
                    out.append((c, start, last, n, len(feats)))
                start, feats, n = t, set(), 0
            last = t
            feats.add(f)
            n += 1
        out.append((c, start, last, n, len(feats)))
    return sorted((c, s, e, n, k, int((e - s).total_seconds() // 1)) for c, s, e, n, k in out)


def test_sessions_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _made_up_events(seed)
        df = spark.createDataFrame(rows, "event_id long, customer_id long, feature_id int, "
                                         "event_ts timestamp_ntz")
        got = sorted(tuple(r) for r in usage_sessions(df).select(
            "customer_id", "session_start", "session_end", "events", "features",
            "duration_seconds").collect())
        assert got == _sessions_brute(rows)


def _plan_brute(upgrades, cust, ts):
    best = None
    for uid, c, at, plan in upgrades:
        if c == cust and at <= ts and (best is None or (at, uid) > (best[0], best[1])):
            best = (at, uid, plan)
    return best[2] if best else "Free"


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 15)
    upgrades = [(1, 1, base, "Starter"), (2, 1, base, "Team"),
                (3, 1, base + dt.timedelta(days=70), "Business"),
                (4, 2, base + dt.timedelta(days=31), "Starter"),
                (5, 3, base + dt.timedelta(days=3), "Team"),
                (6, 3, base + dt.timedelta(days=200), "Starter")]
    events = []
    for i in range(600):
        c = rng.choice([1, 2, 3, 4])
        t = base + dt.timedelta(days=rng.randint(-20, 260), seconds=rng.randint(0, 86399))
        events.append((i, c, t))
    events += [(1000, 1, base), (1001, 2, base + dt.timedelta(days=31)),
               (1002, 1, base + dt.timedelta(days=70) - dt.timedelta(microseconds=1))]
    up = spark.createDataFrame(upgrades, "upgrade_id long, customer_id long, "
                                         "upgraded_at timestamp_ntz, to_plan string")
    ev = spark.createDataFrame(events, "event_id long, customer_id long, event_ts timestamp_ntz")
    intervals = validity_intervals(up, "customer_id", "upgraded_at", "upgrade_id", "to_plan")
    got = {r.event_id: r.plan for r in asof_lookup(ev, "event_ts", "customer_id", intervals,
                                                   "plan", F.lit("Free")).collect()}
    assert len(got) == len(events)
    assert got == {i: _plan_brute(upgrades, c, t) for i, c, t in events}
