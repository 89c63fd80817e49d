"""As-of lookups: the state of an entity in effect at a point in time.

Spark has no as-of join.  Here the change log (e.g. plan upgrades) is turned
into validity intervals ``[valid_from, valid_to)`` per key, each interval is
listed once per month it overlaps, and facts join on ``(key, month)`` and
then filter on the interval.  Every fact meets only the few intervals of its
own key and month, the join stays an equi-join that AQE can split when a key
is hot, and no fact is ever paired with a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import ntz


def validity_intervals(changes: DataFrame, key: str, ts: str, tiebreak: str,
                       value: str) -> DataFrame:
    """``key, valid_from, valid_to, value`` from a change log.

    A change holds from its time until the next change of the same key;
    among changes at the same time the larger ``tiebreak`` wins, so the
    others get empty intervals and are dropped.  The last interval is open
    (``valid_to`` NULL).
    """
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(tiebreak))
    return (changes.select(key, ts, tiebreak, value)
            .withColumn("valid_to", F.lead(ts).over(w))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(ts)))
            .select(key, F.col(ts).alias("valid_from"), "valid_to", F.col(value).alias("value")))


def asof_lookup(facts: DataFrame, fact_ts: str, key: str, intervals: DataFrame,
                out_col: str, default: Column | None = None,
                horizon_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the interval value in effect at ``facts[fact_ts]``.

    Each interval is listed once per month it overlaps; an open interval
    runs to the last month holding a fact (a scalar subquery, evaluated
    once).  Facts then meet intervals in one equi-join on ``(key, month)``,
    so the facts are shuffled once.  Facts with no interval get ``default``.
    ``horizon_source`` (a table with the same time column, e.g. the raw
    facts before copies are removed) gives the last month more cheaply.
    """
    keyed = facts.withColumn("_asof_month", F.trunc(F.to_date(fact_ts), "month"))
    source = horizon_source if horizon_source is not None else facts
    horizon = source.agg(F.max(F.trunc(F.to_date(fact_ts), "month"))).scalar()
    start = F.trunc(F.to_date("valid_from"), "month")
    stop = F.coalesce(F.trunc(F.to_date("valid_to"), "month"), F.greatest(start, horizon))
    listed = intervals.select(
        F.col(key).alias("_asof_key"), F.col("valid_from").alias("_asof_from"),
        F.col("valid_to").alias("_asof_to"), F.col("value").alias("_asof_value"),
        F.explode(F.sequence(start, stop, F.expr("interval 1 month"))).alias("_asof_m"))
    ts = F.col(fact_ts)
    cond = ((F.col(key) == F.col("_asof_key")) & (F.col("_asof_month") == F.col("_asof_m"))
            & (ts >= F.col("_asof_from"))
            & (F.col("_asof_to").isNull() | (ts < F.col("_asof_to"))))
    value = F.col("_asof_value")
    if default is not None:
        value = F.coalesce(value, default)
    return keyed.join(listed, cond, "left").select(*[F.col(c) for c in facts.columns],
                                                   value.alias(out_col))
