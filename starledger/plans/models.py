"""Predictive jobs: churn propensity, revenue forecast and behaviour segments.

Features are built with DataFrame aggregations; models train with Spark ML
(or, for k-means with a prescribed start, with plain DataFrame rounds), so
training data never leaves the executors.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import ntz
from starledger.session import checkpoint_dir


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value) -> dt.datetime:
    d = _date(value)
    return dt.datetime(d.year, d.month, d.day)


# --- churn propensity -------------------------------------------------------------

CHURN_FEATURES = ("events_7d", "events_30d", "events_90d", "active_days_30d",
                  "features_90d", "days_since_last", "tenure_days", "paid_90d",
                  "payments_failed_90d", "is_paid_plan", "feedback_count", "avg_rating",
                  "is_b2b", "error_share_90d")


def churn_features(customers: DataFrame, events: DataFrame, payments: DataFrame,
                   upgrades: DataFrame, feedback: DataFrame, cutoff) -> DataFrame:
    """Per customer active in the 90 days before ``cutoff``: features built
    only from rows dated before ``cutoff``."""
    c = _ts(cutoff)
    before = events.where(F.col("event_ts") < ntz(c))
    ts = F.col("event_ts")

    def since(days):
        return ts >= ntz(c - dt.timedelta(days=days))

    usage = (before.groupBy("customer_id")
             .agg(F.count_if(since(7)).alias("events_7d"),
                  F.count_if(since(30)).alias("events_30d"),
                  F.count_if(since(90)).alias("events_90d"),
                  F.count_distinct(F.when(since(30), F.to_date(ts))).alias("active_days_30d"),
                  F.count_distinct(F.when(since(90), F.col("feature_id"))).alias("features_90d"),
                  F.count_if(since(90) & (F.col("event_type") == "error")).alias("_errors"),
                  F.max(ts).alias("_last"), F.min(ts).alias("_first"))
             .where(F.col("events_90d") > 0)
             .withColumn("days_since_last", F.datediff(F.lit(c.date()), F.to_date("_last")))
             .withColumn("tenure_days", F.datediff(F.lit(c.date()), F.to_date("_first")))
             .withColumn("error_share_90d", F.col("_errors") / F.col("events_90d")))
    pay = (payments.where((F.col("paid_at") < ntz(c))
                          & (F.col("paid_at") >= ntz(c - dt.timedelta(days=90))))
           .groupBy("customer_id")
           .agg(F.sum(F.when(F.col("status") == "paid", F.col("amount"))).cast("double")
                .alias("paid_90d"),
                F.count_if(F.col("status") == "failed").alias("payments_failed_90d")))
    plan = (upgrades.where(F.col("upgraded_at") < ntz(c)).groupBy("customer_id")
            .agg(F.max_by("to_plan", F.struct("upgraded_at", "upgrade_id")).alias("_plan")))
    fb = (feedback.where(F.col("submitted_at") < ntz(c)).groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("feedback_count"),
               F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    kind = customers.select("customer_id",
                            (F.upper(F.trim("customer_type")) == "B2B").cast("double").alias("is_b2b"))
    feats = (usage.join(pay, "customer_id", "left").join(plan, "customer_id", "left")
             .join(fb, "customer_id", "left").join(kind, "customer_id", "left")
             .withColumn("is_paid_plan",
                         (F.coalesce("_plan", F.lit("Free")) != "Free").cast("double")))
    return feats.select("customer_id", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                         for f in CHURN_FEATURES])


def churn_labels(events: DataFrame, cutoff, horizon_days: int = 90) -> DataFrame:
    """``customer_id, active_after``: any event in [cutoff, cutoff + horizon)."""
    c = _ts(cutoff)
    return (events.where((F.col("event_ts") >= ntz(c))
                         & (F.col("event_ts") < ntz(c + dt.timedelta(days=horizon_days))))
            .select("customer_id").distinct().withColumn("active_after", F.lit(True)))


def churn_propensity(customers: DataFrame, events: DataFrame, payments: DataFrame,
                     upgrades: DataFrame, feedback: DataFrame, cutoff="2024-10-03",
                     horizon_days: int = 90, holdout_mod: int = 5) -> DataFrame:
    """Probability that each recently active customer goes silent for
    ``horizon_days`` after ``cutoff``.

    A logistic regression trains on customers whose id is not a multiple of
    ``holdout_mod``; those are held out for evaluation.  Every scored
    customer gets a probability.  The labelled rows are checkpointed, since
    the scaler, the regression and the scoring each read them.
    """
    checkpoint_dir(events.sparkSession)
    feats = churn_features(customers, events, payments, upgrades, feedback, cutoff)
    labelled = (feats.join(churn_labels(events, cutoff, horizon_days), "customer_id", "left")
                .withColumn("churned_label", F.col("active_after").isNull())
                .withColumn("label", F.col("churned_label").cast("double"))
                .drop("active_after").checkpoint(eager=True))
    assembled = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw").transform(labelled)
    train = assembled.where(F.pmod(F.col("customer_id"), F.lit(holdout_mod)) != 0)
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0).fit(
        scaler.transform(train))
    scored = model.transform(scaler.transform(assembled))
    return scored.select("customer_id",
                         vector_to_array("probability")[1].alias("churn_probability"),
                         "churned_label")


def roc_auc(scored: DataFrame, score: str = "churn_probability",
            label: str = "churned_label") -> DataFrame:
    """One-row area under the ROC curve, from the rank sum of positives
    (ties share their mean rank)."""
    by_score = scored.groupBy(score).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label)).alias("_pos"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_below", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    mean_rank = F.col("_below") + (F.col("_n") + 1) / 2
    agg = ranked.agg(F.sum(F.col("_pos") * mean_rank).alias("_r"),
                     F.sum("_pos").alias("_p"), F.sum("_n").alias("_t"))
    neg = F.col("_t") - F.col("_p")
    return agg.select(((F.col("_r") - F.col("_p") * (F.col("_p") + 1) / 2)
                       / (F.col("_p") * neg)).alias("auc"))


# --- revenue forecast -------------------------------------------------------------

def monthly_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (sales.join(products.select("product_id", "product_category"), "product_id")
            .groupBy("product_category", F.trunc("sale_date", "month").alias("month"))
            .agg(F.sum("total_amount").alias("revenue")))


def monthly_revenue_forecast(sales: DataFrame, products: DataFrame,
                             train_end="2024-09-01", horizon: int = 3,
                             fit_months: int = 24) -> DataFrame:
    """Forecast ``horizon`` months after ``train_end`` per category from a
    log-linear trend fitted to the last ``fit_months`` training months, and
    set it beside the actual revenue.

    Only months up to ``train_end`` enter the fit; the fit itself is a
    handful of sums per category.
    """
    end = _date(train_end)
    monthly = monthly_category_revenue(sales, products)
    t = (F.year("month") * 12 + F.month("month")) - (end.year * 12 + end.month)
    fit = (monthly.where((F.col("month") <= F.lit(end)) & (t > -fit_months)
                         & (F.col("revenue") > 0))
           .select("product_category", t.cast("double").alias("t"),
                   F.log(F.col("revenue").cast("double")).alias("y"))
           .groupBy("product_category")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
                F.sum(F.col("t") * F.col("t")).alias("stt"),
                F.sum(F.col("t") * F.col("y")).alias("sty")))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den > 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    coef = fit.select("product_category", slope.alias("b"),
                      ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))
    steps = coef.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    forecast = steps.select(
        "product_category", F.add_months(F.lit(end), F.col("h")).alias("month"),
        F.round(F.exp(F.col("a") + F.col("b") * F.col("h")), 2).cast("decimal(22,2)")
        .alias("forecast"))
    actual = monthly.where(F.col("month") > F.lit(end)).select(
        "product_category", "month", F.col("revenue").cast("decimal(22,2)").alias("actual"))
    return (forecast.join(actual, ["product_category", "month"], "left")
            .select("product_category", "month", "forecast",
                    F.coalesce("actual", F.lit(Decimal("0.00"))).cast("decimal(22,2)")
                    .alias("actual")))


# --- k-means segments -------------------------------------------------------------

def rfm_features(sales: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Standardised (recency/365, ln(1+sales), ln(1+spend)) per buyer."""
    per = (sales.groupBy("customer_id")
           .agg(F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("_n"),
                F.sum("total_amount").cast("double").alias("_spent"))
           .select("customer_id",
                   (F.datediff(F.lit(_date(as_of)), "_last") / 365.0).alias("f1"),
                   F.log1p(F.col("_n").cast("double")).alias("f2"),
                   F.log1p("_spent").alias("f3")))
    stats = per.agg(*[F.avg(c).alias(f"m{c}") for c in ("f1", "f2", "f3")],
                    *[F.stddev_pop(c).alias(f"s{c}") for c in ("f1", "f2", "f3")]).first()
    cols = []
    for c in ("f1", "f2", "f3"):
        sd = stats[f"s{c}"] or 0.0
        scaled = (F.col(c) - stats[f"m{c}"]) / sd if sd > 0 else F.lit(0.0)
        cols.append(scaled.alias(c))
    return per.select("customer_id", *cols)


def _assign(points: DataFrame, centers: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest center per point (ties: lower cluster) and the distance."""
    d2 = {f"_d{k}": sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(("f1", "f2", "f3"), ctr))
          for k, ctr in enumerate(centers)}
    with_d = points.withColumns(d2)
    nearest = F.least(*[F.col(c) for c in d2])
    cluster = F.lit(len(centers) - 1)
    for k in reversed(range(len(centers) - 1)):
        cluster = F.when(F.col(f"_d{k}") == nearest, F.lit(k)).otherwise(cluster)
    return (with_d.withColumn("cluster", cluster.cast("int"))
            .withColumn("distance", F.sqrt(nearest))
            .drop(*d2))


def customer_segments_kmeans(sales: DataFrame, k: int = 5, max_rounds: int = 100,
                             as_of="2025-01-01") -> DataFrame:
    """Lloyd's k-means over standardised RFM features.

    Centers start at the points of the ``k`` smallest customer ids.  Each
    round is one distributed aggregation returning ``k`` rows; the loop
    stops when the centers (hence the assignment) no longer change.
    """
    checkpoint_dir(sales.sparkSession)
    points = rfm_features(sales, as_of).checkpoint(eager=True)
    seeds = points.orderBy("customer_id").limit(k).collect()
    centers = [(r["f1"], r["f2"], r["f3"]) for r in seeds]
    feats = ("f1", "f2", "f3")
    for _ in range(max_rounds):
        assigned = _assign(points, centers)
        # one global aggregate per round: k x (count, three sums), no keyed shuffle
        sums = assigned.agg(*[
            F.count_if(F.col("cluster") == c).alias(f"n{c}") for c in range(len(centers))] + [
            F.sum(F.when(F.col("cluster") == c, F.col(f))).alias(f"{f}_{c}")
            for c in range(len(centers)) for f in feats]).first()
        moved = [tuple(sums[f"{f}_{c}"] / sums[f"n{c}"] for f in feats) if sums[f"n{c}"]
                 else centers[c] for c in range(len(centers))]
        if all(math.isclose(a, b, rel_tol=0, abs_tol=1e-12)
               for ca, cb in zip(moved, centers) for a, b in zip(ca, cb)):
            break
        centers = moved
    return _assign(points, centers).select("customer_id", "cluster", "distance")
