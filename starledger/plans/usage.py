"""Product-usage analyses: activity, adoption, retention, sessions, ratings.

``events`` arguments are usage events with one row per ``event_id``
(:func:`starledger.operators.cleaning.distinct_events`); ``feedback`` has one
row per ``feedback_id``.  Jobs whose answer only depends on which events
exist (distinct users, first or latest event) accept raw events too: exact
copies cannot change them, and skipping de-duplication saves a full shuffle
of the largest table.  Users are ``dim_customer`` rows; a user's signup is
the start of its ``acquisition_date``.  Times are stored without a time zone.

Per-customer work is first reduced to per-customer-and-day (or month) rows,
whose count per customer is bounded by the calendar, so a very active
customer never puts an unbounded group into one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import minute_index, ntz, week_start
from starledger.functions.money import half_up_ratio, sql_half_up_ratio
from starledger.operators.asof import asof_lookup, validity_intervals
from starledger.operators.cleaning import DISTINCT_INPUTS_SQL, normalise_platform
from starledger.session import checkpoint_dir


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value) -> dt.datetime:
    d = _date(value) if not isinstance(value, dt.datetime) else value
    return d if isinstance(d, dt.datetime) else dt.datetime(d.year, d.month, d.day)


def _pct(num, den) -> F.Column:
    return half_up_ratio(num, den, factor=100, num_scale=0)


def events_per_dau(events: DataFrame) -> DataFrame:
    """Per day: events, daily active users and events per active user."""
    return (events.groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("active_users"))
            .withColumn("events_per_user", F.col("events") / F.col("active_users")))


def approx_daily_active_customers(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct active customers per day.

    DataSketches HLL keeps small sets as exact lists of hashed coupons and
    switches to registers only as they grow (relative error about
    ``1.04 / sqrt(2**lg_k)``); the sketches merge, so per-day sketches can
    be rolled up further.  Repeated copies of an event do not change a
    distinct count, so raw events need no de-duplication first.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_k)
    return (events.groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.greatest(F.round(F.hll_sketch_estimate(sketch)), F.lit(1))
                 .cast("bigint").alias("approx_active_users")))


def monthly_active_customers(events: DataFrame) -> DataFrame:
    """Monthly active users split into new, retained and resurrected."""
    months = (events.select("customer_id", F.trunc(F.to_date("event_ts"), "month").alias("month"))
              .distinct())
    # one row per customer and active month: bounded by the calendar
    w = Window.partitionBy("customer_id").orderBy("month")
    tagged = months.withColumn("_prev", F.lag("month").over(w))
    is_new = F.col("_prev").isNull()
    retained = F.col("_prev") == F.add_months(F.col("month"), -1)
    return (tagged.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(is_new).alias("new_users"),
                 F.count_if(~is_new & retained).alias("retained_users"),
                 F.count_if(~is_new & ~retained).alias("resurrected_users")))


def platform_usage_mix(events: DataFrame) -> DataFrame:
    """Monthly events and users per normalised platform and each platform's share.

    ``events`` may hold exact copies; they count once."""
    events = events.select("event_id", "customer_id", "platform", "event_ts").distinct()
    platform = F.coalesce(normalise_platform(F.col("platform")), F.lit("unknown"))
    per = (events.groupBy(F.trunc(F.to_date("event_ts"), "month").alias("month"),
                          platform.alias("platform"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_distinct("customer_id").alias("users")))
    month_total = F.sum("events").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", _pct("events", month_total))


def usage_anomalies(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Customer-days whose event count is ``threshold`` population deviations
    from the customer's mean daily count, over every day from its first to its
    last active day (silent days count as zero).

    Per customer only sums are needed: with D days, S events and Q the sum of
    squared daily counts, the test ``|D*e - S| >= t * sqrt(D*Q - S^2)`` is
    exact in integers.  Silent days are listed only for customers where a
    zero count is itself anomalous.
    """
    daily = (events.groupBy("customer_id", F.to_date("event_ts").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("events")))
    per = (daily.groupBy("customer_id")
           .agg(F.min("event_date").alias("_first"), F.max("event_date").alias("_last"),
                F.sum("events").alias("_s"), F.sum(F.col("events") * F.col("events")).alias("_q"))
           .withColumn("_d", (F.datediff("_last", "_first") + 1).cast("bigint"))
           .withColumn("_var", (F.col("_d").cast("decimal(38,0)") * F.col("_q")
                                - F.col("_s").cast("decimal(38,0)") * F.col("_s")).cast("decimal(38,0)")))
    t2 = Decimal(str(threshold)) ** 2

    def anomalous(e):
        dev = (F.col("_d") * e - F.col("_s")).cast("decimal(38,0)")
        return (F.col("_var") > 0) & ((dev * dev) >= F.col("_var") * F.lit(t2))

    active = daily.join(per, "customer_id").where(anomalous(F.col("events")))
    silent = (per.where(anomalous(F.lit(0)))
              .select("*", F.explode(F.sequence("_first", "_last")).alias("event_date"))
              .join(daily.select("customer_id", "event_date"), ["customer_id", "event_date"],
                    "left_anti")
              .withColumn("events", F.lit(0).cast("bigint")))
    cols = ["customer_id", "event_date", "events", "_d", "_s", "_var"]
    both = active.select(*cols).unionByName(silent.select(*cols))
    return both.select(
        "customer_id", "event_date", "events",
        (F.col("_s") / F.col("_d")).alias("mean_events"),
        ((F.col("_d") * F.col("events") - F.col("_s")).cast("double")
         / F.sqrt(F.col("_var").cast("double"))).alias("z_score"))


def usage_sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 1) -> DataFrame:
    """Sessions: runs of a customer's events with gaps of at most ``gap_minutes``.

    Events are ordered within (customer, ``bucket_minutes``) slices; each slice's
    last time and last session start are carried across slices with a
    window over the slice summaries, whose number per customer is bounded by
    the calendar (at most 1,440 per day with minute slices).  So no
    customer's whole history of events is sorted in one task, and a burst
    is split across its minutes.  The ordered events are checkpointed, since
    both summaries and the sessions read them.
    """
    checkpoint_dir(events.sparkSession)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = events.select("customer_id", "event_id", "feature_id", "event_ts",
                       F.floor(minute_index(F.col("event_ts")) / bucket_minutes).alias("_b"))
    in_slice = Window.partitionBy("customer_id", "_b").orderBy("event_ts", "event_id")
    ev = ev.withColumn("_prev", F.lag("event_ts").over(in_slice)).checkpoint(eager=True)
    slices = ev.groupBy("customer_id", "_b").agg(F.max("event_ts").alias("_slice_last"))
    across = Window.partitionBy("customer_id").orderBy("_b")
    slices = slices.withColumn("_prev_slice_last", F.lag("_slice_last").over(across))
    ev = ev.join(slices.select("customer_id", "_b", "_prev_slice_last"), ["customer_id", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_slice_last"))
    ev = ev.withColumn("_start", F.when(prev.isNull() | (F.col("event_ts") > prev + gap),
                                        F.col("event_ts")))
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_open", F.max("_start").over(running))
    starts = (ev.groupBy("customer_id", "_b").agg(F.max("_start").alias("_slice_start"))
              .withColumn("_carried", F.max("_slice_start").over(
                  across.rowsBetween(Window.unboundedPreceding, -1))))
    ev = ev.join(starts.select("customer_id", "_b", "_carried"), ["customer_id", "_b"])
    sessions = (ev.withColumn("session_start", F.coalesce("_open", "_carried"))
                .groupBy("customer_id", "session_start")
                .agg(F.max("event_ts").alias("session_end"),
                     F.count(F.lit(1)).alias("events"),
                     F.count_distinct("feature_id").alias("features")))
    return sessions.withColumn(
        "duration_seconds",
        F.expr("timestampdiff(SECOND, session_start, session_end)").cast("bigint"))


def feature_paths(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 1) -> DataFrame:
    """How often each feature is followed by which other one, or by the end of the session.

    Consecutive events of one feature are one step, which ends where the
    customer's next event has another feature or comes more than
    ``gap_minutes`` later (``next_feature_id`` NULL).  As for sessions, events are
    ordered within slices of ``bucket_minutes`` only; a slice's last event takes
    its successor from the first event of the customer's next slice.
    """
    checkpoint_dir(events.sparkSession)
    event = F.struct("event_ts", "event_id", "feature_id")
    in_slice = Window.partitionBy("customer_id", "_b").orderBy("event_ts", "event_id")
    ev = (events.select("customer_id", "event_id", "feature_id", "event_ts",
                        F.floor(minute_index(F.col("event_ts")) / bucket_minutes).alias("_b"))
          .withColumn("_next", F.lead(event).over(in_slice)).checkpoint(eager=True))
    slices = ev.groupBy("customer_id", "_b").agg(F.min(event).alias("_first")).select(
        "customer_id", "_b", F.lead("_first").over(
            Window.partitionBy("customer_id").orderBy("_b")).alias("_next_first"))
    ev = ev.join(slices, ["customer_id", "_b"]).withColumn("_next", F.coalesce("_next", "_next_first"))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    follows = F.when(F.col("_next.event_ts") <= F.col("event_ts") + gap, F.col("_next.feature_id"))
    paths = (ev.withColumn("next_feature_id", follows)
             .where(~F.col("next_feature_id").eqNullSafe(F.col("feature_id")))
             .groupBy("feature_id", "next_feature_id")
             .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("customer_id").alias("users")))
    # one row for each pair of features
    return paths.withColumn("share_pct", half_up_ratio(
        F.col("steps"), F.sum("steps").over(Window.partitionBy("feature_id")), factor=100, num_scale=0))


def feature_adoption(users: DataFrame, events: DataFrame, as_of="2025-01-01", days: int = 7,
                     signup_from="2023-07-01") -> DataFrame:
    """Share of eligible new users using each feature within ``days`` of signup."""
    as_of, signup_from = _date(as_of), _date(signup_from)
    eligible = (users.where((F.col("acquisition_date") >= F.lit(signup_from))
                            & (F.date_add("acquisition_date", days) <= F.lit(as_of)))
                .select("customer_id", "acquisition_date"))
    n_eligible = eligible.agg(F.count(F.lit(1))).scalar()
    used = (events.select("customer_id", "feature_id", F.to_date("event_ts").alias("_d"))
            .distinct())
    adopters = (used.join(eligible, "customer_id")
                .where((F.col("_d") >= F.col("acquisition_date"))
                       & (F.col("_d") < F.date_add("acquisition_date", days)))
                .groupBy("feature_id").agg(F.count_distinct("customer_id").alias("adopters")))
    features = events.select("feature_id").distinct()
    return (features.join(adopters, "feature_id", "left")
            .select("feature_id", n_eligible.alias("eligible_users"),
                    F.coalesce("adopters", F.lit(0)).cast("bigint").alias("adopters"))
            .withColumn("adoption_rate", _pct("adopters", "eligible_users")))


def weekly_feature_retention(events: DataFrame, max_weeks: int = 12) -> DataFrame:
    """Per feature and Monday week of first use, share active n weeks later."""
    weeks = (events.select("customer_id", "feature_id",
                           week_start(F.col("event_ts")).alias("week"))
             .distinct())
    first = weeks.groupBy("customer_id", "feature_id").agg(F.min("week").alias("cohort_week"))
    cohorts = first.groupBy("feature_id", "cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_users"))
    active = (weeks.join(first, ["customer_id", "feature_id"])
              .withColumn("week_number",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .where(F.col("week_number").between(0, max_weeks))
              .groupBy("feature_id", "cohort_week", "week_number")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(cohorts, ["feature_id", "cohort_week"])
            .select("feature_id", "cohort_week", "week_number", "cohort_users", "active_users",
                    _pct("active_users", "cohort_users").alias("retention_rate")))


def retention_30_60_90(users: DataFrame, events: DataFrame, as_of="2025-01-01",
                       horizons=(30, 60, 90), signup_from="2023-07-01",
                       window_days: int = 30) -> DataFrame:
    """Per signup month and horizon n: share of eligible users active in
    days ``[n, n + window_days)`` after signup."""
    as_of, signup_from = _date(as_of), _date(signup_from)
    base = (users.where(F.col("acquisition_date") >= F.lit(signup_from))
            .select("customer_id", "acquisition_date",
                    F.date_format("acquisition_date", "yyyy-MM").alias("signup_month"),
                    F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"))
            .where(F.date_add("acquisition_date", F.col("horizon_days") + window_days)
                   <= F.lit(as_of)))
    active_days = (events.select("customer_id", F.to_date("event_ts").alias("_d")).distinct())
    signups = users.where(F.col("acquisition_date") >= F.lit(signup_from)).select(
        "customer_id", "acquisition_date")
    offset = F.datediff("_d", "acquisition_date")
    # each active day names the horizons whose window it falls in: no pairing
    hits = F.filter(F.array(*[F.lit(h) for h in horizons]),
                    lambda h: (offset >= h) & (offset < h + window_days))
    retained = (active_days.join(signups, "customer_id")
                .select("customer_id", F.explode(hits).alias("horizon_days"))
                .distinct()
                .withColumn("_kept", F.lit(True)))
    return (base.join(retained, ["customer_id", "horizon_days"], "left")
            .groupBy("signup_month", F.col("horizon_days").cast("int").alias("horizon_days"))
            .agg(F.count(F.lit(1)).alias("eligible_users"),
                 F.count("_kept").alias("retained_users"))
            .withColumn("retention_rate", _pct("retained_users", "eligible_users")))


def declining_usage(events: DataFrame, as_of="2025-01-01", days: int = 14,
                    limit: int | None = 10) -> DataFrame:
    """Customers whose events fell most from the prior window to the latest.

    ``events`` may hold exact copies; they are removed from the two windows alone."""
    end = _ts(as_of)
    mid = end - dt.timedelta(days=days)
    begin = end - dt.timedelta(days=2 * days)
    ts = F.col("event_ts")
    out = (events.where((ts >= ntz(begin)) & (ts < ntz(end)))
           .select("event_id", "customer_id", "event_ts").distinct()
           .groupBy("customer_id")
           .agg(F.count_if(ts < ntz(mid)).alias("prior_events"),
                F.count_if(ts >= ntz(mid)).alias("recent_events"))
           .where((F.col("prior_events") > 0) & (F.col("recent_events") < F.col("prior_events")))
           .withColumn("decline_pct", _pct(F.col("prior_events") - F.col("recent_events"),
                                           "prior_events"))
           .orderBy(F.col("decline_pct").desc(), F.col("prior_events").desc(), "customer_id"))
    return out.limit(limit) if limit is not None else out


def usage_rating_correlation(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Pearson correlation of a customer's event count and mean rating, over
    customers that gave feedback."""
    ratings = feedback.groupBy("customer_id").agg(F.avg(F.col("rating").cast("double")).alias("y"))
    counts = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    xy = (ratings.join(counts, "customer_id", "left")
          .select(F.coalesce("_n", F.lit(0)).cast("double").alias("x"), "y"))
    s = xy.agg(F.count(F.lit(1)).alias("customers"), F.sum("x").alias("sx"),
               F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
               F.sum(F.col("y") * F.col("y")).alias("syy"),
               F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("customers")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    eps = 1e-9
    corr = F.when((n >= 2) & (vx > eps * F.abs(n * F.col("sxx")))
                  & (vy > eps * F.abs(n * F.col("syy"))),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    return s.select("customers", corr.alias("correlation"))


def lowest_rated_features(feedback: DataFrame, min_ratings: int = 5,
                          limit: int | None = 10) -> DataFrame:
    """Features with at least ``min_ratings`` ratings, lowest mean rating first."""
    out = (feedback.where(F.col("feature_id").isNotNull())
           .groupBy("feature_id")
           .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum"))
           .where(F.col("ratings") >= min_ratings)
           .withColumn("_mean", F.col("_sum") / F.col("ratings"))
           .orderBy(F.col("_mean").asc(), F.col("ratings").desc(), "feature_id")
           .select("feature_id", "ratings",
                   half_up_ratio("_sum", "ratings", num_scale=0).cast("decimal(10,2)")
                   .alias("avg_rating")))
    return out.limit(limit) if limit is not None else out


def feature_rating_trend(feedback: DataFrame) -> DataFrame:
    """Monthly ratings and mean rating per feature, against the previous month's mean."""
    per = (feedback.where(F.col("feature_id").isNotNull())
           .groupBy("feature_id", F.trunc(F.to_date("submitted_at"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("ratings"),
                F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    prev = per.select("feature_id", F.add_months("month", 1).alias("month"),
                      F.col("avg_rating").alias("previous_avg"))
    return (per.join(prev, ["feature_id", "month"], "left")
            .withColumn("change", F.col("avg_rating") - F.col("previous_avg")))


def plan_intervals(upgrades: DataFrame) -> DataFrame:
    return validity_intervals(upgrades, "customer_id", "upgraded_at", "upgrade_id", "to_plan")


def feature_usage_by_plan(events: DataFrame, upgrades: DataFrame,
                          raw_events: DataFrame | None = None) -> DataFrame:
    """Events and users per feature and the plan in effect at each event.

    ``raw_events`` (before copies are removed) lets the as-of lookup find
    the last event month without a second pass over the distinct events.
    """
    planned = asof_lookup(events.select("customer_id", "feature_id", "event_ts"), "event_ts",
                          "customer_id", plan_intervals(upgrades), "plan", F.lit("Free"),
                          horizon_source=raw_events)
    return (planned.groupBy("feature_id", "plan")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("users")))


def upgrade_triggers(upgrades: DataFrame, events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Credit each Free upgrade to the feature of the customer's latest event
    in the ``lookback_days`` before it (ties: larger event_id)."""
    free = upgrades.where(F.col("from_plan") == "Free").select(
        "upgrade_id", "customer_id", "upgraded_at")
    # each upgrade lists the days its look-back window touches: a bounded fan-out
    reach = free.select(
        "*", F.explode(F.sequence(F.to_date(F.col("upgraded_at") - F.expr(
            f"INTERVAL {int(lookback_days)} DAYS")), F.to_date("upgraded_at"))).alias("_d"))
    ev = events.select("customer_id", "event_id", "feature_id", "event_ts",
                       F.to_date("event_ts").alias("_d"))
    lo = F.col("upgraded_at") - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    hits = (reach.join(ev, ["customer_id", "_d"])
            .where((F.col("event_ts") >= lo) & (F.col("event_ts") < F.col("upgraded_at")))
            .groupBy("upgrade_id")
            .agg(F.max_by("feature_id", F.struct("event_ts", "event_id")).alias("feature_id")))
    credited = free.join(hits, "upgrade_id", "left")
    return (credited.groupBy("feature_id").agg(F.count(F.lit(1)).alias("upgrades"))
            .withColumn("share_pct", _pct("upgrades",
                                          F.sum("upgrades").over(Window.partitionBy()))))


def latest_plan(upgrades: DataFrame, before=None) -> DataFrame:
    """``customer_id, plan``: to_plan of the latest upgrade (ties: larger id)."""
    df = upgrades if before is None else upgrades.where(F.col("upgraded_at") < ntz(before))
    return df.groupBy("customer_id").agg(
        F.max_by("to_plan", F.struct("upgraded_at", "upgrade_id")).alias("plan"))


def arpu_by_region_plan(users: DataFrame, payments: DataFrame, upgrades: DataFrame,
                        as_of="2025-01-01") -> DataFrame:
    """Revenue per user by region and plan at ``as_of``, non-paying users included."""
    cutoff = _ts(as_of)
    plans = latest_plan(upgrades, cutoff)
    paid = (payments.where((F.col("status") == "paid") & (F.col("paid_at") < ntz(cutoff)))
            .groupBy("customer_id").agg(F.sum("amount").alias("_rev")))
    return (users.select("customer_id", "region")
            .join(plans, "customer_id", "left").join(paid, "customer_id", "left")
            .groupBy("region", F.coalesce("plan", F.lit("Free")).alias("plan"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("_rev"), F.lit(Decimal("0.00"))).cast("decimal(22,2)")
                 .alias("revenue"))
            .withColumn("arpu", half_up_ratio("revenue", "users")))


def adoption_speed_segments(users: DataFrame, events: DataFrame, payments: DataFrame,
                            feature_id: int = 1, as_of="2025-01-01", churn_days: int = 30,
                            signup_from="2023-07-01") -> DataFrame:
    """Bands new users by time from signup to first use of ``feature_id``;
    revenue per user and churn rate per band."""
    cutoff = _ts(as_of)
    signup = F.col("acquisition_date").cast("timestamp_ntz")
    cohort = (users.where((F.col("acquisition_date") >= F.lit(_date(signup_from)))
                          & (F.col("acquisition_date") < F.lit(_date(as_of))))
              .select("customer_id", signup.alias("_signup")))
    ev = events.where(F.col("event_ts") < ntz(cutoff))
    # the first use of each day decides, since signup is the start of a day
    first_use = (ev.where(F.col("feature_id") == feature_id)
                 .groupBy("customer_id", F.to_date("event_ts").alias("_day"))
                 .agg(F.min("event_ts").alias("event_ts"))
                 .join(cohort, "customer_id")
                 .where(F.col("event_ts") >= F.col("_signup"))
                 .groupBy("customer_id").agg(F.min("event_ts").alias("_t")))
    recent = (ev.where(F.col("event_ts") >= ntz(cutoff - dt.timedelta(days=churn_days)))
              .select("customer_id").distinct().withColumn("_recent", F.lit(True)))
    paid = (payments.where((F.col("status") == "paid") & (F.col("paid_at") < ntz(cutoff)))
            .groupBy("customer_id").agg(F.sum("amount").alias("_rev")))
    t, s = F.col("_t"), F.col("_signup")
    band = (F.when(t.isNull(), "never").when(t < s + F.expr("INTERVAL 1 DAY"), "day_1")
            .when(t < s + F.expr("INTERVAL 7 DAYS"), "week_1").otherwise("later"))
    return (cohort.join(first_use, "customer_id", "left").join(recent, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("_rev"), F.lit(Decimal("0.00"))).alias("_rev"),
                 F.count_if(F.col("_recent").isNull()).alias("_churned"))
            .select("band", "users", half_up_ratio("_rev", "users").alias("arpu"),
                    _pct("_churned", "users").alias("churn_rate")))


def customer_profile(customers: DataFrame, sales: DataFrame, events: DataFrame,
                     upgrades: DataFrame, payments: DataFrame, feedback: DataFrame) -> DataFrame:
    """One wide row per customer: purchases, usage, plan, payments, feedback."""
    s = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"),
                                         F.sum("total_amount").alias("_rev"),
                                         F.max("sale_date").alias("last_sale_date"))
    e = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events"),
                                          F.max("event_ts").alias("last_event_ts"))
    p = (payments.where(F.col("status") == "paid").groupBy("customer_id")
         .agg(F.sum("amount").alias("_paid")))
    f = feedback.groupBy("customer_id").agg(F.count(F.lit(1)).alias("feedback_count"),
                                            F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    zero = F.lit(Decimal("0.00"))
    return (customers.select("customer_id", F.upper(F.trim("customer_type")).alias("customer_type"))
            .join(s, "customer_id", "left").join(e, "customer_id", "left")
            .join(latest_plan(upgrades), "customer_id", "left")
            .join(p, "customer_id", "left").join(f, "customer_id", "left")
            .select("customer_id", "customer_type",
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.coalesce("_rev", zero).cast("decimal(22,2)").alias("revenue"),
                    "last_sale_date",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    "last_event_ts",
                    F.coalesce("plan", F.lit("Free")).alias("current_plan"),
                    F.coalesce("_paid", zero).cast("decimal(22,2)").alias("paid_revenue"),
                    F.coalesce("feedback_count", F.lit(0)).cast("bigint").alias("feedback_count"),
                    "avg_rating"))


def feature_rating_by_usage(events: DataFrame, feedback: DataFrame,
                            heavy_days: int = 5) -> DataFrame:
    """Per feature, the mean rating given by its heavy users (the feature
    used on at least ``heavy_days`` distinct days) against its light users.

    ``events`` may hold repeated copies: only distinct use days count.
    """
    days = (events.select("customer_id", "feature_id", F.to_date("event_ts").alias("_d"))
            .distinct().groupBy("customer_id", "feature_id")
            .agg(F.count(F.lit(1)).alias("_days")))
    ratings = (feedback.where(F.col("feature_id").isNotNull())
               .groupBy("customer_id", "feature_id")
               .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    heavy = F.coalesce(F.col("_days"), F.lit(0)) >= heavy_days
    per = (ratings.join(days, ["customer_id", "feature_id"], "left")
           .groupBy("feature_id")
           .agg(F.count_if(heavy).alias("heavy_raters"),
                F.sum(F.when(heavy, F.col("_sum"))).alias("_hs"),
                F.sum(F.when(heavy, F.col("_n"))).alias("_hn"),
                F.count_if(~heavy).alias("light_raters"),
                F.sum(F.when(~heavy, F.col("_sum"))).alias("_ls"),
                F.sum(F.when(~heavy, F.col("_n"))).alias("_ln")))
    heavy_avg = F.col("_hs") / F.col("_hn")
    light_avg = F.col("_ls") / F.col("_ln")
    return per.select("feature_id", "heavy_raters", heavy_avg.alias("heavy_avg_rating"),
                      "light_raters", light_avg.alias("light_avg_rating"),
                      (heavy_avg - light_avg).alias("rating_gap"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _r(num: str, den: str, factor: int = 100, num_scale: int = 0, den_scale: int = 0) -> str:
    return sql_half_up_ratio(num, den, factor, num_scale, den_scale)


_S = DISTINCT_INPUTS_SQL

_LATEST_UPGRADE = """(SELECT u.to_plan FROM fact_upgrades u
    WHERE u.customer_id = {cust} AND u.upgraded_at {op} {ts}
    ORDER BY u.upgraded_at DESC, u.upgrade_id DESC LIMIT 1)"""

EVENTS_PER_DAU_SQL = _S + """
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS events,
       count(DISTINCT customer_id) AS active_users,
       count(*) / count(DISTINCT customer_id) AS events_per_user
FROM events GROUP BY 1
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _S + """
, cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_ts) AS DATE) AS m FROM events),
t AS (SELECT *, lag(m) OVER (PARTITION BY customer_id ORDER BY m) AS p FROM cm)
SELECT m AS month, count(*) AS active_users, count(*) FILTER (WHERE p IS NULL) AS new_users,
       count(*) FILTER (WHERE p = CAST(m - INTERVAL 1 MONTH AS DATE)) AS retained_users,
       count(*) FILTER (WHERE p IS NOT NULL AND p <> CAST(m - INTERVAL 1 MONTH AS DATE))
         AS resurrected_users
FROM t GROUP BY m
"""

PLATFORM_USAGE_MIX_SQL = _S + f"""
SELECT m AS month, pf AS platform, count(*) AS events, count(DISTINCT customer_id) AS users,
       {_r('count(*)', 'sum(count(*)) OVER (PARTITION BY m)')} AS share_pct
FROM (SELECT *, CAST(date_trunc('month', event_ts) AS DATE) AS m,
             coalesce(lower(trim(platform)), 'unknown') AS pf FROM events)
GROUP BY m, pf
"""

USAGE_ANOMALIES_SQL = _S + """
, daily AS (SELECT customer_id, CAST(event_ts AS DATE) AS d, count(*) AS n FROM events GROUP BY ALL),
span AS (SELECT customer_id, min(d) AS f, max(d) AS l FROM daily GROUP BY 1),
dense AS (SELECT customer_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d
          FROM span),
allday AS (SELECT dense.customer_id, dense.d, coalesce(daily.n, 0) AS n
           FROM dense LEFT JOIN daily USING (customer_id, d)),
st AS (SELECT customer_id, avg(n) AS m, stddev_pop(n) AS sd FROM allday GROUP BY 1)
SELECT customer_id, d AS event_date, n AS events, m AS mean_events, (n - m) / sd AS z_score
FROM allday JOIN st USING (customer_id)
WHERE sd > 0 AND abs(n - m) >= 3 * sd
"""

USAGE_SESSIONS_SQL = _S + """
, o AS (SELECT customer_id, event_id, feature_id, event_ts,
               lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS p
        FROM events),
f AS (SELECT *, sum(CASE WHEN p IS NULL OR event_ts > p + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY event_ts, event_id
                        ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(DISTINCT feature_id) AS features,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS duration_seconds
FROM f GROUP BY customer_id, sid
"""

FEATURE_ADOPTION_SQL = _S + f"""
, el AS (SELECT customer_id, acquisition_date AS a FROM dim_customer
         WHERE acquisition_date >= DATE '2023-07-01' AND acquisition_date + 7 <= DATE '2025-01-01'),
ad AS (SELECT e.feature_id, count(DISTINCT e.customer_id) AS n
       FROM events e JOIN el USING (customer_id)
       WHERE e.event_ts >= el.a AND e.event_ts < el.a + 7 GROUP BY 1),
ne AS (SELECT count(*) AS k FROM el)
SELECT f.feature_id, ne.k AS eligible_users, coalesce(ad.n, 0) AS adopters,
       {_r('coalesce(ad.n, 0)', 'ne.k')} AS adoption_rate
FROM (SELECT DISTINCT feature_id FROM events) f LEFT JOIN ad USING (feature_id), ne
"""

WEEKLY_FEATURE_RETENTION_SQL = _S + f"""
, w AS (SELECT DISTINCT customer_id, feature_id, CAST(date_trunc('week', event_ts) AS DATE) AS wk
        FROM events),
c AS (SELECT customer_id, feature_id, min(wk) AS cw FROM w GROUP BY ALL),
sz AS (SELECT feature_id, cw, count(*) AS n FROM c GROUP BY ALL),
a AS (SELECT w.feature_id, c.cw, CAST((w.wk - c.cw) // 7 AS INTEGER) AS wn, count(*) AS act
      FROM w JOIN c USING (customer_id, feature_id)
      WHERE w.wk - c.cw BETWEEN 0 AND 84 GROUP BY ALL)
SELECT a.feature_id, a.cw AS cohort_week, a.wn AS week_number, sz.n AS cohort_users,
       a.act AS active_users, {_r('a.act', 'sz.n')} AS retention_rate
FROM a JOIN sz USING (feature_id, cw)
"""

RETENTION_30_60_90_SQL = _S + f"""
, u AS (SELECT customer_id, acquisition_date AS a, strftime(acquisition_date, '%Y-%m') AS sm, h
        FROM dim_customer, (VALUES (30), (60), (90)) hz(h)
        WHERE acquisition_date >= DATE '2023-07-01'
          AND acquisition_date + h + 30 <= DATE '2025-01-01'),
r AS (SELECT DISTINCT u.customer_id, u.h FROM u JOIN events e USING (customer_id)
      WHERE e.event_ts >= u.a + u.h AND e.event_ts < u.a + u.h + 30)
SELECT sm AS signup_month, CAST(u.h AS INTEGER) AS horizon_days, count(*) AS eligible_users,
       count(r.customer_id) AS retained_users,
       {_r('count(r.customer_id)', 'count(*)')} AS retention_rate
FROM u LEFT JOIN r ON u.customer_id = r.customer_id AND u.h = r.h
GROUP BY 1, 2
"""

DECLINING_USAGE_SQL = _S + f"""
SELECT customer_id, p AS prior_events, r AS recent_events, {_r('p - r', 'p')} AS decline_pct
FROM (SELECT customer_id,
             count(*) FILTER (WHERE event_ts < TIMESTAMP '2024-12-18') AS p,
             count(*) FILTER (WHERE event_ts >= TIMESTAMP '2024-12-18') AS r
      FROM events
      WHERE event_ts >= TIMESTAMP '2024-12-04' AND event_ts < TIMESTAMP '2025-01-01'
      GROUP BY 1)
WHERE p > 0 AND r < p
ORDER BY decline_pct DESC, p DESC, customer_id
LIMIT 10
"""

USAGE_RATING_CORRELATION_SQL = _S + """
, y AS (SELECT customer_id, avg(rating) AS y FROM feedback GROUP BY 1),
x AS (SELECT customer_id, count(*) AS n FROM events GROUP BY 1)
SELECT count(*) AS customers,
       CASE WHEN count(*) >= 2 AND var_pop(coalesce(n, 0)) > 0 AND var_pop(y) > 0
            THEN corr(coalesce(n, 0), y) END AS correlation
FROM y LEFT JOIN x USING (customer_id)
"""

LOWEST_RATED_FEATURES_SQL = _S + f"""
SELECT feature_id, count(*) AS ratings,
       CAST({_r('sum(rating)', 'count(*)', 1)} AS DECIMAL(10,2)) AS avg_rating
FROM feedback WHERE feature_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 5
ORDER BY sum(rating) / count(*), count(*) DESC, feature_id
LIMIT 10
"""

FEATURE_RATING_TREND_SQL = _S + """
, m AS (SELECT feature_id, CAST(date_trunc('month', submitted_at) AS DATE) AS mo, count(*) AS n,
               avg(rating) AS a
        FROM feedback WHERE feature_id IS NOT NULL GROUP BY ALL)
SELECT x.feature_id, x.mo AS month, x.n AS ratings, x.a AS avg_rating, y.a AS previous_avg,
       x.a - y.a AS change
FROM m x LEFT JOIN m y ON x.feature_id = y.feature_id AND y.mo = CAST(x.mo - INTERVAL 1 MONTH AS DATE)
"""

FEATURE_USAGE_BY_PLAN_SQL = _S + f"""
SELECT feature_id, coalesce(plan, 'Free') AS plan, count(*) AS events,
       count(DISTINCT customer_id) AS users
FROM (SELECT e.*, {_LATEST_UPGRADE.format(cust='e.customer_id', op='<=', ts='e.event_ts')} AS plan
      FROM events e)
GROUP BY 1, 2
"""

UPGRADE_TRIGGERS_SQL = _S + f"""
, c AS (SELECT u.upgrade_id,
               (SELECT e.feature_id FROM events e
                WHERE e.customer_id = u.customer_id
                  AND e.event_ts >= u.upgraded_at - INTERVAL 7 DAY AND e.event_ts < u.upgraded_at
                ORDER BY e.event_ts DESC, e.event_id DESC LIMIT 1) AS feature_id
        FROM fact_upgrades u WHERE u.from_plan = 'Free')
SELECT feature_id, count(*) AS upgrades,
       {_r('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM c GROUP BY feature_id
"""

ARPU_BY_REGION_PLAN_SQL = _S + f"""
, rv AS (SELECT customer_id, sum(amount) AS r FROM fact_payments
         WHERE status = 'paid' AND paid_at < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT region, plan, count(*) AS users, coalesce(sum(r), 0.00) AS revenue,
       {_r('coalesce(sum(r), 0.00)', 'count(*)', 1, 2)} AS arpu
FROM (SELECT c.region, rv.r,
             coalesce({_LATEST_UPGRADE.format(cust='c.customer_id', op='<', ts="TIMESTAMP '2025-01-01'")},
                      'Free') AS plan
      FROM dim_customer c LEFT JOIN rv ON c.customer_id = rv.customer_id)
GROUP BY 1, 2
"""

ADOPTION_SPEED_SEGMENTS_SQL = _S + f"""
, u AS (SELECT customer_id, CAST(acquisition_date AS TIMESTAMP) AS s FROM dim_customer
        WHERE acquisition_date >= DATE '2023-07-01' AND acquisition_date < DATE '2025-01-01'),
t AS (SELECT u.customer_id, min(e.event_ts) AS t FROM u JOIN events e USING (customer_id)
      WHERE e.feature_id = 1 AND e.event_ts >= u.s AND e.event_ts < TIMESTAMP '2025-01-01'
      GROUP BY 1),
rc AS (SELECT DISTINCT customer_id FROM events
       WHERE event_ts >= TIMESTAMP '2024-12-02' AND event_ts < TIMESTAMP '2025-01-01'),
pd AS (SELECT customer_id, sum(amount) AS r FROM fact_payments
       WHERE status = 'paid' AND paid_at < TIMESTAMP '2025-01-01' GROUP BY 1),
b AS (SELECT u.customer_id,
             CASE WHEN t.t IS NULL THEN 'never' WHEN t.t < u.s + INTERVAL 1 DAY THEN 'day_1'
                  WHEN t.t < u.s + INTERVAL 7 DAY THEN 'week_1' ELSE 'later' END AS band,
             coalesce(pd.r, 0.00) AS r, rc.customer_id IS NULL AS churned
      FROM u LEFT JOIN t ON u.customer_id = t.customer_id
      LEFT JOIN pd ON u.customer_id = pd.customer_id
      LEFT JOIN rc ON u.customer_id = rc.customer_id)
SELECT band, count(*) AS users, {_r('sum(r)', 'count(*)', 1, 2)} AS arpu,
       {_r('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_rate
FROM b GROUP BY band
"""

CUSTOMER_PROFILE_SQL = _S + f"""
, s AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS r, max(sale_date) AS l
        FROM sales GROUP BY 1),
e AS (SELECT customer_id, count(*) AS n, max(event_ts) AS l FROM events GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS r FROM fact_payments WHERE status = 'paid' GROUP BY 1),
f AS (SELECT customer_id, count(*) AS n, avg(rating) AS a FROM feedback GROUP BY 1)
SELECT c.customer_id, upper(trim(c.customer_type)) AS customer_type, coalesce(s.n, 0) AS sales,
       coalesce(s.r, 0.00) AS revenue, s.l AS last_sale_date, coalesce(e.n, 0) AS events,
       e.l AS last_event_ts,
       coalesce({_LATEST_UPGRADE.format(cust='c.customer_id', op='IS NOT DISTINCT FROM', ts='u.upgraded_at')},
                'Free') AS current_plan,
       coalesce(p.r, 0.00) AS paid_revenue, coalesce(f.n, 0) AS feedback_count, f.a AS avg_rating
FROM dim_customer c LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN e ON c.customer_id = e.customer_id LEFT JOIN p ON c.customer_id = p.customer_id
LEFT JOIN f ON c.customer_id = f.customer_id
"""

FEATURE_RATING_BY_USAGE_SQL = _S + """
, days AS (SELECT customer_id, feature_id, count(DISTINCT CAST(event_ts AS DATE)) AS d
           FROM fact_usage GROUP BY 1, 2),
r AS (SELECT f.customer_id, f.feature_id, sum(f.rating) AS s, count(*) AS n,
             coalesce(any_value(days.d), 0) >= 5 AS heavy
      FROM feedback f LEFT JOIN days ON f.customer_id = days.customer_id
                                   AND f.feature_id = days.feature_id
      WHERE f.feature_id IS NOT NULL GROUP BY 1, 2)
SELECT feature_id, count(*) FILTER (WHERE heavy) AS heavy_raters,
       sum(s) FILTER (WHERE heavy) / sum(n) FILTER (WHERE heavy) AS heavy_avg_rating,
       count(*) FILTER (WHERE NOT heavy) AS light_raters,
       sum(s) FILTER (WHERE NOT heavy) / sum(n) FILTER (WHERE NOT heavy) AS light_avg_rating,
       sum(s) FILTER (WHERE heavy) / sum(n) FILTER (WHERE heavy)
         - sum(s) FILTER (WHERE NOT heavy) / sum(n) FILTER (WHERE NOT heavy) AS rating_gap
FROM r GROUP BY feature_id
"""

FEATURE_PATHS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) customer_id, event_id, feature_id, event_ts FROM fact_usage),
o AS (
  SELECT *, event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE AS breaks FROM e
  WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, event_id)),
s AS (
  SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS session FROM o),
n AS (
  SELECT *, lag(feature_id) OVER (PARTITION BY customer_id, session ORDER BY event_ts, event_id) AS before FROM s),
t AS (
  SELECT customer_id, feature_id,
    lead(feature_id) OVER (PARTITION BY customer_id, session ORDER BY event_ts, event_id) AS next_feature_id
  FROM n WHERE before IS DISTINCT FROM feature_id),
g AS (
  SELECT feature_id, next_feature_id, count(*) AS steps, count(DISTINCT customer_id) AS users FROM t GROUP BY 1, 2)
SELECT *, {sql_half_up_ratio("steps", "(sum(steps) OVER (PARTITION BY feature_id))", 100, 0)} AS share_pct FROM g
"""
