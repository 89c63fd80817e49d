"""Sales reports that read the raw fact table directly.

``sales`` arguments are distinct sales as produced by
:func:`starledger.operators.cleaning.distinct_sales` (one row per ``sale_id``,
filled discount and profit, ``sale_date``).  Dimension arguments are the raw
dimension tables.  Facts are reduced by key with partial aggregation before
any join to a table that grows with the data.  Joins carry no broadcast
hints: the planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run time),
otherwise it shuffles.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import (CALENDAR_END, CALENDAR_START,
                                           calendar_dimension, day_from_id, day_of_week,
                                           fiscal_quarter, fiscal_year, month_start)
from starledger.functions.money import half_up_ratio, sql_half_up_ratio
from starledger.operators.cleaning import DISTINCT_INPUTS_SQL, distinct_sales
from starledger.functions.ranking import ntile, rank_within
from starledger.session import checkpoint_dir


def _zero() -> F.Column:
    return F.lit(Decimal("0.00"))


def _money_sum(col) -> F.Column:
    return F.coalesce(F.sum(col), _zero()).cast("decimal(22,2)")


# --- rollups ------------------------------------------------------------------

def daily_sales_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sale day, store and product category: sales, units, revenue, cost, profit."""
    return (sales.join(products.select("product_id", "product_category"),
                       "product_id")
            .groupBy("sale_date", "store_id", "product_category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("quantity_sold").cast("bigint").alias("units"),
                 _money_sum("total_amount").alias("revenue"),
                 _money_sum("cost_of_goods").alias("cost"),
                 _money_sum("profit_margin").alias("profit")))


ROLLUP_SCHEMA = ("sale_date date, store_id bigint, product_category string, sales bigint, "
                 "units bigint, revenue decimal(22,2), cost decimal(22,2), "
                 "profit decimal(22,2), sale_month date")


def sales_of_touched_months(fact_sales: DataFrame, touched_days: DataFrame) -> DataFrame:
    """The sales of all months that hold a day of ``touched_days`` (a ``date_id`` column)."""
    month = month_start(day_from_id(F.col("date_id")))
    # one row for each month of the calendar, however many sales there are
    months = F.broadcast(touched_days.select(month.alias("sale_month")).distinct())
    return fact_sales.withColumn("sale_month", month).join(
        months, "sale_month", "left_semi").drop("sale_month")


def write_daily_rollup(fact_sales: DataFrame, products: DataFrame, location: str,
                       touched_days: DataFrame | None = None) -> None:
    """Write the rollup partitioned by sale month.

    With ``touched_days`` (a ``date_id`` column, e.g. the days of a batch of
    late sales), only the months holding those days are recomputed from
    ``fact_sales`` and replaced; other partitions stay as written.  The table
    then equals a full recomputation.  Copies are removed after the choice of
    months, from these months' sales alone.
    """
    spark = fact_sales.sparkSession
    if touched_days is not None:
        fact_sales = sales_of_touched_months(fact_sales, touched_days)
    sales = distinct_sales(fact_sales)
    rollup = daily_sales_rollup(sales, products).withColumn(
        "sale_month", month_start(F.col("sale_date")))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rollup.repartition("sale_month").write.mode("overwrite")
         .partitionBy("sale_month").parquet(location))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_daily_rollup(spark: SparkSession, location: str) -> DataFrame:
    return (spark.read.schema(ROLLUP_SCHEMA).parquet(location)
            .select("sale_date", "store_id", "product_category", "sales", "units",
                    "revenue", "cost", "profit"))


def store_type_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly revenue per store type and its share of the year."""
    per = (sales.join(stores.select("store_id", "store_type"), "store_id")
           .groupBy(F.year("sale_date").alias("year"), "store_type")
           .agg(F.count_distinct("store_id").alias("stores"),
                F.count(F.lit(1)).alias("sales"),
                _money_sum("total_amount").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.withColumn("share_pct", half_up_ratio(
        "revenue", year_total, factor=100, num_scale=2, den_scale=2))


def supplier_revenue(sales: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Revenue, profit and products sold per supplier; unknown suppliers fold
    into one row with a NULL supplier."""
    per_product = (sales.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("sales"),
                        F.sum("total_amount").alias("revenue"),
                        F.sum("profit_margin").alias("profit")))
    sup = suppliers.select(F.col("supplier_id").alias("_sid"), "supplier_name", "rating")
    joined = (per_product.join(products.select("product_id", "supplier_id"), "product_id")
              .join(sup, F.col("supplier_id") == F.col("_sid"), "left"))
    return (joined.groupBy(F.col("_sid").alias("supplier_id"), "supplier_name", "rating")
            .agg(F.count(F.lit(1)).alias("products_sold"),
                 F.sum("sales").alias("sales"),
                 _money_sum("revenue").alias("revenue"),
                 _money_sum("profit").alias("profit")))


def store_opening_cohort_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store by the year in which stores opened, against all stores opened earlier.

    Stores without an opening date form a row of their own and are older than none.
    """
    per_store = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    years = (stores.select("store_id", F.year("opening_date").alias("opening_year"))
             .join(per_store, "store_id", "left").groupBy("opening_year")
             .agg(F.count(F.lit(1)).alias("stores"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sales"),
                  _money_sum("amount").alias("revenue")))
    # one row for each year, so one task holds them all
    before = (Window.partitionBy(F.col("opening_year").isNull()).orderBy("opening_year")
              .rowsBetween(Window.unboundedPreceding, -1))
    older = years.withColumns({
        "older_stores": F.coalesce(F.sum("stores").over(before), F.lit(0)).cast("bigint"),
        "older_revenue": F.sum("revenue").over(before).cast("decimal(22,2)")})
    # (a / b - c / d) / (c / d) = (a * d - c * b) / (c * b)
    own = F.col("revenue") * F.col("older_stores").cast("decimal(10,0)")
    other = F.col("older_revenue") * F.col("stores").cast("decimal(10,0)")
    return older.select(
        "opening_year", "stores", "sales", "revenue", half_up_ratio("revenue", "stores").alias("revenue_per_store"),
        "older_stores", half_up_ratio("older_revenue", "older_stores").alias("older_revenue_per_store"),
        half_up_ratio(own - other, other, factor=100, num_scale=2, den_scale=2).alias("difference_pct"))


def brand_region_revenue(sales: DataFrame, products: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Brand revenue per customer region, ranked within the region."""
    per = (sales.join(products.select("product_id", "brand"), "product_id")
           .groupBy("customer_id", "brand")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")))
    cells = (per.join(customers.select("customer_id", "region"), "customer_id")
             .groupBy("region", "brand")
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("sales"),
                  _money_sum("rev").alias("revenue")))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("brand").asc())
    return cells.withColumn("brand_rank", F.row_number().over(w))


def weekend_holiday_sales(spark: SparkSession, sales: DataFrame, holidays: DataFrame,
                          start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Revenue per day on holidays, weekends and working days, per year."""
    cal = calendar_dimension(spark, start, end, holidays=holidays).select(
        "full_date", "year",
        F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend")
        .otherwise("workday").alias("day_kind"))
    per_day = (sales.groupBy(F.col("sale_date").alias("full_date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")))
    return (cal.join(per_day, "full_date", "left")
            .groupBy("year", "day_kind")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sales"),
                 _money_sum("rev").alias("revenue"))
            .withColumn("revenue_per_day", half_up_ratio("revenue", "days")))


def fiscal_quarter_revenue(sales: DataFrame, products: DataFrame,
                           fiscal_start_month: int = 4) -> DataFrame:
    """Sales, revenue and profit per category and fiscal quarter (year from April)."""
    d = F.col("sale_date")
    return (sales.join(products.select("product_id", "product_category"),
                       "product_id")
            .groupBy(fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
                     fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"),
                     "product_category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 _money_sum("total_amount").alias("revenue"),
                 _money_sum("profit_margin").alias("profit")))


DISCOUNT_BANDS = (("0-5%", "0.05"), ("5-10%", "0.10"), ("10-15%", "0.15"), ("15-20%", "0.20"))


def discount_band_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Discount depth (discount per unit over unit price) against margin."""
    disc, price = F.col("discount_amount"), F.col("unit_price")
    band = F.when(price == 0, "unknown").when(disc == 0, "0%")
    for label, limit in DISCOUNT_BANDS:
        band = band.when(disc <= price * F.lit(Decimal(limit)), label)
    band = band.otherwise(">20%")
    return (sales.join(products.select("product_id", "product_category"),
                       "product_id")
            .groupBy("product_category", band.alias("discount_band"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 _money_sum("total_amount").alias("revenue"),
                 _money_sum("profit_margin").alias("profit"))
            .withColumn("margin_pct", half_up_ratio("profit", "revenue", factor=100,
                                                    num_scale=2, den_scale=2)))


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    """Monthly revenue from buyers in their first month against the rest."""
    monthly = (sales.groupBy("customer_id", month_start(F.col("sale_date")).alias("month"))
               .agg(F.sum("total_amount").alias("rev")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    is_new = F.col("month") == F.col("first_month")
    return (monthly.join(first, "customer_id")
            .groupBy("month")
            .agg(F.count_if(is_new).alias("new_customers"),
                 _money_sum(F.when(is_new, F.col("rev"))).alias("new_revenue"),
                 F.count_if(~is_new).alias("returning_customers"),
                 _money_sum(F.when(~is_new, F.col("rev"))).alias("returning_revenue")))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per buying customer: sales, revenue and last sale day."""
    return (sales.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("monetary"),
                 F.max("sale_date").alias("last_sale")))


def customer_rfm_scores(sales: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buyer."""
    per = customer_totals(sales).withColumn(
        "recency_days", F.datediff(F.lit(_as_date(as_of)), F.col("last_sale")))
    cid = F.col("customer_id").asc()
    per = ntile(per, 5, [F.col("recency_days").desc(), cid], "r_score")
    per = ntile(per, 5, [F.col("frequency").asc(), cid], "f_score")
    per = ntile(per, 5, [F.col("monetary").asc(), cid], "m_score")
    return per.select("customer_id", "recency_days", "frequency", "monetary", "r_score",
                      "f_score", "m_score",
                      F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                               F.col("m_score").cast("string")).alias("rfm"))


def customer_spend_quartiles(sales: DataFrame) -> DataFrame:
    """Every buyer in one of four equal-count spend tiles, whole data set."""
    per = customer_totals(sales).select("customer_id", F.col("monetary").alias("total_spent"))
    return ntile(per, 4, [F.col("total_spent").asc(), F.col("customer_id").asc()], "quartile")


def rep_commission_by_month(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Monthly sales, revenue and commission (revenue x the rep's rate) per rep."""
    per = (sales.groupBy("sales_rep_id", month_start(F.col("sale_date")).alias("month"))
           .agg(F.count(F.lit(1)).alias("sales"), _money_sum("total_amount").alias("revenue")))
    return (per.join(reps.select("sales_rep_id", "commission_rate"), "sales_rep_id")
            .withColumn("commission", F.round(F.col("revenue") * F.col("commission_rate"), 2)
                        .cast("decimal(38,2)")))


def year_over_year_category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Category revenue per year against the category's revenue the year before."""
    per = (sales.join(products.select("product_id", "product_category"),
                      "product_id")
           .groupBy("product_category", F.year("sale_date").alias("year"))
           .agg(_money_sum("total_amount").alias("revenue")))
    prev = per.select("product_category", (F.col("year") + 1).alias("year"),
                      F.col("revenue").alias("previous_year_revenue"))
    return (per.join(prev, ["product_category", "year"], "left")
            .withColumn("yoy_pct", half_up_ratio(
                F.col("revenue") - F.col("previous_year_revenue"), F.col("previous_year_revenue"),
                factor=100, num_scale=2, den_scale=2)))


def inactive_catalog_sales(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Yearly sales and revenue through inactive products and through inactive reps."""
    p = products.select("product_id", F.col("is_active").alias("_p_active"))
    r = reps.select("sales_rep_id", F.col("is_active").alias("_r_active"))
    j = sales.join(p, "product_id", "left").join(r, "sales_rep_id", "left")
    ip = F.coalesce(~F.col("_p_active"), F.lit(False))
    ir = F.coalesce(~F.col("_r_active"), F.lit(False))
    return (j.groupBy(F.year("sale_date").alias("year"))
            .agg(F.count_if(ip).alias("inactive_product_sales"),
                 _money_sum(F.when(ip, F.col("total_amount"))).alias("inactive_product_revenue"),
                 F.count_if(ir).alias("inactive_rep_sales"),
                 _money_sum(F.when(ir, F.col("total_amount"))).alias("inactive_rep_revenue")))


def customer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Share of each year's revenue held by its top customer and top tenth."""
    per = (sales.groupBy(F.year("sale_date").alias("year"), "customer_id")
           .agg(F.sum("total_amount").cast("decimal(22,2)").alias("rev")))
    ranked = rank_within(per, ["year"], [F.col("rev").desc(), F.col("customer_id").asc()],
                         "_rank")
    totals = per.groupBy("year").agg(F.count(F.lit(1)).alias("buyers"),
                                     F.sum("rev").cast("decimal(22,2)").alias("revenue"))
    top = (ranked.join(totals, "year")
           .groupBy("year", "buyers", "revenue")
           .agg(F.max(F.when(F.col("_rank") == 1, F.col("customer_id"))).alias("top_customer_id"),
                F.sum(F.when(F.col("_rank") == 1, F.col("rev"))).alias("_top"),
                F.sum(F.when(F.col("_rank") <= F.ceil(F.col("buyers") / 10), F.col("rev")))
                .alias("_top10")))
    return top.select("year", "buyers", "revenue", "top_customer_id",
                      half_up_ratio("_top", "revenue", factor=100, num_scale=2, den_scale=2)
                      .alias("top_customer_share_pct"),
                      half_up_ratio("_top10", "revenue", factor=100, num_scale=2, den_scale=2)
                      .alias("top10pct_share_pct"))


def hourly_sales_pattern(sales: DataFrame) -> DataFrame:
    """Sales, revenue and mean sale by weekday (Monday 1) and hour of the sale time."""
    ts = F.col("sale_timestamp")
    return (sales.where(ts.isNotNull())
            .groupBy(day_of_week(F.to_date(ts)).alias("day_of_week"),
                     F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"), _money_sum("total_amount").alias("revenue"))
            .withColumn("avg_sale", half_up_ratio("revenue", "sales")))


def late_sales_report(sales: DataFrame) -> DataFrame:
    """How many days after the sale day each sale arrived, per arrival month."""
    lag = F.datediff(F.to_date("created_at"), F.col("sale_date"))
    bucket = (F.when(lag < 0, "negative").when(lag == 0, "same_day").when(lag == 1, "next_day")
              .when(lag <= 30, "2_30_days").otherwise("over_30_days"))
    return (sales.where(F.col("created_at").isNotNull())
            .groupBy(month_start(F.to_date("created_at")).alias("arrival_month"),
                     bucket.alias("lag_bucket"))
            .agg(F.count(F.lit(1)).alias("sales"), _money_sum("total_amount").alias("revenue")))


def daily_revenue_anomalies(sales: DataFrame, products: DataFrame, window_days: int = 28,
                            threshold: int = 3, start=CALENDAR_START,
                            end=CALENDAR_END) -> DataFrame:
    """Category-days whose revenue is ``threshold`` deviations from the mean of
    the previous ``window_days`` days (empty days count as zero).

    The test is exact: in cents, ``(n*r - S)^2 >= t^2 * (n*Q - S^2)`` with S
    and Q the trailing sum and sum of squares.
    """
    start, end = _as_date(start), _as_date(end)
    daily = (sales.join(products.select("product_id", "product_category"),
                        "product_id")
             .groupBy("product_category", "sale_date")
             .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("total_amount").alias("revenue")))
    # one row per category and calendar day: bounded by categories x days
    grid = (daily.select("product_category").distinct()
            .select("product_category",
                    F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date")))
    big = "decimal(38,0)"
    dense = grid.join(daily, ["product_category", "sale_date"], "left").withColumn(
        "_c", (F.coalesce(F.col("revenue"), F.lit(Decimal("0.00"))) * 100).cast(big))
    w = Window.partitionBy("product_category").orderBy("sale_date").rowsBetween(-window_days, -1)
    n = F.lit(Decimal(window_days)).cast(big)
    s_sum = F.sum("_c").over(w).cast(big)
    q_sum = F.sum((F.col("_c") * F.col("_c")).cast(big)).over(w).cast(big)
    cnt = F.count(F.lit(1)).over(w)
    scored = dense.select("product_category", "sale_date", "revenue", "n_sales", "_c",
                          s_sum.alias("_s"), q_sum.alias("_q"), cnt.alias("_cnt"))
    var_n2 = (n * F.col("_q") - F.col("_s") * F.col("_s")).cast(big)
    dev = (n * F.col("_c") - F.col("_s")).cast(big)
    first_day = start + dt.timedelta(days=window_days)
    return (scored.where((F.col("sale_date") >= F.lit(first_day)) & (F.col("_cnt") == window_days)
                         & (F.col("n_sales") > 0) & (var_n2 > 0)
                         & ((dev * dev).cast(big) >= (var_n2 * threshold * threshold).cast(big)))
            .select("product_category", "sale_date",
                    F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    (F.col("_s").cast("double") / window_days / 100).alias("trailing_mean"),
                    (dev.cast("double") / F.sqrt(var_n2.cast("double"))).alias("z_score")))


# --- sketches and sampling --------------------------------------------------------

def approx_distinct_buyers_per_product(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact sales and a HyperLogLog (DataSketches) estimate of distinct
    buyers per product; relative error about ``1.04 / sqrt(2**lg_k)``, exact
    while a product's buyers still fit the sketch's list mode."""
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_k)
    return (sales.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.greatest(F.round(F.hll_sketch_estimate(sketch)), F.lit(1))
                 .cast("bigint").alias("approx_buyers")))


def approx_sale_amount_quantiles(sales: DataFrame, products: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of sale amount per category (rank error
    about 1/accuracy of the category's sales)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (sales.join(products.select("product_id", "product_category"),
                       "product_id")
            .groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("product_category", "sales",
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(12,2)").alias("p99")))


def sample_sales_by_category(sales: DataFrame, products: DataFrame, fraction: float = 0.01,
                             seed: int = 7) -> DataFrame:
    """Keep each sale independently with probability ``fraction``.

    The draw is a hash of ``sale_id`` and ``seed``, so it does not depend on
    partitioning or row order: the same seed and input give the same rows.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("sale_id"), F.lit(seed)), 11)
               .cast("double") / float(1 << 53))
    return (sales.join(products.select("product_id", "product_category"),
                       "product_id")
            .where(uniform < fraction)
            .select("sale_id", "product_category"))


# --- hierarchy -----------------------------------------------------------------

def team_structure(reps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk the manager hierarchy: ``(placed, members)``.

    ``placed`` has ``rep, depth, root_id`` per rep; ``members`` has one
    ``rep, anc`` row for the rep itself and for each manager above it up to
    and including its root.  Ancestor paths are found by path doubling (each
    round joins the known paths with themselves), so the number of rounds
    grows with the log of the deepest chain; each round is checkpointed to
    keep the plan short.  Reps on a loop of managers are roots of depth 0.
    """
    checkpoint_dir(reps.sparkSession)
    ids = reps.select("sales_rep_id").distinct()
    edges = (reps.select("sales_rep_id", "manager_id")
             .join(ids.select(F.col("sales_rep_id").alias("manager_id")), "manager_id")
             .where(F.col("manager_id") != F.col("sales_rep_id"))
             .select(F.col("sales_rep_id").alias("rep"), F.col("manager_id").alias("anc"),
                     F.lit(1).alias("dist")))
    self_loops = (reps.where(F.col("manager_id") == F.col("sales_rep_id"))
                  .select(F.col("sales_rep_id").alias("rep")).distinct())
    paths = edges.checkpoint(eager=True)
    count = paths.count()
    while True:
        a, b = paths.alias("a"), paths.alias("b")
        longer = (a.join(b, F.col("a.anc") == F.col("b.rep"))
                  .select(F.col("a.rep").alias("rep"), F.col("b.anc").alias("anc"),
                          (F.col("a.dist") + F.col("b.dist")).alias("dist")))
        paths = (paths.unionByName(longer).groupBy("rep", "anc")
                 .agg(F.min("dist").alias("dist")).checkpoint(eager=True))
        new_count = paths.count()
        if new_count == count:
            break
        count = new_count
    looped = (paths.where(F.col("rep") == F.col("anc")).select("rep")
              .unionByName(self_loops).distinct().withColumn("_loop", F.lit(True)))
    has_manager = edges.select("rep").distinct().withColumn("_has_mgr", F.lit(True))
    nodes = (ids.select(F.col("sales_rep_id").alias("rep"))
             .join(looped, "rep", "left").join(has_manager, "rep", "left")
             .withColumn("_root", F.col("_loop").isNotNull() | F.col("_has_mgr").isNull()))
    roots = nodes.where("_root").select(F.col("rep").alias("anc"))
    # nearest root above each non-root rep
    nearest = (paths.join(nodes.where(~F.col("_root")).select("rep"), "rep")
               .join(roots, "anc")
               .groupBy("rep").agg(F.min(F.struct("dist", "anc")).alias("_r"))
               .select("rep", F.col("_r.dist").alias("depth"), F.col("_r.anc").alias("root_id")))
    placed = (nodes.join(nearest, "rep", "left")
              .select("rep", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                      F.coalesce("root_id", "rep").alias("root_id")))
    members = (paths.join(placed.select("rep", "depth"), "rep")
               .where(F.col("dist") <= F.col("depth")).select("rep", "anc")
               .unionByName(placed.select("rep", F.col("rep").alias("anc"))))
    return placed, members


def rep_team_rollup(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Each rep's depth, root, team size and team revenue (all indirect
    reports included)."""
    placed, members = team_structure(reps)
    revenue = (sales.groupBy(F.col("sales_rep_id").alias("rep"))
               .agg(F.sum("total_amount").alias("rev")))
    teams = (members.join(revenue, "rep", "left").groupBy("anc")
             .agg(F.count(F.lit(1)).alias("team_size"), _money_sum("rev").alias("team_revenue")))
    return (placed.join(teams, placed.rep == teams.anc)
            .select(F.col("rep").alias("sales_rep_id"), "depth", "root_id", "team_size",
                    "team_revenue"))


def rep_team_share(reps: DataFrame, sales: DataFrame) -> DataFrame:
    """Per year and rep with team sales: the team's revenue and its share of
    the revenue of its root's whole team that year."""
    placed, members = team_structure(reps)
    per_year = (sales.groupBy(F.col("sales_rep_id").alias("rep"), F.year("sale_date").alias("year"))
                .agg(F.sum("total_amount").alias("rev")))
    teams = (members.join(per_year, "rep").groupBy("anc", "year")
             .agg(_money_sum("rev").alias("team_revenue")))
    rooted = teams.join(placed.select(F.col("rep").alias("anc"), "depth", "root_id"), "anc")
    root_rev = teams.select(F.col("anc").alias("root_id"), "year",
                            F.col("team_revenue").alias("root_team_revenue"))
    return (rooted.join(root_rev, ["root_id", "year"])
            .select("year", F.col("anc").alias("sales_rep_id"), "depth", "root_id",
                    "team_revenue", "root_team_revenue",
                    half_up_ratio("team_revenue", "root_team_revenue", factor=100,
                                  num_scale=2, den_scale=2).alias("share_pct")))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _r(num: str, den: str, factor: int = 1, num_scale: int = 2, den_scale: int = 0) -> str:
    return sql_half_up_ratio(num, den, factor, num_scale, den_scale)


_S = DISTINCT_INPUTS_SQL

DAILY_SALES_ROLLUP_SQL = _S + """
SELECT sale_date, store_id, product_category, count(*) AS sales,
       sum(quantity_sold) AS units, sum(total_amount) AS revenue,
       sum(cost_of_goods) AS cost, sum(profit_margin) AS profit
FROM sales JOIN dim_product USING (product_id) GROUP BY ALL
"""

STORE_TYPE_REVENUE_SQL = _S + f"""
SELECT year, store_type, stores, sales, revenue,
       {_r('revenue', 'sum(revenue) OVER (PARTITION BY year)', 100, 2, 2)} AS share_pct
FROM (SELECT year(sale_date) AS year, store_type, count(DISTINCT store_id) AS stores,
             count(*) AS sales, sum(total_amount) AS revenue
      FROM sales JOIN dim_store USING (store_id) GROUP BY ALL)
"""

SUPPLIER_REVENUE_SQL = _S + """
SELECT u.supplier_id, u.supplier_name, u.rating, count(DISTINCT s.product_id) AS products_sold,
       count(*) AS sales, sum(s.total_amount) AS revenue, sum(s.profit_margin) AS profit
FROM sales s JOIN dim_product p ON s.product_id = p.product_id
LEFT JOIN dim_supplier u ON p.supplier_id = u.supplier_id
GROUP BY ALL
"""

BRAND_REGION_REVENUE_SQL = _S + """
SELECT region, brand, customers, sales, revenue,
       CAST(row_number() OVER (PARTITION BY region ORDER BY revenue DESC, brand) AS INTEGER)
         AS brand_rank
FROM (SELECT c.region, p.brand, count(DISTINCT s.customer_id) AS customers,
             count(*) AS sales, sum(s.total_amount) AS revenue
      FROM sales s JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)
      GROUP BY ALL)
"""

WEEKEND_HOLIDAY_SALES_SQL = _S + f"""
, cal AS (
  SELECT d, year(d) AS year,
         CASE WHEN d IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
              WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'workday' END AS day_kind
  FROM (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d
        FROM range(1827) t(i))),
per AS (SELECT sale_date AS d, count(*) AS n, sum(total_amount) AS rev FROM sales GROUP BY 1)
SELECT year, day_kind, count(*) AS days, coalesce(sum(n), 0) AS sales,
       coalesce(sum(rev), 0.00) AS revenue,
       {_r('coalesce(sum(rev), 0.00)', 'count(*)')} AS revenue_per_day
FROM cal LEFT JOIN per USING (d) GROUP BY 1, 2
"""

FISCAL_QUARTER_REVENUE_SQL = _S + """
SELECT CAST(year(sale_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       CAST(((month(sale_date) + 8) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       product_category, count(*) AS sales, sum(total_amount) AS revenue,
       sum(profit_margin) AS profit
FROM sales JOIN dim_product USING (product_id) GROUP BY ALL
"""

DISCOUNT_BAND_MARGIN_SQL = _S + f"""
SELECT product_category, discount_band, count(*) AS sales, sum(total_amount) AS revenue,
       sum(profit_margin) AS profit,
       {_r('sum(profit_margin)', 'sum(total_amount)', 100, 2, 2)} AS margin_pct
FROM (SELECT *, CASE WHEN unit_price = 0 THEN 'unknown' WHEN discount_amount = 0 THEN '0%'
                     WHEN discount_amount <= unit_price * 0.05 THEN '0-5%'
                     WHEN discount_amount <= unit_price * 0.10 THEN '5-10%'
                     WHEN discount_amount <= unit_price * 0.15 THEN '10-15%'
                     WHEN discount_amount <= unit_price * 0.20 THEN '15-20%'
                     ELSE '>20%' END AS discount_band
      FROM sales JOIN dim_product USING (product_id))
GROUP BY ALL
"""

NEW_VS_RETURNING_REVENUE_SQL = _S + """
, cm AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m,
                sum(total_amount) AS rev FROM sales GROUP BY ALL),
f AS (SELECT customer_id, min(m) AS fm FROM cm GROUP BY 1)
SELECT m AS month, count(*) FILTER (WHERE m = fm) AS new_customers,
       coalesce(sum(rev) FILTER (WHERE m = fm), 0.00) AS new_revenue,
       count(*) FILTER (WHERE m <> fm) AS returning_customers,
       coalesce(sum(rev) FILTER (WHERE m <> fm), 0.00) AS returning_revenue
FROM cm JOIN f USING (customer_id) GROUP BY 1
"""

CUSTOMER_RFM_SCORES_SQL = _S + """
, per AS (SELECT customer_id, CAST(DATE '2025-01-01' - max(sale_date) AS INTEGER) AS recency_days,
                 count(*) AS frequency, sum(total_amount) AS monetary
          FROM sales GROUP BY 1),
sc AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
              CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
              CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
       FROM per)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM sc
"""

CUSTOMER_SPEND_QUARTILES_SQL = _S + """
SELECT customer_id, total_spent,
       CAST(ntile(4) OVER (ORDER BY total_spent, customer_id) AS INTEGER) AS quartile
FROM (SELECT customer_id, sum(total_amount) AS total_spent FROM sales GROUP BY 1)
"""

REP_COMMISSION_BY_MONTH_SQL = _S + """
SELECT s.sales_rep_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, count(*) AS sales,
       sum(s.total_amount) AS revenue, r.commission_rate,
       round(sum(s.total_amount) * r.commission_rate, 2) AS commission
FROM sales s JOIN dim_sales_rep r USING (sales_rep_id)
GROUP BY s.sales_rep_id, 2, r.commission_rate
"""

YEAR_OVER_YEAR_CATEGORY_GROWTH_SQL = _S + f"""
, py AS (SELECT product_category, year(sale_date) AS y, sum(total_amount) AS rev
         FROM sales JOIN dim_product USING (product_id) GROUP BY ALL)
SELECT a.product_category, a.y AS year, a.rev AS revenue, b.rev AS previous_year_revenue,
       {_r('a.rev - b.rev', 'b.rev', 100, 2, 2)} AS yoy_pct
FROM py a LEFT JOIN py b ON a.product_category = b.product_category AND b.y = a.y - 1
"""

INACTIVE_CATALOG_SALES_SQL = _S + """
SELECT year(s.sale_date) AS year,
       count(*) FILTER (WHERE p.is_active = false) AS inactive_product_sales,
       coalesce(sum(s.total_amount) FILTER (WHERE p.is_active = false), 0.00)
         AS inactive_product_revenue,
       count(*) FILTER (WHERE r.is_active = false) AS inactive_rep_sales,
       coalesce(sum(s.total_amount) FILTER (WHERE r.is_active = false), 0.00)
         AS inactive_rep_revenue
FROM sales s LEFT JOIN dim_product p ON s.product_id = p.product_id
LEFT JOIN dim_sales_rep r ON s.sales_rep_id = r.sales_rep_id
GROUP BY 1
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = _S + f"""
, cy AS (SELECT year(sale_date) AS y, customer_id, sum(total_amount) AS rev FROM sales GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY y ORDER BY rev DESC, customer_id) AS k,
              count(*) OVER (PARTITION BY y) AS buyers, sum(rev) OVER (PARTITION BY y) AS total
       FROM cy)
SELECT y AS year, any_value(buyers) AS buyers, any_value(total) AS revenue,
       max(customer_id) FILTER (WHERE k = 1) AS top_customer_id,
       {_r('sum(rev) FILTER (WHERE k = 1)', 'any_value(total)', 100, 2, 2)}
         AS top_customer_share_pct,
       {_r('sum(rev) FILTER (WHERE k <= ceil(buyers / 10.0))', 'any_value(total)', 100, 2, 2)}
         AS top10pct_share_pct
FROM rk GROUP BY y
"""

HOURLY_SALES_PATTERN_SQL = _S + f"""
SELECT CAST(isodow(sale_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(sale_timestamp) AS INTEGER) AS hour, count(*) AS sales,
       sum(total_amount) AS revenue, {_r('sum(total_amount)', 'count(*)')} AS avg_sale
FROM sales WHERE sale_timestamp IS NOT NULL GROUP BY 1, 2
"""

LATE_SALES_REPORT_SQL = _S + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS arrival_month,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN 'same_day'
            WHEN lag = 1 THEN 'next_day' WHEN lag <= 30 THEN '2_30_days'
            ELSE 'over_30_days' END AS lag_bucket,
       count(*) AS sales, sum(total_amount) AS revenue
FROM (SELECT *, CAST(created_at AS DATE) - sale_date AS lag FROM sales
      WHERE created_at IS NOT NULL)
GROUP BY 1, 2
"""

DAILY_REVENUE_ANOMALIES_SQL = _S + """
, daily AS (SELECT product_category, sale_date, count(*) AS n, sum(total_amount) AS revenue
            FROM sales JOIN dim_product USING (product_id) GROUP BY ALL),
grid AS (SELECT c.product_category, CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS sale_date
         FROM (SELECT DISTINCT product_category FROM daily) c, range(1827) t(i)),
dense AS (SELECT g.product_category, g.sale_date, d.n, coalesce(d.revenue, 0) AS rev
          FROM grid g LEFT JOIN daily d USING (product_category, sale_date)),
w AS (SELECT *, avg(CAST(rev AS DOUBLE)) OVER win AS m,
             stddev_pop(CAST(rev AS DOUBLE)) OVER win AS sd, count(*) OVER win AS c
      FROM dense
      WINDOW win AS (PARTITION BY product_category ORDER BY sale_date
                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT product_category, sale_date, CAST(rev AS DECIMAL(22,2)) AS revenue,
       m AS trailing_mean, (CAST(rev AS DOUBLE) - m) / sd AS z_score
FROM w
WHERE sale_date >= DATE '2020-01-29' AND n > 0 AND c = 28 AND sd > 0
  AND abs(CAST(rev AS DOUBLE) - m) >= 3 * sd
"""


def supplier_country_revenue(sales: DataFrame, products: DataFrame,
                             suppliers: DataFrame) -> DataFrame:
    """Yearly revenue, profit, suppliers and products sold per supplier
    country; products without a known supplier or country fall under NULL."""
    per_product = (sales.groupBy("product_id", F.year("sale_date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"),
                        F.sum("profit_margin").alias("_profit")))
    sup = suppliers.select(F.col("supplier_id").alias("_sid"), "supplier_country")
    joined = (per_product.join(products.select("product_id", "supplier_id"), "product_id")
              .join(sup, F.col("supplier_id") == F.col("_sid"), "left"))
    return (joined.groupBy("year", "supplier_country")
            .agg(F.count_distinct("_sid").alias("suppliers"),
                 F.count_distinct("product_id").alias("products_sold"),
                 F.sum("_n").alias("sales"), _money_sum("_rev").alias("revenue"),
                 _money_sum("_profit").alias("profit"))
            .select("year", "supplier_country", "suppliers", "products_sold", "sales",
                    "revenue", "profit"))


SUPPLIER_COUNTRY_REVENUE_SQL = _S + """
SELECT year(s.sale_date) AS year, u.supplier_country, count(DISTINCT u.supplier_id) AS suppliers,
       count(DISTINCT s.product_id) AS products_sold, count(*) AS sales,
       sum(s.total_amount) AS revenue, sum(s.profit_margin) AS profit
FROM sales s JOIN dim_product p ON s.product_id = p.product_id
LEFT JOIN dim_supplier u ON p.supplier_id = u.supplier_id
GROUP BY 1, 2
"""

STORE_OPENING_COHORT_REVENUE_SQL = f"""
{DISTINCT_INPUTS_SQL},
per_store AS (
  SELECT year(t.opening_date) AS y, t.store_id, count(s.sale_id) AS n, coalesce(sum(s.total_amount), 0) AS amount
  FROM dim_store t LEFT JOIN sales s ON s.store_id = t.store_id GROUP BY 1, 2),
years AS (SELECT y, count(*) AS stores, sum(n) AS sales, sum(amount) AS revenue FROM per_store GROUP BY 1),
pairs AS (
  SELECT a.*, (SELECT count(*) FROM per_store b WHERE b.y < a.y) AS older_stores,
    (SELECT sum(amount) FROM per_store b WHERE b.y < a.y) AS older_revenue
  FROM years a)
SELECT CAST(y AS INTEGER) AS opening_year, stores, CAST(sales AS BIGINT) AS sales, revenue,
  {sql_half_up_ratio("revenue", "stores")} AS revenue_per_store, older_stores,
  {sql_half_up_ratio("older_revenue", "older_stores")} AS older_revenue_per_store,
  {sql_half_up_ratio("revenue * older_stores - older_revenue * stores", "older_revenue * stores", 100, 2, 2)}
    AS difference_pct
FROM pairs
"""
