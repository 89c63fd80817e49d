"""The sales warehouse: validate raw tables, write them, read them back.

``validate_warehouse`` turns the raw tables into seven warehouse tables plus a
quarantine of rejected rows, each with the first rule it broke.  It is lazy;
``load_warehouse`` writes the result (parents before children) and reports
loaded and rejected counts from what was written.  Analyses take a
:class:`Warehouse`, which is either the validated raw data (lazy) or the
written tables.

Rules applied on load:

* sales keep one row per ``sale_id``; a NULL discount is 0.00 and a NULL
  profit is total minus cost;
* ``customer_type``, ``customer_tier`` and ``performance_tier`` are trimmed and
  matched to their domain ignoring case, and stored in canonical spelling;
* a row is rejected when a required column is NULL, a string is longer than
  declared, an enum value is outside its domain, a rep's email repeats the
  email of a rep with a lower id, or a non-null parent key names no loaded
  parent (rep managers must be reps that pass the other checks; a sale's
  ``date_id`` must name a calendar day).
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import (CALENDAR_END, CALENDAR_START,
                                           calendar_dimension, date_id_of)
from starledger.operators.cleaning import drop_copies, fill_sale_measures
from starledger.session import checkpoint_dir
from starledger.sources.raw import RawTables
from starledger.sources.schemas import (DIM_DATE_SCHEMA, ENUM_DOMAINS, MAX_LENGTHS, NORMALISED_ENUMS,
                                        PRIMARY_KEYS, RAW_SCHEMAS, REQUIRED_COLUMNS,
                                        WAREHOUSE_TABLES)

REASON = "_reason"

# Dimensions whose size does not grow with the data; one file each is enough.
FIXED_SIZE_TABLES = ("dim_supplier", "dim_product", "dim_store", "dim_sales_rep")


def canonical_enum(col: Column, domain) -> Column:
    """Trimmed, case-insensitive match to ``domain``; NULL when nothing matches."""
    key = F.upper(F.trim(col))
    expr = F.lit(None).cast("string")
    for value in reversed(domain):
        expr = F.when(key == value.upper(), F.lit(value)).otherwise(expr)
    return expr


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or NULL when all pass."""
    expr = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        expr = F.when(failed, F.lit(label)).otherwise(expr)
    return expr


def _column_checks(table: str, df: DataFrame) -> list[tuple[Column, str]]:
    checks = [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED_COLUMNS.get(table, ())]
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        checks.append((F.coalesce(F.char_length(c) > limit, F.lit(False)), f"too_long_{c}"))
    for (t, c), domain in ENUM_DOMAINS.items():
        if t == table:
            checks.append((F.col(c).isNotNull() & ~F.col(c).isin(*domain), f"bad_enum_{c}"))
    return checks


def _normalise(table: str, df: DataFrame) -> DataFrame:
    """Canonical spelling for enums that are matched ignoring case and blanks."""
    for t, c in NORMALISED_ENUMS:
        if t == table:
            canon = canonical_enum(F.col(c), ENUM_DOMAINS[(t, c)])
            df = df.withColumn(c, F.when(canon.isNotNull(), canon).otherwise(F.col(c)))
    return df


def _parent_flag(child: DataFrame, fk: str, parent_keys: DataFrame, pk: str,
                 flag: str) -> DataFrame:
    """Left join that marks whether ``child.fk`` names a parent key."""
    marks = parent_keys.select(F.col(pk).alias(fk)).withColumn(flag, F.lit(True))
    return child.join(marks, fk, "left")


def _orphan(fk: str, flag: str) -> Column:
    return F.col(fk).isNotNull() & F.col(flag).isNull()


@dataclass
class Validated:
    """A table with a ``_reason`` column: NULL for accepted rows."""

    table: str
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.col(REASON).isNull()).drop(REASON)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where(F.col(REASON).isNotNull())


def _validate_plain(table: str, df: DataFrame) -> Validated:
    df = _normalise(table, df)
    return Validated(table, df.withColumn(REASON, _first_failure(_column_checks(table, df))))


def validate_products(products: DataFrame, suppliers: DataFrame) -> Validated:
    cols = products.columns
    df = _parent_flag(products, "supplier_id", suppliers, "supplier_id", "_supplier_ok")
    checks = _column_checks("dim_product", df) + [
        (_orphan("supplier_id", "_supplier_ok"), "unknown_supplier")]
    return Validated("dim_product", df.select(*cols, _first_failure(checks).alias(REASON)))


def validate_reps(reps: DataFrame) -> Validated:
    cols = reps.columns
    reps = _normalise("dim_sales_rep", reps)
    first_owner = (reps.where(F.col("rep_email").isNotNull())
                   .groupBy("rep_email").agg(F.min("sales_rep_id").alias("_email_owner")))
    df = reps.join(first_owner, "rep_email", "left")
    own_checks = _column_checks("dim_sales_rep", df) + [
        (F.coalesce(F.col("_email_owner") < F.col("sales_rep_id"), F.lit(False)),
         "duplicate_email")]
    staged = df.withColumn("_own_reason", _first_failure(own_checks))
    passing = staged.where(F.col("_own_reason").isNull()).select("sales_rep_id")
    staged = _parent_flag(staged, "manager_id", passing, "sales_rep_id", "_manager_ok")
    reason = F.coalesce(F.col("_own_reason"),
                        F.when(_orphan("manager_id", "_manager_ok"), F.lit("unknown_manager")))
    return Validated("dim_sales_rep", staged.select(*cols, reason.alias(REASON)))


def validate_sales(fact_sales: DataFrame, products: DataFrame, stores: DataFrame, reps: DataFrame,
                   unknown_customers: DataFrame, days: int) -> Validated:
    """Delivered sales, copies included, filled and with the first broken rule of each.

    Customers grow with the sales, so their keys are not joined to all of them:
    ``unknown_customers`` lists only the ids that name no customer.
    """
    cols = fact_sales.columns
    df = fill_sale_measures(fact_sales)
    df = _parent_flag(df, "product_id", products, "product_id", "_product_ok")
    df = _parent_flag(df, "store_id", stores, "store_id", "_store_ok")
    df = _parent_flag(df, "sales_rep_id", reps, "sales_rep_id", "_rep_ok")
    df = _parent_flag(df, "customer_id", unknown_customers, "customer_id", "_no_customer")
    checks = _column_checks("fact_sales", df) + [
        (_orphan("product_id", "_product_ok"), "unknown_product"),
        (F.col("_no_customer").isNotNull(), "unknown_customer"),
        (_orphan("store_id", "_store_ok"), "unknown_store"),
        (_orphan("sales_rep_id", "_rep_ok"), "unknown_rep"),
        (F.col("date_id").isNotNull() & ~F.col("date_id").between(1, days), "unknown_date"),
    ]
    return Validated("fact_sales", df.select(*cols, _first_failure(checks).alias(REASON)))


def _place() -> Column:
    """Where a delivered sale is stored: the day of an accepted one, 0 for the quarantine."""
    return F.when(F.col(REASON).isNull(), F.col("date_id")).otherwise(F.lit(0))


def contested_sales(delivered: DataFrame) -> DataFrame:
    """``sale_id, _kept_place`` of sales whose copies belong to different places.

    An accepted copy goes before a rejected one, and a later day before an earlier one.
    """
    return (delivered.groupBy("sale_id")
            .agg(F.max(_place()).alias("_kept_place"), F.min(_place()).alias("_other"))
            .where(F.col("_kept_place") != F.col("_other")).drop("_other"))


@dataclass
class ValidatedWarehouse:
    """Validated dimensions, and the sales to be checked against them once they are written."""

    tables: dict[str, Validated]
    dim_date: DataFrame
    fact_sales: DataFrame
    days: int


def validate_warehouse(raw: RawTables, start=CALENDAR_START, end=CALENDAR_END,
                       fiscal_start_month: int = 4) -> ValidatedWarehouse:
    """Lazily validate the raw dimensions into warehouse tables and rejects."""
    suppliers = _validate_plain("dim_supplier", raw.dim_supplier)
    products = validate_products(raw.dim_product, suppliers.accepted)
    customers = _validate_plain("dim_customer", raw.dim_customer)
    stores = _validate_plain("dim_store", raw.dim_store)
    reps = validate_reps(raw.dim_sales_rep)
    dim_date = calendar_dimension(raw.spark, start, end, fiscal_start_month,
                                  holidays=raw.holiday_dates)
    tables = {v.table: v for v in (suppliers, products, customers, stores, reps)}
    return ValidatedWarehouse(tables, dim_date, raw.fact_sales, date_id_of(end, start))


class Warehouse:
    """The seven warehouse tables as DataFrames.

    ``sales(first_id, last_id)`` restricts the fact table to a ``date_id``
    range; on the stored tables the range reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], location: str | None = None,
                 start=CALENDAR_START):
        self.spark = spark
        self.tables = tables
        self.start = start
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def sales(self, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
        if first_id is None and last_id is None:
            return self.tables["fact_sales"]
        return self.tables["fact_sales"].where(_id_range(first_id, last_id))

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "Warehouse":
        """The written tables, read with their declared schemas (no footer inference)."""
        def schema(name):
            return DIM_DATE_SCHEMA if name == "dim_date" else RAW_SCHEMAS[name]
        tables = {name: spark.read.schema(schema(name)).parquet(f"{location}/{name}")
                  for name in WAREHOUSE_TABLES}
        return cls(spark, tables, location)


RAW_INPUTS = ("dim_supplier", "dim_product", "dim_store", "dim_sales_rep", "holiday_dates",
              "dim_customer", "fact_sales")


def raw_fingerprint(spark: SparkSession, location: str, names=RAW_INPUTS) -> str:
    """A short hash of what a load depends on.

    These are the paths, sizes and modification times of all files below each
    raw table, and the rules that rows are validated by.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{location}/{name}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    rules = [REQUIRED_COLUMNS, ENUM_DOMAINS, MAX_LENGTHS, CALENDAR_START, CALENDAR_END,
             {name: RAW_SCHEMAS[name].json() for name in names}]
    return hashlib.sha1("|".join(sorted(parts) + [repr(rules)]).encode()).hexdigest()[:16]


def _complete_load(spark: SparkSession, prefix: str) -> str | None:
    """The folder of a finished load whose name starts with ``prefix``, if there is one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}-*/_LOADED/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return min((s.getPath().getParent().getParent().toString() for s in found or []), default=None)


def open_warehouse(spark: SparkSession, raw_location: str, base: str | None = None) -> "Warehouse":
    """The warehouse for ``raw_location``, loading it once into shared storage.

    The stored copy lives under ``base`` (default: the shared checkpoint
    folder).  Its name starts with the fingerprint of the inputs and rules, so
    a change of either gets a fresh load.  Every load writes to a folder of its
    own and is marked when complete; sessions that load at the same time do not
    touch each other's tables, and readers only see complete ones.
    """
    prefix = f"{(base or checkpoint_dir(spark)).rstrip('/')}/warehouse-{raw_fingerprint(spark, raw_location)}"
    location = _complete_load(spark, prefix)
    if location is None:
        location = f"{prefix}-{uuid.uuid4().hex[:12]}"
        write_warehouse(validate_warehouse(RawTables(spark, raw_location)), location)
        spark.createDataFrame([(raw_location,)], "raw string").coalesce(1).write.parquet(
            f"{location}/_LOADED")
    return Warehouse.read(spark, location)


def _id_range(first_id, last_id) -> Column:
    cond = F.lit(True)
    if first_id is not None:
        cond = cond & (F.col("date_id") >= first_id)
    if last_id is not None:
        cond = cond & (F.col("date_id") <= last_id)
    return cond


def _key_of(table: str) -> Column:
    if table in PRIMARY_KEYS:
        return F.col(PRIMARY_KEYS[table]).cast("bigint")
    return F.lit(None).cast("bigint")


def _write_quarantine(name: str, rejected: DataFrame, location: str) -> None:
    rejected.select(
        F.lit(name).alias("table_name"), _key_of(name).alias("row_key"),
        F.col(REASON).alias("reason"),
        F.to_json(F.struct(*[c for c in RAW_SCHEMAS[name].names])).alias("row")
    ).write.mode("overwrite").parquet(f"{location}/_quarantine/{name}")


def _write_sales(fact_sales: DataFrame, days: int, location: str) -> None:
    """Check the sales against the written dimensions and store each once.

    Whole rows are shuffled a single time, into the date ranges of the stored
    files.  What has to be known of all sales before is found from their keys
    alone and written down, so that the planner knows how short these lists are.
    """
    spark = fact_sales.sparkSession

    def keys(table: str) -> DataFrame:
        return spark.read.parquet(f"{location}/{table}").select(PRIMARY_KEYS[table])

    def listed(df: DataFrame, label: str) -> DataFrame:
        folder = f"{location}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    unknown = listed(fact_sales.select("customer_id").distinct()
                     .join(keys("dim_customer"), "customer_id", "left_anti")
                     .where(F.col("customer_id").isNotNull()), "unknown_customers")
    delivered = validate_sales(fact_sales, keys("dim_product"), keys("dim_store"),
                               keys("dim_sales_rep"), unknown, days).rows
    contested = listed(contested_sales(delivered), "contested_sales")
    placed = Validated("fact_sales", delivered.join(contested, "sale_id", "left")
                       .where(F.col("_kept_place").isNull() | (F.col("_kept_place") == _place()))
                       .select(delivered.columns))
    # files hold disjoint date ranges, so date filters skip whole files; copies
    # of a sale share its day by now and meet in one range
    (placed.accepted.repartitionByRange(F.col("date_id"), F.col("sale_id"))
     .dropDuplicates(["date_id", "sale_id"])
     .sortWithinPartitions("date_id", "product_id")
     .write.mode("overwrite").parquet(f"{location}/fact_sales"))
    _write_quarantine("fact_sales", drop_copies(placed.rejected, "sale_id"), location)


def write_warehouse(vw: ValidatedWarehouse, location: str) -> None:
    """Write the seven tables and the quarantine, parents before children.

    Every write replaces its target, so a rerun after a failure ends with the
    same tables.
    """
    for name in WAREHOUSE_TABLES:
        if name == "dim_date":
            vw.dim_date.coalesce(1).write.mode("overwrite").parquet(f"{location}/dim_date")
            continue
        if name == "fact_sales":
            _write_sales(vw.fact_sales, vw.days, location)
            continue
        v = vw.tables[name]
        accepted, rejected = v.accepted, v.rejected
        if name in FIXED_SIZE_TABLES:
            # small tables: validating them twice is cheaper than staging
            accepted, rejected = accepted.coalesce(1), rejected.coalesce(1)
        else:
            # one validation pass feeds both the table and its quarantine
            staged = f"{location}/_staging/{name}"
            v.rows.write.mode("overwrite").parquet(staged)
            stored = Validated(name, v.rows.sparkSession.read.parquet(staged))
            accepted, rejected = stored.accepted, stored.rejected
        accepted.write.mode("overwrite").parquet(f"{location}/{name}")
        _write_quarantine(name, rejected, location)


def load_report(spark: SparkSession, location: str) -> DataFrame:
    """``table_name, loaded_rows, rejected_rows`` from the written tables."""
    parts = []
    for i, name in enumerate(WAREHOUSE_TABLES):
        loaded = spark.read.parquet(f"{location}/{name}").select(
            F.lit(i).alias("_pos"), F.lit(name).alias("table_name"),
            F.lit(1).alias("_loaded"), F.lit(0).alias("_rejected"))
        parts.append(loaded)
        if name != "dim_date":
            parts.append(spark.read.parquet(f"{location}/_quarantine/{name}").select(
                F.lit(i).alias("_pos"), F.lit(name).alias("table_name"),
                F.lit(0).alias("_loaded"), F.lit(1).alias("_rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("_pos", "table_name")
            .agg(F.sum("_loaded").cast("bigint").alias("loaded_rows"),
                 F.sum("_rejected").cast("bigint").alias("rejected_rows"))
            .orderBy("_pos").drop("_pos"))


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Audit: ``table_name, records`` for the seven tables, in load order."""
    parts = [wh.tables[name].agg(F.count(F.lit(1)).alias("records"))
             .select(F.lit(i).alias("_pos"), F.lit(name).alias("table_name"), "records")
             for i, name in enumerate(WAREHOUSE_TABLES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def new_warehouse_location(spark: SparkSession, base: str | None = None) -> str:
    """A fresh folder for one load under ``base`` or the shared checkpoint folder."""
    root = base or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/warehouse-{uuid.uuid4().hex[:12]}"


def load_warehouse(spark: SparkSession, raw_location: str, location: str | None = None,
                   start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Create, validate and write the warehouse, then report per table.

    Returns ``table_name, loaded_rows, rejected_rows``; repeated sale copies
    are removed, not counted as rejected.
    """
    location = location or new_warehouse_location(spark)
    vw = validate_warehouse(RawTables(spark, raw_location), start, end)
    write_warehouse(vw, location)
    return load_report(spark, location)


def sales_summary_view(wh: Warehouse, view_name: str = "v_sales_summary") -> DataFrame:
    """Each sale with product, customer, store, date and rep labels; registered
    as a temporary view named ``view_name``."""
    s = wh.fact_sales.alias("s")
    df = (s.join(wh.dim_product.alias("p"), "product_id")
          .join(wh.dim_customer.alias("c"), "customer_id")
          .join(wh.dim_store.alias("st"), "store_id")
          .join(F.broadcast(wh.dim_date).alias("d"), "date_id")
          .join(wh.dim_sales_rep.alias("r"), "sales_rep_id")
          .select("s.sale_id", "p.product_name", "p.product_category", "c.customer_name",
                  "c.customer_type", "st.store_name", "st.store_type", "d.full_date",
                  "d.year", "d.month_name", "d.quarter", "r.rep_name", "s.quantity_sold",
                  "s.unit_price", "s.total_amount", "s.profit_margin"))
    df.createOrReplaceTempView(view_name)
    return df


def _sql_len_ok(table: str) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {n}, true)"
                        for c, n in MAX_LENGTHS.get(table, {}).items())


def _sql_required(table: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[table])


def _sql_enum_ok(table: str) -> str:
    parts = []
    for (t, c), domain in ENUM_DOMAINS.items():
        if t == table:
            values = ", ".join(f"'{v}'" for v in domain)
            parts.append(f"({c} IS NULL OR {c} IN ({values}))")
    return " AND ".join(parts) if parts else "true"


def _sql_canon(table: str, col: str) -> str:
    cases = " ".join(f"WHEN '{v.upper()}' THEN '{v}'" for v in ENUM_DOMAINS[(table, col)])
    return f"CASE upper(trim({col})) {cases} ELSE {col} END AS {col}"


# DuckDB text of the validated warehouse (a WITH prefix): wh_supplier,
# wh_product, wh_customer, wh_store, wh_rep, wh_date and wh_sales hold the
# rows load_warehouse accepts.  Reference SQL for tests of the analyses.
VALIDATED_WAREHOUSE_SQL = f"""
WITH wh_supplier AS (
  SELECT * FROM dim_supplier
  WHERE {_sql_required('dim_supplier')} AND {_sql_len_ok('dim_supplier')}),
wh_product AS (
  SELECT * FROM dim_product
  WHERE {_sql_required('dim_product')} AND {_sql_len_ok('dim_product')}
    AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM wh_supplier))),
wh_customer0 AS (
  SELECT * REPLACE ({_sql_canon('dim_customer', 'customer_type')},
                    {_sql_canon('dim_customer', 'customer_tier')})
  FROM dim_customer),
wh_customer AS (
  SELECT * FROM wh_customer0
  WHERE {_sql_required('dim_customer')} AND {_sql_len_ok('dim_customer')}
    AND {_sql_enum_ok('dim_customer')}),
wh_store AS (
  SELECT * FROM dim_store
  WHERE {_sql_required('dim_store')} AND {_sql_len_ok('dim_store')}
    AND {_sql_enum_ok('dim_store')}),
wh_rep0 AS (
  SELECT * REPLACE ({_sql_canon('dim_sales_rep', 'performance_tier')}) FROM dim_sales_rep),
wh_rep1 AS (
  SELECT * FROM wh_rep0 r
  WHERE {_sql_required('dim_sales_rep')} AND {_sql_len_ok('dim_sales_rep')}
    AND {_sql_enum_ok('dim_sales_rep')}
    AND NOT EXISTS (SELECT 1 FROM dim_sales_rep o
                    WHERE o.rep_email = r.rep_email AND o.sales_rep_id < r.sales_rep_id)),
wh_rep AS (
  SELECT * FROM wh_rep1
  WHERE manager_id IS NULL OR manager_id IN (SELECT sales_rep_id FROM wh_rep1)),
wh_date AS (
  SELECT CAST(i + 1 AS BIGINT) AS date_id, d AS full_date,
         CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend,
         d IN (SELECT holiday_date FROM holiday_dates) AS is_holiday,
         CAST(year(d - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
         CAST(((month(d) + 8) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter
  FROM (SELECT i, CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d
        FROM range(1827) t(i))),
wh_sales AS (
  SELECT DISTINCT ON (sale_id) * REPLACE (
           coalesce(discount_amount, 0.00) AS discount_amount,
           coalesce(profit_margin, total_amount - cost_of_goods) AS profit_margin)
  FROM fact_sales
  WHERE {_sql_required('fact_sales')}
    AND product_id IN (SELECT product_id FROM wh_product)
    AND customer_id IN (SELECT customer_id FROM wh_customer)
    AND store_id IN (SELECT store_id FROM wh_store)
    AND sales_rep_id IN (SELECT sales_rep_id FROM wh_rep)
    AND date_id BETWEEN 1 AND 1827)
"""

CALENDAR_DIMENSION_SQL = VALIDATED_WAREHOUSE_SQL + "SELECT * FROM wh_date"

LOAD_WAREHOUSE_SQL = VALIDATED_WAREHOUSE_SQL + """
SELECT 'dim_supplier' AS table_name, (SELECT count(*) FROM wh_supplier) AS loaded_rows,
       (SELECT count(*) FROM dim_supplier) - (SELECT count(*) FROM wh_supplier) AS rejected_rows
UNION ALL SELECT 'dim_date', 1827, 0
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM wh_product),
       (SELECT count(*) FROM dim_product) - (SELECT count(*) FROM wh_product)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM wh_customer),
       (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM wh_customer)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM wh_store),
       (SELECT count(*) FROM dim_store) - (SELECT count(*) FROM wh_store)
UNION ALL SELECT 'dim_sales_rep', (SELECT count(*) FROM wh_rep),
       (SELECT count(*) FROM dim_sales_rep) - (SELECT count(*) FROM wh_rep)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM wh_sales),
       (SELECT count(DISTINCT sale_id) FROM fact_sales) - (SELECT count(*) FROM wh_sales)
"""

TABLE_ROW_COUNTS_SQL = VALIDATED_WAREHOUSE_SQL + """
SELECT 'dim_supplier' AS table_name, (SELECT count(*) FROM wh_supplier) AS records
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM wh_date)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM wh_product)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM wh_customer)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM wh_store)
UNION ALL SELECT 'dim_sales_rep', (SELECT count(*) FROM wh_rep)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM wh_sales)
"""

SALES_SUMMARY_VIEW_SQL = VALIDATED_WAREHOUSE_SQL + """
SELECT s.sale_id, p.product_name, p.product_category, c.customer_name, c.customer_type,
       st.store_name, st.store_type, d.full_date, d.year, d.month_name, d.quarter, r.rep_name,
       s.quantity_sold, s.unit_price, s.total_amount, s.profit_margin
FROM wh_sales s JOIN wh_product p USING (product_id) JOIN wh_customer c USING (customer_id)
JOIN wh_store st USING (store_id) JOIN wh_date d USING (date_id)
JOIN wh_rep r USING (sales_rep_id)
"""


NAMESPACE = "sales_warehouse"
OPTIONAL_DATE_COLUMNS = ("is_weekend", "is_holiday", "fiscal_year", "fiscal_quarter")


def register_warehouse(wh: Warehouse, namespace: str = NAMESPACE) -> None:
    """Name the loaded tables, and the view that joins them, in the catalog.

    The namespace is created if absent.  Its tables are external and point at
    the files of ``wh``; names from an earlier load are pointed there too, and
    no data is touched.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name in WAREHOUSE_TABLES:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.tables[name].schema)
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet "
                  f"LOCATION '{wh.location}/{name}'")
    columns = "s.sale_id, p.product_name, p.product_category, c.customer_name, c.customer_type, " \
              "st.store_name, st.store_type, d.full_date, d.year, d.month_name, d.quarter, " \
              "r.rep_name, s.quantity_sold, s.unit_price, s.total_amount, s.profit_margin"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {namespace}.v_sales_summary AS
        SELECT {columns}
        FROM {namespace}.fact_sales s
        JOIN {namespace}.dim_product p ON s.product_id = p.product_id
        JOIN {namespace}.dim_customer c ON s.customer_id = c.customer_id
        JOIN {namespace}.dim_store st ON s.store_id = st.store_id
        JOIN {namespace}.dim_date d ON s.date_id = d.date_id
        JOIN {namespace}.dim_sales_rep r ON s.sales_rep_id = r.sales_rep_id""")


def describe_warehouse(wh: Warehouse, namespace: str = NAMESPACE) -> DataFrame:
    """Register ``wh`` and return its data dictionary, one row per table and column.

    ``table_name, position, column_name, data_type, required, filled_rows``:
    ``required`` columns may not be NULL, and ``filled_rows`` counts the stored
    rows that have a value.
    """
    register_warehouse(wh, namespace)
    parts = []
    for name in WAREHOUSE_TABLES:
        table = wh.spark.table(f"{namespace}.{name}")
        required = (set(table.columns) - set(OPTIONAL_DATE_COLUMNS) if name == "dim_date"
                    else set(REQUIRED_COLUMNS[name]))
        filled = table.agg(*[F.count(c).alias(c) for c in table.columns])
        rows = F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(f.name in required).alias("required"),
            F.col(f.name).alias("filled_rows")) for i, f in enumerate(table.schema, 1)])
        parts.append(filled.select(F.explode(rows).alias("row")).select("row.*"))
    return reduce(DataFrame.unionByName, parts)
