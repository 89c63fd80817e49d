"""Set-based integrity checks and load-time fixes.

A database enforces keys, NOT NULL and enums row by row on insert.  On
Parquet they become jobs: each check scans its table once and returns a
DataFrame of violations, so a load can be validated before anything is
written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.calendar import ntz
from starledger.functions.ranking import global_rank
from starledger.operators.cleaning import drop_copies, fill_sale_measures
from starledger.sources.schemas import (AUDIT_COLUMNS, DEFAULTS, ENUM_DOMAINS, FOREIGN_KEYS,
                                        MAX_LENGTHS, PRIMARY_KEYS, RAW_SCHEMAS,
                                        REQUIRED_COLUMNS)

UNIQUE_KEYS = tuple(PRIMARY_KEYS.items()) + (("dim_sales_rep", "rep_email"),)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(df: DataFrame, table: str, counts: Mapping[str, Column],
                    name_col: str, value_col: str) -> DataFrame:
    """One pass of conditional counts, returned as (table, column, count) rows."""
    agg = df.agg(*[c.alias(f"_{i}") for i, c in enumerate(counts.values())])
    rows = F.array(*[F.struct(F.lit(col).alias(name_col), F.col(f"_{i}").alias(value_col))
                     for i, col in enumerate(counts)])
    return (agg.select(F.explode(rows).alias("_r"))
            .select(F.lit(table).alias("table_name"), f"_r.{name_col}", f"_r.{value_col}")
            .where(F.col(value_col) > 0))


def check_not_null(tables: Mapping[str, DataFrame],
                   required: Mapping[str, tuple] = REQUIRED_COLUMNS) -> DataFrame:
    """``table_name, column_name, null_rows`` for required columns holding NULLs."""
    return _union_all([
        _unpivot_counts(tables[t], t, {c: F.count_if(F.col(c).isNull()) for c in cols},
                        "column_name", "null_rows")
        for t, cols in required.items() if t in tables])


def check_unique(tables: Mapping[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """``table_name, key_column, key_value, occurrences`` for repeated keys."""
    parts = []
    for t, k in keys:
        if t not in tables:
            continue
        parts.append(tables[t].where(F.col(k).isNotNull()).groupBy(k)
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"),
                             F.col(k).cast("string").alias("key_value"), "occurrences"))
    return _union_all(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame], foreign_keys=FOREIGN_KEYS,
                       days: int = 1827) -> DataFrame:
    """``fk_name, key_value, child_rows`` for references that name no parent.

    NULL references pass.  ``fact_sales.date_id`` must lie in 1..``days``.
    """
    parts = []
    for (child, col), (parent, pcol) in foreign_keys.items():
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pcol).alias(col)).distinct()
        # counted first: a key with very many rows meets the join as one
        counts = (tables[child].where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("child_rows")))
        parts.append(counts.join(keys, col, "left_anti")
                     .select(F.lit(f"{child}.{col}").alias("fk_name"),
                             F.col(col).cast("bigint").alias("key_value"), "child_rows"))
    if "fact_sales" in tables:
        d = F.col("date_id")
        parts.append(tables["fact_sales"].where(d.isNotNull() & ~d.between(1, days))
                     .groupBy("date_id").agg(F.count(F.lit(1)).alias("child_rows"))
                     .select(F.lit("fact_sales.date_id").alias("fk_name"),
                             d.cast("bigint").alias("key_value"), "child_rows"))
    return _union_all(parts)


def domain_violations(table: str, df: DataFrame) -> dict[str, Column]:
    """Per column, a boolean that is true on a violating row."""
    checks: dict[str, Column] = {}
    for (t, c), domain in ENUM_DOMAINS.items():
        if t == table and c in df.columns:
            checks[c] = F.col(c).isNotNull() & ~F.col(c).isin(*domain)
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        if c in df.columns:
            prev = checks.get(c, F.lit(False))
            checks[c] = prev | F.coalesce(F.char_length(c) > limit, F.lit(False))
    declared = RAW_SCHEMAS.get(table)
    if declared is not None:
        for field in declared.fields:
            if isinstance(field.dataType, T.DecimalType) and field.name in df.columns:
                c = field.name
                fits = F.col(c).try_cast(field.dataType).isNotNull()
                prev = checks.get(c, F.lit(False))
                checks[c] = prev | (F.col(c).isNotNull() & ~fits)
    return checks


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, violations`` for enum, length and precision breaks."""
    parts = []
    for t, df in tables.items():
        checks = domain_violations(t, df)
        if checks:
            parts.append(_unpivot_counts(df, t, {c: F.count_if(v) for c, v in checks.items()},
                                         "column_name", "violations"))
    return _union_all(parts)


def derive_profit(fact_sales: DataFrame) -> DataFrame:
    """``sale_id, profit_margin, stored_matches`` per distinct sale."""
    derived = (F.col("total_amount") - F.col("cost_of_goods")).cast("decimal(12,2)")
    return (drop_copies(fact_sales, "sale_id")
            .select("sale_id", derived.alias("profit_margin"),
                    (F.col("profit_margin") == derived).alias("stored_matches")))


def conform_types(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast loosely typed columns to ``declared`` types.

    Decimals are rounded half up to their scale first; integers must be
    whole.  A value that does not parse or does not fit becomes NULL.
    """
    cols = []
    for field in declared.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, T.DecimalType):
            src = c.try_cast("decimal(38,10)")
            out = F.round(src, t.scale).try_cast(t)
        elif isinstance(t, (T.LongType, T.IntegerType)):
            src = c.try_cast("decimal(38,10)")
            out = F.when(src == F.floor(src), src).try_cast(t)
        else:
            out = c.try_cast(t)
        cols.append(out.alias(field.name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, table: str, load_ts) -> DataFrame:
    """Add columns the source omitted with their declared defaults.

    Columns that are present keep their values, explicit NULLs included;
    omitted audit stamps become ``load_ts``.
    """
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    additions = {}
    for col, value in DEFAULTS.get(table, {}).items():
        if col not in df.columns:
            lit = F.lit(Decimal(value)) if isinstance(value, str) and isinstance(
                declared[col], T.DecimalType) else F.lit(value)
            additions[col] = lit.cast(declared[col])
    for col in AUDIT_COLUMNS:
        if col in declared and col not in df.columns:
            additions[col] = ntz(load_ts if isinstance(load_ts, dt.datetime)
                                 else dt.datetime.fromisoformat(str(load_ts)))
    return df.withColumns(additions) if additions else df


def assign_surrogate_keys(df: DataFrame, key: str, order: list[Column], start: int = 1,
                          out_col: str = "seq") -> DataFrame:
    """Number distinct ``key`` values by ``order`` from ``start`` without gaps.

    ``order`` must end in ``key`` so the numbering does not depend on how the
    input is split or ordered.
    """
    ranked = global_rank(drop_copies(df, key), order, "_rank")
    return ranked.withColumn(out_col, (F.col("_rank") + (start - 1)).cast("bigint")).drop("_rank")


SALE_RULES = ("unknown_product", "unknown_customer", "unknown_store", "unknown_rep",
              "bad_date", "bad_quantity", "amount_mismatch")


def classify_sales(fact_sales: DataFrame, products: DataFrame, customers: DataFrame,
                   stores: DataFrame, reps: DataFrame, days: int = 1827,
                   max_quantity: int = 50) -> DataFrame:
    """Distinct sales with ``reason``: the first rule each breaks, NULL if valid."""
    df = drop_copies(fact_sales, "sale_id")
    for key, dim, flag in (("product_id", products, "_p"), ("customer_id", customers, "_c"),
                           ("store_id", stores, "_s"), ("sales_rep_id", reps, "_r")):
        df = df.join(dim.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")
    disc = F.coalesce(F.col("discount_amount"), F.lit(Decimal("0.00")))
    expected = (F.col("unit_price") - disc) * F.col("quantity_sold")
    mismatch = F.coalesce((F.col("total_amount") != expected) | (F.col("cost_of_goods") < 0),
                          F.lit(True))
    q = F.col("quantity_sold")
    reason = (F.when(F.col("_p").isNull(), "unknown_product")
              .when(F.col("_c").isNull(), "unknown_customer")
              .when(F.col("_s").isNull(), "unknown_store")
              .when(F.col("_r").isNull(), "unknown_rep")
              .when(~F.coalesce(F.col("date_id").between(1, days), F.lit(False)), "bad_date")
              .when(~F.coalesce(q.between(1, max_quantity), F.lit(False)), "bad_quantity")
              .when(mismatch, "amount_mismatch"))
    return df.withColumn("reason", reason).drop("_p", "_c", "_s", "_r")


def quarantine_invalid_sales(fact_sales: DataFrame, products: DataFrame, customers: DataFrame,
                             stores: DataFrame, reps: DataFrame,
                             days: int = 1827) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: clean sales, and ``sale_id, reason`` of the rest."""
    return split_classified(classify_sales(fact_sales, products, customers, stores, reps, days))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Divide the rows of :func:`classify_sales` into valid and quarantined ones."""
    valid = fill_sale_measures(classified.where(F.col("reason").isNull()).drop("reason"))
    quarantined = classified.where(F.col("reason").isNotNull()).select("sale_id", "reason")
    return valid, quarantined


def sale_copies(fact_sales: DataFrame) -> DataFrame:
    """``sale_id, copies``: how many raw rows carried each sale."""
    return fact_sales.groupBy("sale_id").agg(F.count(F.lit(1)).alias("copies"))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS null_rows FROM {t} "
    f"WHERE {c} IS NULL HAVING count(*) > 0"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols])

CHECK_UNIQUE_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in UNIQUE_KEYS])

CHECK_FOREIGN_KEYS_SQL = _union_sql([
    f"SELECT '{c}.{col}' AS fk_name, {col} AS key_value, count(*) AS child_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {col}"
    for (c, col), (p, pc) in FOREIGN_KEYS.items()] + [
    "SELECT 'fact_sales.date_id', date_id, count(*) FROM fact_sales "
    "WHERE date_id IS NOT NULL AND date_id NOT BETWEEN 1 AND 1827 GROUP BY date_id"])


def _domain_sql() -> str:
    parts = []
    tables = ("dim_supplier", "dim_product", "dim_store", "dim_sales_rep", "dim_customer")
    for t in tables:
        cols: dict[str, list[str]] = {}
        for (tt, c), domain in ENUM_DOMAINS.items():
            if tt == t:
                values = ", ".join(f"'{v}'" for v in domain)
                cols.setdefault(c, []).append(f"{c} NOT IN ({values})")
        for c, n in MAX_LENGTHS.get(t, {}).items():
            cols.setdefault(c, []).append(f"length({c}) > {n}")
        for c, conds in cols.items():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS violations "
                         f"FROM {t} WHERE coalesce({' OR '.join(conds)}, false) HAVING count(*) > 0")
    return _union_sql(parts)


CHECK_DOMAINS_SQL = _domain_sql()

DERIVE_PROFIT_SQL = """
SELECT sale_id, total_amount - cost_of_goods AS profit_margin,
       profit_margin = total_amount - cost_of_goods AS stored_matches
FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales)
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT sale_id, row_number() OVER (ORDER BY created_at NULLS FIRST, sale_id) AS seq
FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales)
"""

QUARANTINE_INVALID_SALES_SQL = """
SELECT sale_id, reason FROM (
  SELECT sale_id,
         CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
                   OR product_id IS NULL THEN 'unknown_product'
              WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
                   OR customer_id IS NULL THEN 'unknown_customer'
              WHEN store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
                   OR store_id IS NULL THEN 'unknown_store'
              WHEN sales_rep_id NOT IN (SELECT sales_rep_id FROM dim_sales_rep WHERE sales_rep_id IS NOT NULL)
                   OR sales_rep_id IS NULL THEN 'unknown_rep'
              WHEN coalesce(date_id NOT BETWEEN 1 AND 1827, true) THEN 'bad_date'
              WHEN coalesce(quantity_sold NOT BETWEEN 1 AND 50, true) THEN 'bad_quantity'
              WHEN coalesce(total_amount <> (unit_price - coalesce(discount_amount, 0)) * quantity_sold
                            OR cost_of_goods < 0, true) THEN 'amount_mismatch'
         END AS reason
  FROM (SELECT DISTINCT ON (sale_id) * FROM fact_sales))
WHERE reason IS NOT NULL
"""

DEDUPE_SALES_SQL = "SELECT sale_id, count(*) AS copies FROM fact_sales GROUP BY sale_id"
