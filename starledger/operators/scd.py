"""Applying a customer change feed: merge (upsert) and dated history (SCD2).

The feed carries the full new state of a customer.  Both jobs compare the
nine business columns null-safely and exactly (case and blanks count), so
applying the same feed twice gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.cleaning import drop_copies
from starledger.sources.schemas import CUSTOMER_BUSINESS_COLUMNS

BUSINESS = CUSTOMER_BUSINESS_COLUMNS


def _same(left: str, right: str, cols=BUSINESS) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per customer, the change with the latest ``changed_at`` (ties: larger
    ``update_id``), copies counted once."""
    state = F.struct(*[F.col(c) for c in BUSINESS], F.col("changed_at"))
    return (drop_copies(updates, "update_id").groupBy("customer_id")
            .agg(F.max_by(state, F.struct("changed_at", "update_id")).alias("_w"))
            .select("customer_id", "_w.*"))


def upsert_customers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into the customer table.

    Changed customers take the winning change's values and ``updated_at``
    becomes its ``changed_at``; new customers are inserted with both stamps
    at ``changed_at``; everyone else is unchanged.
    """
    win = latest_changes(updates).alias("u")
    cur = current.alias("c")
    joined = cur.join(win, F.col("c.customer_id") == F.col("u.customer_id"), "full")
    exists = F.col("c.customer_id").isNotNull()
    has_update = F.col("u.customer_id").isNotNull()
    changed = exists & has_update & ~_same("c", "u")
    take_new = ~exists | changed
    cols = [F.coalesce(F.col("c.customer_id"), F.col("u.customer_id")).alias("customer_id")]
    for c in BUSINESS:
        cols.append(F.when(take_new, F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    cols.append(F.when(exists, F.col("c.created_at")).otherwise(F.col("u.changed_at"))
                .alias("created_at"))
    cols.append(F.when(take_new, F.col("u.changed_at")).otherwise(F.col("c.updated_at"))
                .alias("updated_at"))
    return joined.select(*cols)


def customer_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Dated versions of every customer (type 2 slowly changing dimension).

    Version 1 is the table row from its ``created_at``; changes apply in
    ``(changed_at, update_id)`` order and open a new version only when they
    differ from the open one.  Changes at or before version 1's start are
    ignored; if that is NULL, every change is later.  A customer absent from
    the table starts at its first change.
    """
    base = current.select("customer_id", *BUSINESS, F.col("created_at").alias("_ts"),
                          F.lit(-1).cast("bigint").alias("_uid"), F.lit(0).alias("_feed"))
    feed = drop_copies(updates, "update_id").select(
        "customer_id", *BUSINESS, F.col("changed_at").alias("_ts"),
        F.col("update_id").alias("_uid"), F.lit(1).alias("_feed"))
    # one customer's own change log: its length is the number of changes
    w = Window.partitionBy("customer_id").orderBy("_feed", "_ts", "_uid")
    origin = F.col("_origin")
    rows = (base.unionByName(feed)
            .withColumns({"_place": F.row_number().over(w), "_origin": F.first("_ts").over(w)})
            .where((F.col("_place") == 1) | origin.isNull() | (F.col("_ts") > origin)))
    prev = [F.lag(c).over(w).alias(f"_p_{c}") for c in BUSINESS]
    staged = rows.select("*", F.row_number().over(w).alias("_n"), *prev)
    same_as_prev = reduce(lambda a, b: a & b,
                          [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in BUSINESS])
    versions = staged.where((F.col("_n") == 1) | ~same_as_prev)
    vw = Window.partitionBy("customer_id").orderBy("_feed", "_ts", "_uid")
    return versions.select(
        "customer_id",
        F.row_number().over(vw).cast("int").alias("version"),
        F.col("_ts").alias("valid_from"),
        F.lead("_ts").over(vw).alias("valid_to"),
        F.lead("_ts").over(vw).isNull().alias("is_current"),
        *BUSINESS)


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _same_sql(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in BUSINESS)


UPSERT_CUSTOMERS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (update_id) * FROM customer_updates),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                                  ORDER BY changed_at DESC, update_id DESC) AS rn
                     FROM u) WHERE rn = 1),
j AS (SELECT c.customer_id AS c_id, w.customer_id AS w_id, c.created_at AS c_created,
             c.updated_at AS c_updated, w.changed_at,
             (c.customer_id IS NULL OR (w.customer_id IS NOT NULL AND NOT ({_same_sql('c', 'w')})))
               AS take_new,
             {', '.join(f'c.{x} AS c_{x}, w.{x} AS w_{x}' for x in BUSINESS)}
      FROM dim_customer c FULL JOIN w ON c.customer_id = w.customer_id)
SELECT coalesce(c_id, w_id) AS customer_id,
       {', '.join(f'CASE WHEN take_new THEN w_{x} ELSE c_{x} END AS {x}' for x in BUSINESS)},
       CASE WHEN c_id IS NOT NULL THEN c_created ELSE changed_at END AS created_at,
       CASE WHEN take_new THEN changed_at ELSE c_updated END AS updated_at
FROM j
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH u AS (SELECT DISTINCT ON (update_id) * FROM customer_updates),
base AS (SELECT customer_id, {', '.join(BUSINESS)}, created_at AS ts, -1 AS uid FROM dim_customer),
starts AS (SELECT customer_id, ts AS origin, uid AS first_uid FROM base
           UNION ALL
           SELECT customer_id, min(changed_at), arg_min(update_id, (changed_at, update_id)) FROM u
           WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
           GROUP BY customer_id),
feed AS (SELECT u.customer_id, {', '.join('u.' + c for c in BUSINESS)}, u.changed_at AS ts,
                u.update_id AS uid
         FROM u JOIN starts s ON u.customer_id = s.customer_id
         WHERE s.origin IS NULL OR u.changed_at > s.origin OR u.update_id = s.first_uid),
al AS (SELECT * FROM base UNION ALL SELECT * FROM feed),
lg AS (SELECT *, row_number() OVER w AS rn,
              {', '.join(f'lag({c}) OVER w AS p_{c}' for c in BUSINESS)}
       FROM al WINDOW w AS (PARTITION BY customer_id ORDER BY ts NULLS FIRST, uid)),
v AS (SELECT * FROM lg
      WHERE rn = 1 OR NOT ({' AND '.join(f'{c} IS NOT DISTINCT FROM p_{c}' for c in BUSINESS)}))
SELECT customer_id, CAST(row_number() OVER w2 AS INTEGER) AS version, ts AS valid_from,
       lead(ts) OVER w2 AS valid_to, lead(ts) OVER w2 IS NULL AS is_current,
       {', '.join(BUSINESS)}
FROM v WINDOW w2 AS (PARTITION BY customer_id ORDER BY ts NULLS FIRST, uid)
"""
