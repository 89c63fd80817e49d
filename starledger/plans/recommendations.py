"""Product recommendations from what customers with the same products bought.

Two products are alike if many customers who bought one bought the other too.
Baskets are reduced to distinct products first, so that even a customer with a
tenth of all sales has no more than the catalogue, and pairs of products are
counted before the shuffle.  All likeness is computed in whole millionths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.cleaning import spread_by_key
from starledger.staging import stage

MILLION = 1_000_000


def baskets(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each known customer with each known product it bought, once."""
    return (sales.select("customer_id", "product_id").distinct()
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def product_likeness(bought: DataFrame) -> DataFrame:
    """Likeness of every two products that share a customer, in both directions.

    ``likeness`` is customers who bought both, by customers who bought either,
    in millionths, rounded half up.
    """
    # both sides stay as they are, so that they share one shuffle
    both = (bought.alias("one").join(bought.alias("two"), F.expr(
        "one.customer_id = two.customer_id and one.product_id < two.product_id"))
            .groupBy("one.product_id", F.col("two.product_id").alias("other_id"))
            .agg(F.count(F.lit(1)).alias("both")))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    either = F.col("buyers") + F.col("other_buyers") - F.col("both")
    pairs = (both.join(buyers, "product_id")
             .join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
             .withColumn("either", either)
             .withColumn("likeness", F.expr(f"(2 * {MILLION} * both + either) div (2 * either)")))
    return pairs.select("product_id", "other_id", "likeness").unionByName(pairs.select(
        F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "likeness"))


def product_recommendations(bought: DataFrame, products: DataFrame, neighbours: int = 20,
                            limit: int = 5) -> DataFrame:
    """Return up to ``limit`` active products for each customer of ``bought`` that it has not bought.

    A product's neighbours are the ``neighbours`` active products most like it.
    A product scores the sum of its likeness to all products of the customer
    that have it as a neighbour.  Ties go to the smaller product id.

    The neighbours are written down first, so that the planner knows how few
    they are.  Each customer's products are then brought together once; the many
    more products that they suggest are added up and ranked where they arise.
    """
    active = products.where("is_active").select(F.col("product_id").alias("other_id"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("likeness"), "other_id")
    near = (product_likeness(bought).where("likeness > 0").join(active, "other_id", "left_semi")
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)
            .select("product_id", "other_id", "likeness", F.lit(False).alias("owned")))
    # a product also leads to itself, which marks it as owned
    itself = active.select(F.col("other_id").alias("product_id"), "other_id",
                           F.lit(0).cast("long").alias("likeness"), F.lit(True).alias("owned"))
    leads = stage(near.unionByName(itself), "neighbours")
    scores = (spread_by_key(bought, "customer_id").join(leads, "product_id")
              .groupBy("customer_id", F.col("other_id").alias("product_id"))
              .agg(F.sum("likeness").alias("total"), F.max("owned").alias("owned")).where("not owned"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("total"), "product_id")
    return (scores.withColumn("recommendation_rank", F.row_number().over(best))
            .where(F.col("recommendation_rank") <= limit)
            .select("customer_id", "recommendation_rank", "product_id",
                    (F.col("total").cast("decimal(18,0)") / MILLION).cast("decimal(18,6)").alias("score")))


# --- reference SQL (DuckDB, over the raw tables) ----------------------------------------

PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM fact_sales
           WHERE product_id IN (SELECT product_id FROM dim_product)
             AND customer_id IN (SELECT customer_id FROM dim_customer)),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
c AS (SELECT x.product_id AS p, y.product_id AS q, count(*) AS n_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
l AS (SELECT p, q, (2000000 * n_both + u) // (2 * u) AS likeness
      FROM (SELECT p, q, n_both, np.buyers + nq.buyers - n_both AS u
            FROM c JOIN n np ON np.product_id = p JOIN n nq ON nq.product_id = q)),
near AS (SELECT l.*, row_number() OVER (PARTITION BY p ORDER BY likeness DESC, q) AS place
         FROM l JOIN dim_product d ON d.product_id = q AND d.is_active WHERE likeness > 0),
s AS (SELECT b.customer_id, near.q AS product_id, sum(likeness) AS total
      FROM b JOIN near ON near.p = b.product_id AND near.place <= 20 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, product_id) AS rank
      FROM s ANTI JOIN b USING (customer_id, product_id))
SELECT customer_id, CAST(rank AS INTEGER) AS recommendation_rank, product_id,
       CAST(CAST(total AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) AS score
FROM r WHERE rank <= 5
"""
