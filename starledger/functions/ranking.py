"""Global ranks and equal-count tiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task.  Here
rows are range-partitioned on the full sort order (which must end in a unique
key), sorted within each partition, and numbered with
``monotonically_increasing_id``, whose low 33 bits are the row's position in
its partition.  The numbered rows are checkpointed, which freezes the
partition boundaries, and a running sum over the per-partition counts (one
row per partition) turns positions into global ranks.  Ties split by the
trailing key exactly as ``ROW_NUMBER`` / ``NTILE`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import checkpoint_dir

_POS_MASK = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  With
    ``total_col`` the row count of ``df`` is added too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    numbered = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
                .drop("_mid")
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # at most one row per partition: a tiny, bounded table
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.col("_offset") + F.col("_pos") + 1)
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_pid", "_pos", "_offset", "_total")


def tile_of(rank: Column, total: Column, k: int) -> Column:
    """NTILE(k) bucket of a 1-based rank among ``total`` rows.

    Tiles differ in size by at most one; earlier tiles take the remainder.
    """
    base = F.floor(total / k)
    extra = total - base * k
    big = extra * (base + 1)
    first = F.floor((rank - 1) / (base + 1)) + 1
    later = extra + F.floor((rank - big - 1) / F.when(base == 0, 1).otherwise(base)) + 1
    return F.when(rank <= big, first).otherwise(later).cast("int")


def ntile(df: DataFrame, k: int, order: Sequence[Column], tile_col: str = "tile",
          partitions: int | None = None) -> DataFrame:
    """Add ``tile_col`` = NTILE(k) over ``order`` across the whole DataFrame."""
    ranked = global_rank(df, order, "_rank", "_count", partitions)
    return ranked.withColumn(tile_col, tile_of(F.col("_rank"), F.col("_count"), k)).drop(
        "_rank", "_count")


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """ROW_NUMBER within ``groups`` by ``order`` without one task per group.

    Ranks over ``groups + order`` globally, then subtracts each group's first
    global rank.
    """
    keyed = global_rank(df, [F.col(g).asc_nulls_first() for g in groups] + list(order),
                        "_grank", partitions=partitions)
    firsts = keyed.groupBy(*groups).agg(F.min("_grank").alias("_gfirst")).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_gfirst")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    return (keyed.join(firsts, cond)
            .withColumn(rank_col, F.col("_grank") - F.col("_gfirst") + 1)
            .drop("_grank", "_gfirst", *[f"_g{i}" for i in range(len(groups))]))
