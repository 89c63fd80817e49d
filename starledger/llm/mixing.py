"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate, which brings its share of the mixture
to its target weight.  The number of copies of a document is drawn from the
Poisson distribution with that mean, by inverting it at a uniform number that
is a hash of the seed and the document's id.  A rerun, on any number of
machines, therefore gives the same mixture.

A large mean is divided into equal parts with one draw each: a sum of Poisson
variables is a Poisson variable, and exp(-mean) of a part does not vanish.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

PART_RATE = 500.0
SMALL_TABLE_ROWS = 1000


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to a negligible rest."""
    first = F.exp(-rate)
    upto = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), upto), F.struct(first.alias("p"), F.array(first).alias("sums")),
        lambda state, k: F.struct(
            (state["p"] * rate / k).alias("p"),
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["p"] * rate / k))
            .alias("sums")),
        lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, size: float,
                 temperature: float, source_col: str) -> DataFrame:
    """Return (source, documents, rate) for every source of ``docs``."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(1 / temperature))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)).cast("double")
    totals = counts.withColumn("weight", weight)
    whole = totals.agg(F.sum("weight").alias("weights"), F.sum("documents").alias("all"))
    rate = F.coalesce(F.col("all") * size * F.col("weight") / F.col("weights") / F.col("documents"),
                      F.lit(0.0))
    return totals.join(F.broadcast(whole)).select("source", "documents", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                temperature: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", copy_col: str | None = "copy_no") -> DataFrame:
    """Return ``docs`` with every row as often as its source's rate makes it, in random order.

    ``weights`` gives each source's share of the mixture; sources that it
    leaves out go.  Without it a source of n documents weighs
    n ** (1 / temperature), which lifts small sources.  ``size`` is the
    expected size of the mixture, in sizes of ``docs``.  ``copy_col`` numbers
    a document's copies from 1 and replaces a column of that name; None leaves
    it out.  Null is a source like any other by default and goes where weights
    are named; rows with equal ids get equal numbers of copies, and a row
    without an id is drawn by its content; an empty table gives an empty one.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    rates = source_rates(docs, weights, size, temperature, source_col).select(
        "source", parts.alias("parts"),
        poisson_steps(F.col("rate") / parts).alias("steps")).where(F.element_at("steps", 1) < 1)
    # under 7 KB for each source; with more of them the join is left to the planner
    few = docs.select(source_col).distinct().limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    rates = F.broadcast(rates) if few else rates
    plain = [F.col(f.name) for f in docs.schema if isinstance(f.dataType, AtomicType)]
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("own_source"),
                        F.when(F.col(id_col).isNull(), F.xxhash64(*plain)).otherwise(F.col(id_col)).alias("key"))
    drawn = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: F.when(
        part == 1, uniform(F.lit(seed), F.col("key"))).otherwise(uniform(F.lit(seed), F.col("key"), part)))
    copies = F.aggregate(drawn, F.lit(0), lambda total, number: total + F.size(
        F.filter("steps", lambda reached: reached <= number)))
    out = (whole.join(rates, F.col("own_source").eqNullSafe(F.col("source")))
           .withColumn("copies", copies).where("copies > 0")
           .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
           .withColumn("order", F.xxhash64(F.lit(seed + 1), F.col("key"), F.col("copy"))))
    out = out.repartition(F.col("order")).sortWithinPartitions("order")
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c != copy_col]
    return out.select(*kept, *([F.col("copy").alias(copy_col)] if copy_col else []))
