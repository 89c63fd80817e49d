"""Sharding documents by balanced label propagation.

Documents with equal texts are linked, and links should not be cut.  Every
document starts in a shard by its place in a hashed order, which makes all
shards equally large.  In each round a group of linked documents elects the
shard that holds most of it, and all its members ask to be there.  A shard
admits whole groups in order until its quota, the size it had, is used up.
Groups that found no room and then the unlinked documents fill the places left
over, shard by shard, so that they stay together too.  Rounds go on until the
number of documents away from their group stops falling.

A group larger than a share of a shard is first divided by a hash, so that a
text with a third of all copies fills several shards instead of one.  Places
are numbered by range partitioning; no shard passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.ranking import global_rank
from starledger.staging import stage


def text_bytes(text: Column) -> Column:
    """Size of a document: the UTF-8 bytes of its text, none for null, plus 8."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number ``rows`` from 0 within each value of ``keys``, in ``order``."""
    ranked = stage(global_rank(rows, [F.col(c) for c in keys + order], "_rank"), "ranks")
    first = ranked.groupBy(*keys).agg(F.min("_rank").alias("_first"))
    return ranked.join(first, keys).withColumn(name, F.col("_rank") - F.col("_first")).drop("_rank", "_first")


def elect(linked: DataFrame) -> DataFrame:
    """Return (team, target): the shard that holds most of each team."""
    return linked.groupBy("team", "shard").agg(F.count(F.lit(1)).alias("n")).groupBy("team").agg(
        F.max(F.struct("n", F.xxhash64("team", "shard").alias("tie"), "shard"))["shard"].alias("target"))


def propagate(wishes: DataFrame) -> DataFrame:
    """One round: move documents (row, team, shard, target) to their targets, as far as quotas allow.

    Every shard keeps its size.  Unlinked documents have no target.
    """
    sizes = wishes.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
    asking = numbered(wishes.where("target is not null").select("row", "team", F.col("target").alias("shard")),
                      ["shard"], ["team", "row"], "turn").join(sizes, "shard")
    admitted = F.col("turn") < F.col("size")
    waiting = asking.where(~admitted).select("row", "team").unionByName(
        wishes.where("target is null").select("row", "team"))
    waiting = global_rank(waiting, [F.col("team").asc_nulls_last(), F.col("row")], "place")
    taken = asking.where(admitted).groupBy("shard").agg(F.count(F.lit(1)).alias("taken"))
    # one row for each shard
    free = sizes.join(taken, "shard", "left").select("shard", F.sum(
        F.col("size") - F.coalesce("taken", F.lit(0))).over(Window.orderBy("shard")).alias("last"))
    ends = free.agg(F.array_sort(F.collect_list(F.struct("last", "shard")))).scalar()
    left_over = waiting.withColumn("ends", ends).select("row", "team", F.filter(
        "ends", lambda end: end["last"] >= F.col("place"))[0]["shard"].alias("shard"))
    return asking.where(admitted).select("row", "team", "shard").unionByName(left_over)


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
                    text_col: str = "text", seed: int = 29) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards, equal texts together.

    Columns: the id, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``group_size`` (documents with the same text), ``shard`` and ``slot``, the
    place in its shard, without gaps from 0.  Numbers of documents in any two
    shards differ by one at most.  A null text counts as empty; null and
    repeated ids are rows like any others; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(F.col(id_col).alias("id"), text_bytes(F.col(text_col)).alias("size"),
                        F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest"))
    placed = stage(global_rank(plain.withColumn("order", F.xxhash64(F.lit(seed), "id", "digest")),
                               [F.col("order"), F.col("id"), F.col("digest")], "row", "rows"), "documents")
    groups = placed.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    rows = stage(placed.join(groups, "digest", "left"), "groups")
    # at most a quarter of a shard in one team
    teams = F.ceil(F.col("group_size") * 4 * shards / F.col("rows"))
    team = F.when(F.col("group_size").isNotNull(),
                  F.xxhash64("digest", F.pmod(F.xxhash64("row"), teams)))
    state = rows.select("row", team.alias("team"), F.pmod("row", F.lit(shards)).cast("int").alias("shard"))
    best, least = state, None
    while True:
        linked = state.where("team is not null")
        # unlinked documents take no part in the join: their null teams would meet in one task
        wishes = stage(linked.join(elect(linked), "team").unionByName(
            state.where("team is null").withColumn("target", F.lit(None).cast("int"))), "shards")
        apart = wishes.where("shard != target").count()
        if least is not None and apart >= least:
            break
        best, least = wishes, apart
        if apart == 0:
            break
        state = stage(propagate(wishes), "shards")
    whole = rows.join(best.select("row", "shard"), "row")
    return numbered(whole, ["shard"], ["row"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "shard", "slot")
