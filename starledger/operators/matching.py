"""Finding records that name the same thing in slightly different spellings.

Two names are at most one character apart if they are equal, if leaving out a
character of one gives the other, or if leaving out the characters at the same
place of both gives the same rest.  Each name therefore gets one key for itself
and two for every character left out, and names with a common key are tied
together.  No two names are ever compared, and nothing has to be verified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.components import connected_components


def clean_name(name: Column) -> Column:
    """Lower-case, with single blanks for inner runs of Unicode white space and none outside."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def spelling_keys(name: Column) -> Column:
    """Keys (place, rest) of a name.

    Place 0 stands for a whole name: that of the name itself, or one that lacks
    a character of it.  Other places say which character was left out, so that
    names meet there only if they differ in that character.
    """
    def without(place: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))

    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.concat(
        F.array(F.struct(F.lit(0).alias("place"), name.alias("rest"), F.lit(True).alias("itself"))),
        F.transform(places, lambda p: F.struct(F.lit(0).alias("place"), without(p).alias("rest"),
                                               F.lit(False).alias("itself"))),
        F.transform(places, lambda p: F.struct(p.alias("place"), without(p).alias("rest"),
                                               F.lit(False).alias("itself"))))


def duplicate_groups(records: DataFrame, id_col: str, name_col: str, same: Sequence[str]) -> DataFrame:
    """Return (id, ``master_id``, ``group_size``) for every record that matches another one.

    Records match if the columns ``same`` are equal as stored and their cleaned
    names are at most one character apart; matches of matches belong together.
    The group's smallest id is its master.  Ids are unique integers.  A record
    without a name, or without a value in one of ``same``, matches nothing.

    Equal names are reduced to one before anything else, so a key is shared by
    no more names than the alphabet allows, however many records there are.
    """
    places = [f"place_{i}" for i in range(len(same))]
    named = records.select(F.col(id_col).cast("long").alias("id"), clean_name(F.col(name_col)).alias("name"),
                           *[F.col(c).alias(p) for c, p in zip(same, places)]).dropna()
    names = named.groupBy(*places, "name").agg(F.min("id").alias("node"))
    keys = names.select("node", *places, F.inline(spelling_keys(F.col("name"))))
    shared = keys.groupBy(*places, "place", "rest").agg(
        F.min("node").alias("a"), F.collect_set("node").alias("nodes"), F.max("itself").alias("exists"))
    links = shared.where("size(nodes) > 1 and (place > 0 or exists)").select("a", F.explode("nodes").alias("b"))
    masters = names.join(connected_components(links), "node", "left").select(
        *places, "name", F.coalesce("component", "node").alias("master_id"))
    grouped = named.join(masters, [*places, "name"])
    sizes = grouped.groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return grouped.join(sizes, "master_id").select(F.col("id").alias(id_col), "master_id", "group_size")


def merge_duplicates(records: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """Keep each group's master and every record without a match, with all columns."""
    surplus = groups.where(F.col(id_col) != F.col("master_id")).select(id_col)
    return records.join(surplus, id_col, "left_anti").select(records.columns)


def merge_duplicate_customers(customers: DataFrame, location: str, id_col: str = "customer_id") -> DataFrame:
    """Write ``groups`` and ``customers``, the merged table, below ``location``; return the groups.

    Customers are the same if country and city are equal and their names are at
    most one character apart.  ``groups`` tells which master each record of a
    group went to, so that facts can be moved to it.
    """
    spark = customers.sparkSession
    duplicate_groups(customers, id_col, "customer_name", ["country", "city"]).write.parquet(f"{location}/groups")
    groups = spark.read.parquet(f"{location}/groups")
    merge_duplicates(customers, groups, id_col).write.parquet(f"{location}/customers")
    return groups
