"""Finding benchmark items in documents with SimHash windows.

A document is contaminated if some window of it, as long as an item, is nearly
the item.  A similar window misses few of the item's shingles, so it holds one
of any choice of slightly more.  The choice falls on those that are rarest in the
documents, and only documents that hold one of them are compared with the item.

Windows start at the shingles that the document shares with the item: moved
right to its first shared shingle, a window never becomes less similar.
Of these only windows with enough shared shingles to be similar are kept, and
none whose shared shingles all lie in another window of the same size.  Window
and item get a SimHash fingerprint.
Fingerprints are cut into one block more than the Hamming radius has bits, so
any two within the radius agree in at least one block, and a window looks up its
items by block.  Pairs within the radius are then compared exactly, by the weighted
Jaccard similarity of their shingles, each weighing as often as it occurs.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.staging import stage

BITS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words between blanks and 0x09-0x0D, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, WHITE_SPACE), lambda w: w != "")


def shingles_of(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; of all words if there are fewer."""
    last = F.size(words) - size
    hashes = F.transform(F.slice(words, 1, F.greatest(last + 1, F.lit(0))),
                         lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))
    return F.when(last >= 0, hashes).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(
        F.array().cast("array<long>"))


def simhash(shingle: Column, weight: Column) -> Column:
    """Aggregate: each bit of the fingerprint is the weighted majority of its shingles' bits."""
    bits = [F.when(F.sum(F.when(F.shiftright(shingle, b).bitwiseAND(F.lit(1)) == 1, weight)
                         .otherwise(-weight)) > 0, F.lit(1 << b if b < 63 else -(1 << 63)))
            .otherwise(F.lit(0)).cast("long") for b in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def blocks_of(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's radius + 1 blocks, as (number, value) pairs."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("number"),
                 F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def weighted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count each shingle of a window or item: its weight."""
    return rows.groupBy(*keys, "shingle").agg(F.count(F.lit(1)).alias("weight"))


def rarest_shingles(items: DataFrame, hits: DataFrame, percent: int) -> DataFrame:
    """Return (item, shingle): for each item so many shingles that a similar window holds one of them.

    A window of the required similarity has at least ``percent`` / 100 of the
    item's shingles.  Those that occur least in ``hits`` are taken.
    """
    found = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("hits"))
    own = Window.partitionBy("item")
    return (items.join(found, "shingle", "left")
            .withColumn("turn", F.row_number().over(own.orderBy(F.coalesce("hits", F.lit(0)), "shingle")))
            .withColumn("all", F.count(F.lit(1)).over(own))
            .where(F.col("hits").isNotNull()
                   & (F.col("turn") <= F.col("all") - F.ceil(percent * F.col("all") / F.lit(100) - 1e-9) + 1))
            .select("item", "length", "shingle").distinct())


def promising_starts(shared: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Return (id, item, length, start) of the windows that may be similar to an item of ``length`` words.

    ``shared`` has (id, item, length, count, at): the places of the item's
    shingles in a document of ``count`` shingles.
    """
    full = F.greatest(F.col("length") - (shingle_words - 1), F.lit(1))
    size = F.least(full, F.col("count") - F.col("start"))
    # common / (size + full - common) >= percent / 100, solved for common and rounded up
    least = F.ceil(percent * (size + full) / F.lit(100 + percent) - 1e-9).cast("int")
    end = F.col("start") + full
    pair = ["id", "item", "length", "count"]
    return (shared.groupBy(*pair).agg(F.array_sort(F.collect_set("at")).alias("places"))
            .select("*", F.posexplode("places").alias("turn", "start"))
            .where(F.get("places", F.col("turn") + F.greatest(least, F.lit(1)) - 1) < end)
            .withColumn("size", size)
            .withColumn("last", F.array_max(F.filter(F.slice("places", F.col("turn") + 1, full), lambda at: at < end)))
            .groupBy(*pair, "size", "last").agg(F.min("start").alias("start"))
            .select("id", "item", "length", "start"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 75, radius: int = 23,
                       shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (id, item, ``similarity``) for each item that a document contains.

    An item is contained if a window of as many words has a weighted Jaccard
    similarity of at least ``percent`` / 100 to it, over shingles of
    ``shingle_words`` words; the similarity given is that of the best window.
    The parts of the item may stand in another order.  A window near the end of a
    document may be shorter.  An item with fewer words than a shingle is found
    where it is the whole document: inside longer texts a few words prove nothing.
    Items and documents that are null, empty or without an id are never matched.
    At a similarity of 0.75 fingerprints differ in 11 of 64 bits on average; the default
    radius is four standard deviations above that.  Items of equal text and
    rows with equal ids each count once for each pair of ids.
    """
    # texts with equal ids are told apart by their hash
    def texts_of(rows: DataFrame, id_name: str, text_name: str) -> DataFrame:
        return rows.where(F.col(id_name).isNotNull()).select(
            F.struct(F.col(id_name).alias("id"), F.xxhash64(text_name).alias("hash")).alias("id"),
            F.col(text_name).alias("text"))

    items = stage(texts_of(benchmark, item_col, item_text_col).dropDuplicates(["id"])
                  .select(F.col("id").alias("item"), words_of(F.col("text")).alias("words"))
                  .select("item", F.size("words").alias("length"),
                          F.explode(shingles_of("words", shingle_words)).alias("shingle")), "items")
    texts = texts_of(docs, id_col, text_col)
    placed = texts.select("id", words_of(F.col("text")).alias("words")).select(
        "id", F.greatest(F.size("words") - (shingle_words - 1), F.lit(1)).alias("count"),
        F.posexplode(shingles_of("words", shingle_words)).alias("at", "shingle"))
    hits = stage(placed.join(items.select("shingle").distinct(), "shingle").distinct(), "hits")
    pairs = (hits.select("id", "shingle").join(rarest_shingles(items, hits, percent), "shingle")
             .select("id", "item", "length").distinct())
    shared = (pairs.join(items.select("item", "shingle").distinct(), "item")
              .join(hits, ["id", "shingle"]))
    starts = stage(promising_starts(shared, percent, shingle_words), "starts")
    keys = ["id", "start", "length"]
    # starts grow with the corpus, so the join is the same at every size: never a broadcast
    windows = (texts.join(starts.groupBy("id").agg(
        F.collect_set(F.struct("start", "length")).alias("windows")).hint("merge"), "id").dropDuplicates(["id"])
        .withColumn("words", words_of(F.col("text")))
        .withColumn("all", shingles_of("words", shingle_words))
        .select("id", "all", F.explode("windows").alias("window"))
        .select("id", "window.*", F.explode(F.slice("all", F.col("window.start") + 1, F.greatest(
            F.col("window.length") - (shingle_words - 1), F.lit(1)))).alias("shingle")))
    in_windows = stage(weighted(windows, keys), "windows")
    in_items = stage(weighted(items, ["item", "length"]), "item-shingles")
    prints = in_windows.groupBy(*keys).agg(simhash(F.col("shingle"), F.col("weight")).alias("print"),
                                           F.sum("weight").alias("size"))
    item_prints = in_items.groupBy("item", "length").agg(
        simhash(F.col("shingle"), F.col("weight")).alias("item_print"), F.sum("weight").alias("item_size"))
    near = (prints.join(starts, keys).withColumn("block", F.explode(blocks_of(F.col("print"), radius)))
            .join(item_prints.withColumn("block", F.explode(blocks_of(F.col("item_print"), radius))),
                  ["item", "length", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(*keys, "size", "item", "item_size").distinct())
    common = (near.join(in_windows, keys)
              .join(in_items.select("item", "shingle", F.col("weight").alias("item_weight")),
                    ["item", "shingle"])
              .groupBy("id", "start", "item", "size", "item_size")
              .agg(F.sum(F.least("weight", "item_weight")).alias("common")))
    whole = F.col("size") + F.col("item_size") - F.col("common")
    return (common.where(100 * F.col("common") >= percent * whole)
            .groupBy(F.col("id.id").alias(id_col), F.col("item.id").alias(item_col))
            .agg(F.max(F.col("common") / whole).alias("similarity")))
