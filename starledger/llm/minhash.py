"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard similarity.

A document is its set of word shingles.  One permutation scatters the shingles
over a ring, a second one gives each place of the ring a value, and shifting it
by one place at a time yields all coordinates of the signature: coordinate k is
the least value found k places after the document's shingles.

Documents that agree in a band of coordinates are candidates.  Candidates are
gathered into families, the connected parts of the graph in which each one is
tied to the smallest document of its buckets.  Two documents that share a band
are always in one family, so links are looked for inside families only, on the
full sets.  A large family is dealt out over blocks of bounded size.  A few of
its members visit all blocks, which ties most of it together; then only those
that are still outside its largest part visit all blocks too.  No link between
different parts is lost, and pairs inside the large part need not be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.components import connected_components
from starledger.llm.rolling import RangeHash, mix, shingles, split_words, text_blocks
from starledger.staging import stage

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 50, 5
RING_BITS = 20
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 1 << 21
VISITORS = 64
LINK_SCHEMA = "a long, b long"


@cache
def ring_views(seed: int) -> np.ndarray:
    """Row p holds the second permutation's values at places p, p + 1, ..."""
    ring = np.random.default_rng(seed).permutation(1 << RING_BITS).astype(np.uint32)
    length = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:length - 1]]), length)


def signature(found: np.ndarray, seed: int = 1) -> np.ndarray:
    """Circulant MinHash signature of a set of shingle hashes."""
    views = ring_views(seed)
    places = mix(found) >> np.uint64(64 - RING_BITS)
    return np.min([views[places[i:i + 1024]].min(axis=0) for i in range(0, len(places), 1024)], axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text of a column, in order."""
    for block in text_blocks(column):
        words = split_words(block, lower=True)
        hashes = RangeHash(words.hash)
        for doc in range(block.last - block.first):
            yield shingles(words, doc, SHINGLE_WORDS, hashes)


def profiles(docs: DataFrame) -> DataFrame:
    """Return each document's set size, a digest of its set, and its band keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                sizes, digests, bands = [], [], []
                for found in shingle_sets(rows.column(1)):
                    sizes.append(len(found))
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    bands.append(band_keys(signature(found)) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(describe, "id long, n_shingles long, digest binary, bands array<long>")


def local_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (band, leader, node) for the nodes of a batch; a leader is a bucket's smallest."""
    nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
    bands = batch.column(1).flatten().to_numpy()
    order = np.lexsort((nodes, bands))
    bands, nodes = bands[order], nodes[order]
    first = np.concatenate([[True], bands[1:] != bands[:-1]])
    return bands, nodes[np.flatnonzero(first)[np.cumsum(first) - 1]], nodes


def candidate_links(classes: DataFrame) -> DataFrame:
    """Tie each node (node, bands) to the smallest node of each of its buckets.

    Nodes of one batch are tied to their bucket's smallest there, and only
    those meet in the shuffle.  However many documents share a bucket, its
    group holds one node for each batch at most.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, leaders, nodes = local_buckets(batch)
            pairs = np.unique(np.stack([leaders, nodes])[:, leaders != nodes], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bands, leaders, nodes = local_buckets(batch)
            own = leaders == nodes
            yield pa.RecordBatch.from_arrays([pa.array(bands[own]), pa.array(nodes[own])], ["band", "node"])

    rows = classes.select("node", "bands")
    buckets = rows.mapInArrow(between, "band long, node long").groupBy("band").agg(
        F.min("node").alias("a"), F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    return rows.mapInArrow(within, LINK_SCHEMA).unionByName(
        buckets.select("a", F.explode("nodes").alias("b")).where("a != b"))


def shingle_codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct shingles of a column of sets; also where each set starts."""
    parts = [x.cast(pa.large_binary()) for x in column.chunks if len(x)]
    sizes = [np.diff(np.frombuffer(x.buffers()[1], np.int64)[x.offset:x.offset + len(x) + 1]) // 8 for x in parts]
    flat = np.concatenate([np.frombuffer(x.buffers()[2], np.uint64)[
        np.frombuffer(x.buffers()[1], np.int64)[x.offset] // 8:][:size.sum()] for x, size in zip(parts, sizes)])
    order = np.argsort(flat)
    flat = flat[order]
    codes = np.empty(len(flat), np.int32)
    codes[order] = np.cumsum(np.concatenate([[False], flat[1:] != flat[:-1]]), dtype=np.int32)
    return codes, np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def link(rows: pa.Table, percent: int) -> pa.Table:
    """Compare the asking members of a block with all its members.

    Returns what is connected: each member (b) with the smallest one that
    links lead to (a).  ``large`` tells that the family has other blocks too.
    """
    nodes = rows["node"].to_numpy()
    asks = np.flatnonzero(rows["asks"].to_numpy())
    codes, offsets = shingle_codes(rows["shingles"])
    sizes = np.diff(offsets)
    asked = np.zeros(codes.max() + 1, np.int32)
    # rows with equal ids belong together from the start
    _, first, same = np.unique(nodes, return_index=True, return_inverse=True)
    part = first[same]
    for q in asks:
        if (part == part[0]).all():
            break
        own = codes[offsets[q]:offsets[q + 1]]
        asked[own] = 1
        common = np.add.reduceat(asked[codes], offsets[:-1])
        asked[own] = 0
        linked = 100 * common >= percent * (sizes + sizes[q] - common)
        part[np.isin(part, part[linked])] = part[q]
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, part, nodes)
    far = first[least[part][first] != nodes[first]]
    return pa.table({"a": least[part][far], "b": nodes[far],
                     "large": rows["blocks"].to_numpy()[far] > 1})


def compare(members: DataFrame, percent: int, *keys: str) -> DataFrame:
    """Look for links within each block of members; ``keys`` name a block.

    The keys are hashed into one.  By themselves they would let Spark keep a
    family's blocks together in one task, where a join left them.
    """
    return members.select(F.xxhash64(*keys).alias("unit"), "node", "blocks", "asks", "shingles").groupBy(
        "unit").applyInArrow(lambda rows: link(rows, percent), "a long, b long, large boolean")


def deal(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Give each node of ``families`` (node, component) its own block of the family."""
    sized = families.select("node", F.col("component").alias("family")).join(
        classes.select("node", "n_shingles"), "node")
    sizes = sized.groupBy("family").agg(
        F.count(F.lit(1)).alias("members"),
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    return sized.join(sizes, "family").select(
        "node", "family", "members", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")).distinct()


def linked_parts(members: DataFrame, percent: int) -> DataFrame:
    """Return (node, component) for the members that have links within their family."""
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    visits = F.pmod(F.xxhash64("node", F.lit(1)), F.col("members")) < VISITORS
    first = members.withColumns({"asks": F.lit(True), "block": F.explode(
        F.when(visits, every).otherwise(F.array("own")))})
    found = stage(compare(first, percent, "family", "block"), "links")
    settled = found.where("not large").select(F.col("b").alias("node"), F.col("a").alias("component"))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return settled
    parts = stage(connected_components(found.where("large")), "parts")
    placed = large.select("node", "family", "blocks").join(parts, "node", "left").withColumn(
        "part", F.coalesce("component", "node"))
    main = placed.groupBy("family", "part").count().groupBy("family").agg(
        F.max(F.struct("count", "part"))["part"].alias("main"))
    outside = stage(placed.join(main, "family").where("part != main").select("node", "family"), "outside")
    groups = outside.groupBy("family").agg(
        F.ceil(F.count(F.lit(1)) / (2 * BLOCK_MEMBERS)).cast("int").alias("groups"))
    asking = (large.join(outside.select("node").distinct(), "node").join(groups, "family")
              .withColumns({"asks": F.lit(True), "block": F.explode(every),
                            "group": F.pmod(F.xxhash64("node", F.lit(2)), F.col("groups")).cast("int")}))
    answering = (large.join(groups, "family")
                 .withColumns({"asks": F.lit(False), "block": F.col("own"),
                               "group": F.explode(F.sequence(F.lit(0), F.col("groups") - 1))}))
    more = stage(compare(asking.unionByName(answering), percent, "family", "group", "block"), "links")
    if not more.isEmpty():
        parts = connected_components(more.select("a", "b").unionByName(
            parts.select(F.col("component").alias("a"), F.col("node").alias("b"))))
    return settled.unionByName(parts)


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 75) -> DataFrame:
    """Return each document's set size and the group of near duplicates it is in.

    Columns: the id, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, itself included) and ``kept`` (that is its own).  Documents
    are linked if their sets of five-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; A-Z are lower-cased first, and a shorter
    text is one shingle.  A document without words has no shingles and no
    links.  Banding overlooks a pair at exactly 0.75 with a probability of
    about one in a million, and more similar ones far less often.  A row
    without an id has no links and is kept; rows with equal ids share one
    group.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stage(profiles(plain), "profiles")
    known = found.where("digest is not null and id is not null")
    classes = stage(known.groupBy("digest").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "classes")
    dealt = stage(deal(connected_components(candidate_links(classes)), classes), "families")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(width))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(sets, pa.binary())],
                                             [*batch.schema.names[:width], "shingles"])

    # families grow with the corpus, so the join is the same at every size: never a broadcast
    width = len(dealt.columns)
    members = plain.join(dealt.hint("merge"), plain["id"] == dealt["node"]).select(
        *dealt.columns, "text").distinct()
    members = stage(members.mapInArrow(
        collect_sets, "node long, family long, members long, blocks int, own int, shingles binary")
        .where("octet_length(shingles) > 0"), "members")
    parts = linked_parts(members, percent)
    groups = classes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("group", "id"))
    return found.select("id", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
