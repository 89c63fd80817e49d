"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.staging import stage

LOCAL_EDGES = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie every node of the edges (a, b) to the smallest node of its component."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = codes[:len(a)], codes[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, np.maximum(root[a], root[b]), low)
        while (root[root] != root).any():
            root = root[root]
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges that one task reads by stars, a bounded number at a time."""
    held, size = [], 0
    for batch in batches:
        held.append([x.to_numpy() for x in batch.columns])
        size += batch.num_rows
        if size >= LOCAL_EDGES:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*np.hstack(held))], ["a", "b"])
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*np.hstack(held))], ["a", "b"])


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) the smallest node among a and all its partners."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return edges.join(least, edges["a"] == least["node"]).drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b).

    A component is named after its smallest node.  Each task first reduces
    its own edges to stars.  Then two steps alternate until
    nothing changes: every node sends its larger partners, then its smaller
    ones, to the smallest node it knows.  Edges shrink to one star for each
    component in a number of rounds that grows with the logarithm of the
    graph's size.  No step gathers a node's partners in one task: the minimum
    is aggregated before the shuffle, and the join back is an ordinary join
    that Spark may split.  Nulls and loops are left out.
    """
    edges = stage(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"), "edges")
    edges = stage(edges.mapInArrow(_contract, "a long, b long").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or state[0] == 0:
            break
        before = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"),
                                                        F.col("least").alias("b"))
        # every edge now points from the larger to the smaller node
        small = _with_least(large.where("a != b"))
        edges = stage(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(small.select("a", F.col("least").alias("b")))
                      .where("a != b").distinct(), "edges")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
