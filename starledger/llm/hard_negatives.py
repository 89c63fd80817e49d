"""Mining hard negatives with a vertical scan over the columns of a vector table.

Anchors meet all rows in blocks.  Within a block vectors lie column by column,
and each anchor reads the columns in the order of its own components, largest
magnitude first.  After every few columns the least and the most that the unread
ones can still add, from each column's minimum and maximum, tell which rows
cannot matter any more.  The set of candidates shrinks until the remaining
scores are exact.

The first scan finds each anchor's positives: the nearest rows with its label.
Their scores set windows, and the second scan finds the nearest rows of other
labels within them.  Vectors are rounded to integers, so scores are exact and
do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.staging import stage
from starledger.llm.vectors import integer_vector, padded

ROW_BLOCK, ANCHOR_BLOCK = 4096, 16384
COLUMNS_AT_ONCE = 8
EXACT = ((1 << 24, np.float32), (1 << 53, np.float64))

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def distinct_rows(rows: pa.Table) -> pa.Table:
    """Of rows with equal ids keep the one whose content has the least hash."""
    order = np.lexsort((rows["hash"].to_numpy(), rows["id"].to_numpy()))
    ids = rows["id"].to_numpy()[order]
    return rows.take(pa.array(order[np.concatenate([[True], ids[1:] != ids[:-1]])]))


def matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of ``rows``, one in each row."""
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


class VerticalBlock:
    """The vectors of one block, ordered by label and stored column by column."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("label", "ascending"), ("id", "ascending")])
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(matrix(rows).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def number_type(self, queries: np.ndarray) -> type:
        """The smallest type in which every partial score is exact."""
        largest = int(np.abs(queries).max(initial=0)) * int(np.abs(self.columns).max(initial=0))
        return next((kind for limit, kind in EXACT if largest * len(self.columns) < limit), np.int64)

    def scan(self, query: np.ndarray, first: int, last: int, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows from ``first`` to before ``last`` that ``keep`` never rejects, and their scores.

        ``keep`` is given the least and the greatest score that each candidate
        can still reach.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * self.low, query * self.high])[:, order]
        left = np.zeros((2, len(order) + 1), ends.dtype)
        left[0, :-1] = np.cumsum(ends.min(axis=0)[::-1])[::-1]
        left[1, :-1] = np.cumsum(ends.max(axis=0)[::-1])[::-1]
        rows, columns = np.arange(first, last), self.columns[:, first:last]
        scores = np.zeros(len(rows), self.columns.dtype)
        for at in range(0, len(order), COLUMNS_AT_ONCE):
            some = order[at:at + COLUMNS_AT_ONCE]
            scores += query[some] @ columns[some]
            read = at + len(some)
            alive = keep(scores + left[0, read], scores + left[1, read])
            if read == len(order) or 2 * np.count_nonzero(alive) < len(rows):
                rows, scores, columns = rows[alive], scores[alive], columns[:, alive]
        return rows, scores.astype(np.int64)


def first_rows(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Order of rows with the highest score first, ties by smaller id."""
    return np.lexsort((ids, -scores))


def nearest_alike(block: VerticalBlock, anchor_id: int, label: int, query: np.ndarray,
                  count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` other rows of the block with the anchor's label, and their scores."""
    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        # one more, since the anchor itself may be among them
        if len(least) <= count + 1:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -count - 1)[-count - 1]

    rows, scores = block.scan(query, *np.searchsorted(block.labels, [label, label + 1]), keep)
    others = block.ids[rows] != anchor_id
    rows, scores = rows[others], scores[others]
    best = first_rows(block.ids[rows], scores)[:count]
    return block.ids[rows[best]], scores[best]


def nearest_unlike(block: VerticalBlock, label: int, query: np.ndarray, positive_scores: np.ndarray,
                   count: int, low: int, high: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive the first ``count`` rows of other labels in its window, and their scores."""
    least_wanted = -(-(low * positive_scores).min() // 100)
    most_wanted = (high * positive_scores).max() // 100
    rows, scores = block.scan(query, 0, len(block.ids), lambda least, most: (
        most >= least_wanted) & (least <= most_wanted))
    others = block.labels[rows] != label
    rows, scores = rows[others], scores[others]
    order = first_rows(block.ids[rows], scores)
    ids, scores = block.ids[rows[order]], scores[order]
    out = []
    for score in positive_scores:
        within = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))[:count]
        out.append((ids[within], scores[within]))
    return out


def meet(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int,
         compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows."""
    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = anchors.withColumns({"row_block": every(row_blocks), "anchor_block": own(anchor_blocks)})
    right = rows.withColumns({"row_block": own(row_blocks), "anchor_block": every(anchor_blocks)})
    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Return the hard negatives of each anchor and positive of ``vectors``.

    Each component x counts as floor(scale * x), and a score is the inner
    product of two such vectors.  An anchor's positives are the ``positives``
    rows with its label that score highest with it, itself excluded.  For each
    of them the ``negatives`` best rows of other labels are returned whose
    score is ``low`` to ``high`` percent of the positive's.  Ties go to smaller
    ids, and fewer rows are returned where there are no more.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Ids and labels are integers.  Rows
    without an id, a label or a vector, and those with a null or non-finite
    component, take no part.  Shorter vectors are filled up with zeros.  Of rows
    with equal ids one takes part, chosen by its content.  An empty table gives
    an empty one; further columns are ignored.
    """
    plain = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        integer_vector(F.col(vector_col), scale).alias("vector"), is_anchor.alias("is_anchor"))
    points = stage(plain.where("id is not null and label is not null and vector is not null"), "vectors")
    count, anchor_count, length = points.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    row_blocks = max(1, -(-count // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchor_count // ANCHOR_BLOCK))
    points = points.withColumn("vector", padded(F.col("vector"), length or 1)).withColumn(
        "hash", F.xxhash64("label", "vector"))
    rows, anchors = points.drop("is_anchor"), points.where("is_anchor").drop("is_anchor")

    def prepare(some: pa.Table, all_rows: pa.Table):
        """The anchors of a unit with their vectors, and its rows as a vertical block."""
        some, block = distinct_rows(some), VerticalBlock(distinct_rows(all_rows))
        queries = matrix(some)
        kind = block.number_type(queries)
        for name in ("columns", "low", "high"):
            setattr(block, name, getattr(block, name).astype(kind))
        return some, queries.astype(kind), block

    def find_positives(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(some) and len(all_rows):
            some, queries, block = prepare(some, all_rows)
            for anchor_id, label, query in zip(some["id"].to_pylist(), some["label"].to_pylist(), queries):
                ids, scores = nearest_alike(block, anchor_id, label, query, positives)
                out.append((np.full(len(ids), anchor_id), ids, scores))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 5]
        if len(some) and len(all_rows):
            some, queries, block = prepare(some, all_rows)
            for anchor_id, label, found, query in zip(some["id"].to_pylist(), some["label"].to_pylist(),
                                                      some["positives"].to_pylist(), queries):
                targets = np.array([x["positive_score"] for x in found], np.int64)
                for target, (ids, scores) in zip(found, nearest_unlike(
                        block, label, query, targets, negatives, low, high)):
                    out.append((np.full(len(ids), anchor_id), np.full(len(ids), target["positive_id"]), ids,
                                np.full(len(ids), target["positive_score"]), scores))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([np.concatenate(x) for x in zip(*out)], names)

    # every unit gives a few rows for each anchor, and Spark cuts them again before the shuffle
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    nearest = (meet(anchors, rows, anchor_blocks, row_blocks, find_positives,
                    "anchor_id long, positive_id long, positive_score long")
               .withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= positives)
               .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asking = stage(anchors.join(nearest, anchors["id"] == nearest["anchor_id"]).drop("anchor_id"), "anchors")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (meet(asking, rows, anchor_blocks, row_blocks, find_negatives,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
