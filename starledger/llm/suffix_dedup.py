"""Removing long strings that occur more than once, with a sparse suffix array.

The array holds the suffixes that start at winnowed anchors, which every
string of the given length contains at the same place wherever it stands.
Each suffix is represented by two leading tokens: a fingerprint of the bytes
after its anchor that all strings with this anchor share, and one of everything
those strings cover.  Sampled splitters deal the suffixes out by these tokens,
then by document and position, so that even a token with a third of all
suffixes is spread over many buckets.  Buckets are sorted locally and
neighbours compared, also across the boundaries of buckets.

Neighbours that agree in both tokens repeat each other in full.  Where only
the first agrees, a repeated passage begins or ends nearby, and each single
string there goes through a second array of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.rolling import RangeHash, anchored_stretches, covered, text_blocks
from starledger.staging import stage

GRAM = 16
SUFFIX_SCHEMA = "core long, span long, id long, first long, last long"
KEYS = ["core", "span", "id", "first"]


def sparse_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Return the leading tokens of each anchored suffix of ``docs`` (id, text)."""
    reach = max(1, length // 3)
    gram = min(GRAM, length - reach + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                found = anchored_stretches(block.data.astype(np.uint64) + np.uint64(1),
                                           block.offsets, length, reach, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (found.core, found.span, ids[block.first + found.doc],
                                           found.first, found.last)],
                    ["core", "span", "id", "first", "last"])

    return docs.mapInArrow(cut, SUFFIX_SCHEMA)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the rows of a sorted bucket whose tokens a neighbour shares.

    ``same`` is true if a neighbour has both tokens, ``near`` if one has only
    the first.  The first and last row of a bucket are returned in any case,
    as ``edge``: their other neighbour is in another bucket.
    """
    def judged(rows: pa.RecordBatch, begin: int, end: int, first: bool, last: bool):
        core, span = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        like = core[1:] == core[:-1]
        equal = like & (span[1:] == span[:-1])
        pad = lambda x: np.concatenate([[False], x, [False]])
        both, near = pad(equal), pad(like & ~equal)
        same, near = both[:-1] | both[1:], near[:-1] | near[1:]
        edge = np.zeros(len(core), bool)
        edge[0], edge[-1] = first, last
        keep = np.flatnonzero((same | near | edge)[begin:end]) + begin
        columns = [c.take(pa.array(keep)) for c in rows.columns]
        return pa.RecordBatch.from_arrays(
            columns + [pa.array(x[keep]) for x in (same, near, edge)],
            [*rows.schema.names, "same", "near", "edge"])

    held, started = None, False
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        begin = 1 if started else 0
        if rows.num_rows - 1 > begin:
            yield judged(rows, begin, rows.num_rows - 1, not started, False)
            started = True
            held = rows.slice(rows.num_rows - 2)
        else:
            held = rows
    if held is not None:
        yield judged(held, 1 if started else 0, held.num_rows, not started, True)


def repeated(rows: DataFrame, label: str) -> DataFrame:
    """Sort ``rows`` into buckets by their tokens and return those with an equal or a like."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = stage(
        rows.repartitionByRange(parts, *KEYS).sortWithinPartitions(*KEYS)
        .mapInArrow(compare_neighbours, SUFFIX_SCHEMA + ", same boolean, near boolean, edge boolean"),
        label)
    # two rows for each bucket at most, whatever the tokens
    alike, equal = Window.partitionBy("core"), Window.partitionBy("core", "span")
    edges = (marked.where("edge")
             .withColumns({"alike": F.count(F.lit(1)).over(alike), "equal": F.count(F.lit(1)).over(equal)})
             .withColumns({"same": F.col("same") | (F.col("equal") > 1),
                           "near": F.col("near") | (F.col("alike") > F.col("equal"))})
             .select(marked.columns))
    return marked.where("not edge").unionByName(edges).where("same or near").drop("edge")


def single_windows(affected: DataFrame, length: int) -> DataFrame:
    """Return each string of ``length`` bytes in the stretches that are only alike."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                near = [x for x in row["stretches"] if x["near"]]
                if not near:
                    continue
                windows = RangeHash(np.frombuffer(row["text"], np.uint8).astype(np.uint64)
                                    + np.uint64(1)).windows(length).view(np.int64)
                at = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in near])
                core = np.repeat([x["core"] for x in near], [x["last"] - x["first"] + 1 for x in near])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (core, windows[at], np.full(len(at), row["id"]), at, at)],
                    ["core", "span", "id", "first", "last"])

    return affected.where(F.exists("stretches", lambda x: x["near"])).mapInArrow(spell, SUFFIX_SCHEMA)


def cut_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts elsewhere too.

    Texts are taken as UTF-8 bytes, whole; strings do not cross documents, may
    overlap, and are judged on the input, so all copies of a passage go.
    Returns the documents that lose something: the id, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the other bytes, joined;
    they may not be valid UTF-8 by themselves).  Null and shorter texts lose
    nothing.  A row without an id takes no part.  Rows that repeat an id are
    copies of each other and share what is removed.
    """
    plain = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = repeated(sparse_suffixes(plain, length), "suffixes").groupBy("id").agg(
        F.collect_list(F.struct("core", "first", "last", "same", "near")).alias("stretches"))
    affected = stage(plain.join(found, "id"), "repeats")
    single = repeated(single_windows(affected, length), "windows").where("same").groupBy("id").agg(
        F.collect_set("first").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = np.frombuffer(row["text"], np.uint8)
                same = [x for x in row["stretches"] if x["same"]]
                first = np.array([x["first"] for x in same] + (row["windows"] or []), np.int64)
                end = np.array([x["last"] for x in same] + (row["windows"] or []), np.int64) + length
                gone = covered(np.minimum(first, len(text)), np.minimum(end, len(text)), len(text))
                if gone.any():
                    starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((row["id"], int(gone.sum()), starts, text[~gone].tobytes()))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["id", "n_removed", "n_spans", "kept"])

    return affected.join(single, "id", "left").mapInArrow(
        cut, "id long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
