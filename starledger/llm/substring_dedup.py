"""Removing word passages that an earlier document already has: seed and extend.

Seeds are winnowed anchors: every window of the given number of words has one,
chosen by its own content, so equal windows have equal seeds.  Documents are
joined on their seeds.  A seed is then extended both ways, over all the windows
that belong to it: in one step where an earlier document holds the whole
stretch, and window by window where a shared passage begins or ends.  The
windows found run together into maximal repeats, all at least one window long.

A seed that very many documents share never brings them together: it is
aggregated to its smallest document before the shuffle and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.rolling import (RangeHash, anchored_stretches, covered, split_words,
                                    text_blocks)
from starledger.staging import stage

GRAM = 3
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def seeds(docs: DataFrame, length: int) -> DataFrame:
    """Return each seed of ``docs`` (id, text) with the windows that belong to it."""
    reach = max(1, length * 5 // 8)
    gram = min(GRAM, length - reach + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                words = split_words(block)
                found = anchored_stretches(words.hash, words.offsets, length, reach, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (found.core, found.span, ids[block.first + found.doc],
                                           found.first, found.last)],
                    ["core", "span", "id", "first", "last"])

    return docs.mapInArrow(cut, "core long, span long, id long, first long, last long")


def join_on_seeds(found: DataFrame) -> DataFrame:
    """Keep the seeds that another document has too.

    ``whole``: an earlier document has the seed's whole stretch.  ``partly``:
    this is the first document with the stretch, and the seed has others, so
    that single windows may repeat.
    """
    stretches = found.groupBy("core", "span").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    cores = (stretches.groupBy("core").agg(F.min("earliest").alias("a"), F.max("latest").alias("b"),
                                           F.count(F.lit(1)).alias("variants"))
             .where("a < b").select("core", "variants"))
    shared = stretches.join(cores, "core").where("variants > 1 or earliest < latest")
    return found.join(shared, ["core", "span"]).select(
        "core", "id", "first", "last", (F.col("earliest") < F.col("id")).alias("whole"),
        ((F.col("earliest") == F.col("id")) & (F.col("variants") > 1)).alias("partly")
    ).where("whole or partly")


def extend(affected: DataFrame, length: int) -> DataFrame:
    """Return (id, at) for the windows around partly shared seeds that came earlier."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            rows = batch.select(["id", "stretches"]).to_pylist()
            for block in text_blocks(texts):
                words = split_words(block)
                windows = RangeHash(words.hash).windows(length).view(np.int64)
                for doc, row in enumerate(rows[block.first:block.last]):
                    partly = [x for x in row["stretches"] if x["partly"]]
                    if not partly:
                        continue
                    at = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in partly])
                    core = np.repeat([x["core"] for x in partly],
                                     [x["last"] - x["first"] + 1 for x in partly])
                    at = at[at + length <= words.offsets[doc + 1] - words.offsets[doc]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (core[:len(at)], windows[words.offsets[doc] + at],
                                               np.full(len(at), row["id"]), at)],
                        ["core", "window", "id", "at"])

    single = affected.where(F.exists("stretches", lambda x: x["partly"])).mapInArrow(
        spell, "core long, window long, id long, at long")
    earliest = (single.groupBy("core", "window")
                .agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
                .where("earliest < latest"))
    return single.join(earliest, ["core", "window"]).where("id > earliest").select("id", "at")


def cut_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in an earlier document.

    A window is ``length`` consecutive words, and earlier means a smaller id;
    words are runs of characters other than blank and 0x09-0x0D, unchanged.
    Windows are judged on the input.  Returns the documents that lose
    something: the id, ``n_removed`` and ``kept`` (the other words, joined by
    one blank).  Null and shorter texts lose nothing, a row without an id
    takes no part, and rows with equal ids never count as earlier.
    """
    plain = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = join_on_seeds(seeds(plain, length)).groupBy("id").agg(
        F.collect_list(F.struct("core", "first", "last", "whole", "partly")).alias("stretches"))
    affected = stage(plain.join(shared, "id"), "passages")
    single = extend(affected, length).groupBy("id").agg(F.collect_set("at").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                whole = [x for x in row["stretches"] if x["whole"]]
                first = np.array([x["first"] for x in whole] + (row["windows"] or []), np.int64)
                end = np.array([x["last"] for x in whole] + (row["windows"] or []), np.int64) + length
                gone = covered(np.minimum(first, len(words)), np.minimum(end, len(words)), len(words))
                if gone.any():
                    out.append((row["id"], int(gone.sum()), b" ".join(compress(words, ~gone)).decode()))
            columns = list(zip(*out)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                ["id", "n_removed", "kept"])

    return affected.join(single, "id", "left").mapInArrow(
        cut, "id long, n_removed long, kept string").withColumnRenamed("id", id_col)
