"""Exact de-duplication of documents with counting quotient filters.

Every task counts the 64-bit fingerprints of its documents in a counting
quotient filter: the leading bits of a fingerprint (its quotient) name a run,
and the run holds the remaining bits in order, each with its count.  Runs of
the same quotient merge without loss, since both are sorted.  Only documents
whose fingerprint has a total above one go on to be compared byte by byte,
through a SHA-256 digest of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.staging import stage

FILTER_ENTRIES = 1 << 21
RUN_ENTRIES = 1 << 17


def merge_counts(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge entries of one or more filters: distinct sorted values, summed counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]]))
    return remainders[first], np.add.reduceat(counts, first)


def filter_runs(fingerprints: np.ndarray, quotient_bits: int) -> pa.RecordBatch:
    """Build a filter over ``fingerprints`` and return its runs, one row each."""
    values, counts = merge_counts(fingerprints.view(np.uint64), np.ones(len(fingerprints), np.int64))
    quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
    remainders = (values & np.uint64((1 << (64 - quotient_bits)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], quotients[1:] != quotients[:-1]]))
    offsets = pa.array(np.append(first, len(values)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[first]), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts))], ["quotient", "remainders", "counts"])


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return (fingerprint, copies) for the values that column holds more than once."""
    bits = max(1, int(np.ceil(np.log2(max(1, fingerprints.count() / RUN_ENTRIES)))) + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += len(held[-1])
            if size >= FILTER_ENTRIES:
                yield filter_runs(np.concatenate(held), bits)
                held, size = [], 0
        if size:
            yield filter_runs(np.concatenate(held), bits)

    def merge(runs: pa.Table) -> pa.Table:
        runs = runs.combine_chunks()
        values, counts = merge_counts(runs["remainders"].combine_chunks().flatten().to_numpy(),
                                      runs["counts"].combine_chunks().flatten().to_numpy())
        values, counts = values[counts > 1], counts[counts > 1]
        whole = values.view(np.uint64) | np.uint64(runs["quotient"][0].as_py() << (64 - bits))
        return pa.table({"fingerprint": whole.view(np.int64), "copies": counts})

    runs = fingerprints.mapInArrow(build, "quotient long, remainders array<long>, counts array<long>")
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint long, copies long")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Return one row for each row of ``docs``, with the group of equal texts it is in.

    Columns: the id, ``keep_id`` (the largest id of the group, whose document
    stays), ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when
    their bytes are; a null text counts as empty.  Rows that repeat an id are
    copies like any others, and all rows with the id that stays are marked as
    kept.  A group of null ids alone keeps all of them, with a null
    ``keep_id``.  An empty table gives an empty result; further columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = stage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("fingerprint"),
                               F.sha2(text, 256).alias("text_sha256")), "fingerprints")
    repeated = repeated_fingerprints(prints.select("fingerprint"))
    groups = (prints.join(repeated, "fingerprint", "left_semi")
              .groupBy("text_sha256").agg(F.max("id").alias("keep_id"),
                                          F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").withColumn("grouped", F.lit(True)))
    keep = F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("id"))
    return prints.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
