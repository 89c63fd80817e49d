"""Hard negatives, whitening and web archives against plain computations."""

import base64
import gzip
import hashlib
import io
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import hard_negatives, warc
from starledger.llm.hard_negatives import mine_hard_negatives
from starledger.staging import new_folder
from starledger.llm.warc import archive_pages, read_archive, write_archive
from starledger.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, label int, anchor_id string"


def vector_rows(count, length, seed=3):
    """Made-up vectors, with copies, ties and rows that cannot take part."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count):
        vector = [float(x) for x in rng.normal(size=length).astype("float32")]
        out.append((i, out[i // 2][1] if i % 9 == 8 else vector, int(rng.integers(3)), "clash"))
    odd = [None, [None] * length, [math.nan] + [0.0] * (length - 1), [math.inf] * length]
    for i, vector in enumerate(odd):
        out.append((count + i, vector, 1, None))
    out.append((count + 7, [0.5] * length, None, None))
    out.append((None, [0.5] * length, 1, None))
    return out


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def hard_negatives_by_definition(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, [math.floor(x * 256) for x in v], label) for i, v, label, _ in usable(rows)
            if i is not None and label is not None]
    out = []
    for anchor, query, label in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [x for x in ranked if x[2] == label][:positives]:
            hard = [(s, i) for s, i, other in ranked
                    if other != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("length,row_block,anchor_block", [(20, 4096, 16384), (3, 50, 7)])
def test_hard_negatives(spark, monkeypatch, length, row_block, anchor_block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", row_block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchor_block)
    rows = vector_rows(300, length)
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    want = hard_negatives_by_definition(rows, lambda i: i % 10 == 0)
    assert len(want) > 200
    assert sorted(tuple(r) for r in found.collect()) == want


def test_hard_negatives_of_repeated_rows_and_none(spark):
    rows = vector_rows(60, 8)
    anchors = F.col("vec_id") % 10 == 0
    once = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), anchors)
    twice = mine_hard_negatives(spark.createDataFrame(rows + rows, VECTORS), anchors)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), anchors).count() == 0
    huge = [(i, [1e12 + i, -1e12], i % 2, None) for i in range(8)]
    assert mine_hard_negatives(spark.createDataFrame(huge, "vec_id long, embedding array<double>, label int, "
                                                     "x string"), anchors, scale=1).count() == 0


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr("starledger.llm.whitening.BLOCK_ROWS", 64)
    monkeypatch.setattr("starledger.llm.whitening.PRODUCT_BLOCKS", 1)
    rows = vector_rows(500, 12)
    got = whiten(spark.createDataFrame(rows, VECTORS)).collect()
    known = usable(rows)
    x = np.array([[math.floor(c * 256) for c in v] for _, v, _, _ in known])
    fit = np.unique(x, axis=0)
    n = len(fit)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(known) and n < len(known)
    assert all(r["identity_error"] < 1e-9 and r["n"] == n for r in got)
    for component in range(1, 5):
        own = {r["vec_id"]: r for r in got if r["component"] == component}
        want = (x - fit.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        have = np.array([own[i]["whitened"] for i, *_ in known])
        assert np.allclose(have, want * np.sign(have[0] * want[0]), atol=1e-9)
        assert math.isclose(own[0]["explained"], values[-component] / values.sum(), rel_tol=1e-9)
        assert own[0]["deviation"] == int(((n * x[0] - fit.sum(axis=0)) ** 2).sum())


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0]), (2, [2.0])], schema)).collect()
    assert {r["component"] for r in line} == {1} and len(line) == 3
    assert {round(abs(r["whitened"]), 9) for r in line} == {1.0}


PAGES = "page_id long, url string, html string, record_type int"


def page_rows():
    """Made-up pages: copies, empty and null ones, odd addresses, one long page."""
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 40}</p>\r\n\r\nWARC/1.1 é" * (i % 7), i) for i in range(300)]
    rows += [(300, None, None, 1), (301, "http://b.example/a b\r\nX: 1", "é" * 100_000, None), (302, "", "", None)]
    return rows


def pages_by_definition(rows):
    first = {}
    for page, _, html, _ in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        refers_to = first[html or ""] if first[html or ""] != page else None
        out.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "response" if refers_to is None else "revisit", refers_to))
    return sorted(out)


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 5000, "file_bytes": 900}])
def test_archive_round_trip(spark, sizes):
    rows = page_rows()
    got = archive_pages(spark.createDataFrame(rows, PAGES).repartition(5), **sizes)
    assert sorted(tuple(r) for r in got.select(*COLUMNS).collect()) == pages_by_definition(rows)
    payloads = {r["page_id"]: r["payload"] for r in got.where("record_type = 'response'").collect()}
    texts = {page: (html or "").encode() for page, _, html, _ in rows}
    assert all(texts[page] == payload for page, payload in payloads.items())


def files_of(folder):
    path = folder.removeprefix("file:") + "/records"
    out = {}
    for name in os.listdir(path):
        if name.endswith(".warc.gz"):
            with open(f"{path}/{name}", "rb") as file:
                out[name] = file.read()
    return out


def test_archives_are_the_same_in_every_run(spark):
    rows = page_rows()
    folders = [new_folder(spark, "archive") for _ in range(2)]
    for parts, folder in zip((2, 7), folders):
        manifest = write_archive(spark.createDataFrame(rows, PAGES).repartition(parts), folder,
                                 shard_bytes=20_000, file_bytes=2000)
        files = files_of(folder)
        assert {r["file"]: r["bytes"] for r in manifest.collect()} == {k: len(v) for k, v in files.items()}
    assert files_of(folders[0]) == files_of(folders[1]) and len(files) > 3
    text = b"".join(gzip.decompress(files[k]) for k in sorted(files)).decode()
    keys = [int(line.split(": ")[1]) for line in text.split("\r\n") if line.startswith("Record-Key: ")]
    assert keys == sorted(r[0] for r in rows)


def test_archive_of_repeated_rows_rows_without_id_and_none(spark):
    rows = [(1, "u", "a", 0), (1, "u", "a", 0), (None, "u", "a", 0), (None, "u", "a", 0), (2, "u", "a", 0),
            (3, "u", "", 0), (4, "u", None, 0)]
    got = archive_pages(spark.createDataFrame(rows, PAGES), revisit_bytes=1).select(
        "page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, "response", None), (1, "revisit", 1), (2, "revisit", 1), (None, "response", None),
        (None, "response", None), (3, "response", None), (4, "response", None)], key=repr)
    assert archive_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_a_damaged_payload_is_noticed(spark, monkeypatch):
    folder = new_folder(spark, "archive")
    write_archive(spark.createDataFrame([(1, "u", "abc", 0)], PAGES), folder)
    assert read_archive(spark, folder).count() == 1
    record = warc.page_record(1, "u", b"abc", hashlib.sha1(b"xyz").digest(), 0, None, "2000-01-01T00:00:00Z")
    with gzip.open(io.BytesIO(record)) as stream, pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(stream))
