"""Web archives (WARC files) written and read by many tasks at once.

Records are sorted by their id and dealt into shards by exact ranges, so the
same table gives the same files, byte for byte, on any cluster.  A task writes
its shards one record after another, each in a gzip member of its own, and
begins a new file when the current one is large enough.  Headers and digests are
made afresh from the payloads.

A file is written under a temporary name and renamed when it is complete.  A task
that is repeated after a loss replaces its files by equal ones.  The manifest lists
all files and is written last: an archive without one is not finished.

Of records with equal payloads the first is stored in full, and the others refer
to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.ranking import global_rank
from starledger.staging import new_folder, stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "file string, shard long, records long, bytes long"
RECORD_SCHEMA = ("id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")
READ_BYTES = 1 << 24


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", folder)))


def digest_text(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record_name(key: int | None, digest: bytes, copy: int) -> str:
    """A record's own id, the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest.hex()}/{copy}')}>"


def member(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One record as a gzip member without a time stamp."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block
                           + b"\r\n\r\n") + packer.flush()


def page_record(key: int | None, url: str | None, payload: bytes, digest: bytes, copy: int,
                refers_to: int | None, date: str) -> bytes:
    """A page as a response record, or as a revisit of the record ``refers_to``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    return member([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_name(key, digest, copy)), ("Record-Key", key), ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", digest_text(digest)),
        ("WARC-Block-Digest", digest_text(hashlib.sha1(block).digest())),
        ("WARC-Refers-To", record_name(refers_to, digest, 0) if revisit else None),
        ("Refers-To-Key", refers_to), ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response")], block)


class ShardWriter:
    """Writes the records of a shard to files of about ``file_bytes`` compressed bytes."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self._store, self._folder = open_store(folder)
        self._shard, self._file_bytes, self._date = shard, file_bytes, date
        self._number, self._file = 0, None
        self.files = []

    def write(self, record: bytes) -> None:
        if self._file is None:
            self._name = f"records-{self._shard:06d}-{self._number:04d}.warc.gz"
            self._draft = f"{self._folder}/_{self._name}.{uuid.uuid4().hex}"
            self._file, self._records = self._store.open_output_stream(self._draft, compression=None), 0
            self._bytes = self._file.write(member([
                ("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_name(None, self._name.encode(), 0)),
                ("WARC-Date", self._date), ("WARC-Filename", self._name),
                ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
        self._bytes += self._file.write(record)
        self._records += 1
        if self._bytes >= self._file_bytes:
            self.close()

    def close(self) -> None:
        """Complete the current file under its final name."""
        if self._file is not None:
            self._file.close()
            self._store.move(self._draft, f"{self._folder}/{self._name}")
            self.files.append((self._name, self._shard, self._records, self._bytes))
            self._file, self._number = None, self._number + 1


def shard_starts(keys: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first id of each shard but the first: one number for every ``shard_bytes`` of payload."""
    rows, size = keys.agg(F.count("id"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, min(rows, -(-size // shard_bytes)))
    if shards == 1:
        return np.zeros(0, np.int64)
    ranked = global_rank(keys.where("id is not null").select("id"), [F.col("id")], "rank")
    each = -(-rows // shards)
    starts = ranked.where((F.col("rank") - 1) % each == 0).select("id").distinct().collect()
    return np.sort(np.array([r[0] for r in starts], np.int64))[1:]


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", revisit_bytes: int = 0, shard_bytes: int = 1 << 26,
                  file_bytes: int = 1 << 28, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record for each row of ``pages`` to the new folder ``folder``.

    Of equal payloads of at least ``revisit_bytes`` bytes the row with the
    smallest id becomes a response record and the others revisit it.  A null
    payload counts as empty, a null URL leaves its header out, and characters
    that a header cannot hold are percent-encoded.  A row without an id is always
    a response.  Rows that repeat both id and payload revisit the first of them.
    An empty table gives an archive without files.  ``date`` is given to all
    records.  Returns the manifest: ``file``, ``shard``, ``records``, ``bytes``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    plain = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    keys = stage(plain.select("id", "digest", F.octet_length("payload").cast("long").alias("size")), "keys")
    repeated = (keys.where(F.col("size") >= revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    revisits = keys.join(repeated, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()
    starts = shard_starts(keys, shard_bytes)

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.fillna(np.iinfo(np.int64).min).astype("int64") if ids.isna().any() else ids
        return pd.Series(np.searchsorted(starts, known.to_numpy(), side="right"))

    # what a page refers to travels by itself and meets the page in its shard, just before it
    empty = {"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")}
    both = revisits.withColumns(empty).unionByName(plain.withColumn("refers_to", F.lit(None).cast("long")))
    order = ["shard", "id", "digest", F.col("refers_to").asc_nulls_last(), "url"]
    dealt = (both.withColumn("shard", shard_of("id")).repartition(len(starts) + 1, "shard")
             .sortWithinPartitions(*order).select("shard", "id", "digest", "refers_to", "url", "payload"))
    archive = f"{folder}/records"
    store, path = open_store(archive)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, files, target, last, copy = None, [], None, None, 0
        current = None
        for batch in batches:
            for shard, key, digest, refers_to, url, content in zip(*[c.to_pylist() for c in batch.columns]):
                if shard != current:
                    if writer:
                        writer.close()
                        files += writer.files
                    writer, current = ShardWriter(archive, shard, file_bytes, date), shard
                if content is None:
                    target = (key, digest, refers_to)
                    continue
                copy = copy + 1 if (key, digest) == last else 0
                last = (key, digest)
                first = target[2] if target and target[:2] == last else None
                if first is None and copy and key is not None and len(content) >= revisit_bytes:
                    first = key
                writer.write(page_record(key, url, content, digest, copy, first, date))
        if writer:
            writer.close()
            files += writer.files
        names = [x.split()[0] for x in MANIFEST_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in files], pa.schema(
            [("file", pa.string()), ("shard", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64())]))

    dealt.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_fields(stream) -> dict[str, str]:
    """Header lines up to an empty one."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream) -> Iterator[tuple]:
    """The pages of an open WARC file; a payload that does not match its digest is an error."""
    while stream.readline():
        fields = read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        stream.readline(), stream.readline()
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest, first = fields["warc-payload-digest"], fields.get("refers-to-key")
        if fields["warc-type"] == "response" and digest != digest_text(hashlib.sha1(payload).digest()):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        key = fields.get("record-key")
        yield (None if key is None else int(key), fields.get("warc-target-uri"), size, digest.removeprefix("sha1:"),
               fields["warc-type"], None if first is None else int(first),
               payload if fields["warc-type"] == "response" else None)


def read_archive(spark: SparkSession, folder: str, id_col: str = "page_id") -> DataFrame:
    """Read an archive back: one row for each record, from the files that its manifest lists.

    Columns: the id, ``url``, ``payload_bytes`` and ``payload_digest`` (bare
    base32 SHA-1) of the full payload, ``record_type``, ``refers_to`` and
    ``payload``, which is null for a revisit.
    """
    archive = f"{folder}/records"
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(archive)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            held, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for record in read_records(stream):
                    held.append(record)
                    size += len(record[-1] or b"") + 200
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest").select("file")
    tasks = max(1, manifest.count())
    return manifest.repartition(tasks, "file").mapInArrow(read, RECORD_SCHEMA).withColumnRenamed("id", id_col)


def archive_pages(pages: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write ``pages`` as an archive and return what is read back from it.

    Without a ``folder`` the files go to shared scratch storage and last as long
    as the application.
    """
    folder = folder or new_folder(pages.sparkSession, "archive")
    write_archive(pages, folder, **options)
    return read_archive(pages.sparkSession, folder, options.get("id_col", "page_id"))
