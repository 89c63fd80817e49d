"""Token ids in fixed-width packed files.

Texts are encoded with a tokenizer and stored in blocks.  A block holds the
ids of some neighbouring documents, each id in the fewest bits that the
vocabulary needs, most significant bit first, together with its documents' ids
and lengths and its place in the whole sequence.  Any id is found by
arithmetic, and numpy unpacks a block in one step.  Blocks are rows of Parquet
files that Spark writes, so they can live in any store Spark writes to.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.staging import new_folder

BLOCK_IDS = 1 << 18
CACHED_PIECES = 600_000
CACHED_BYTES = 100
JOINED_PIECES = 1000
BLOCK_SCHEMA = ("part int, block int, part_start long, n_ids long, width int, "
                "doc_ids array<long>, lengths array<long>, packed binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack unsigned integers below 2**width into ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f">u{width // 8}").tobytes()
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint32)
    bits = (ids.astype(np.uint32)[:, None] >> shifts) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel()).tobytes()


def unpack(packed: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """Read ``count`` ids of a packed block, from id number ``start`` on."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f">u{width // 8}", count, start * width // 8).astype(np.uint32)
    first, last = start * width, (start + count) * width
    raw = np.frombuffer(packed, np.uint8)[first // 8:(last + 7) // 8]
    bits = np.unpackbits(raw)[first % 8:first % 8 + count * width].reshape(count, width)
    return bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width - 1, -1, -1, dtype=np.uint32))


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


SPACE = _table((0x09, 0x0A), (0x0D, 0x0D), (0x20, 0x20))
# Bytes that begin a character which is surely no white space.  C2, E1, E2 and E3 may begin
# white space; < and [ begin most special tokens, before which white space is split otherwise.
SOLID = _table((0x21, 0x3B), (0x3D, 0x5A), (0x5C, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
LETTER_OR_DIGIT = _table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
MARK = _table((0x21, 0x2F), (0x3A, 0x3B), (0x3F, 0x3F))
SPACES, SOLIDS = (frozenset(np.flatnonzero(x).tolist()) for x in (SPACE, SOLID))


def word_starts(text: np.ndarray) -> np.ndarray:
    """Mark places where UTF-8 text may be cut without changing its byte-level tokens.

    The usual pattern of such tokenizers always begins a new token at the last
    white space before another character, and at a mark after a letter or digit.
    The latter is used only where no word follows the mark at once.
    """
    starts = np.zeros(len(text), bool)
    starts[:-1] = SPACE[text[:-1]] & SOLID[text[1:]]
    starts[1:-1] |= LETTER_OR_DIGIT[text[:-2]] & MARK[text[1:-1]] & (MARK | SPACE)[text[2:]]
    return starts


class Encoder:
    """Encodes whole texts, remembering the ids of words it has met.

    Texts are cut where a byte-level tokenizer with the usual pattern always
    begins a new token, so equal words have equal ids.  A tokenizer of any other
    kind, or with special tokens that look beyond themselves or hold such a
    place, gets each text in one piece.  Common words come early, so the first
    ``CACHED_PIECES`` are kept for good.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings.get("pre_tokenizer") or {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not settings.get("normalizer")
                          and not any(x["single_word"] or x["lstrip"] or x["rstrip"] or self._may_be_cut(x["content"])
                                      for x in settings.get("added_tokens") or ()))

    @staticmethod
    def _may_be_cut(token: str) -> bool:
        """Whether a text may be cut inside this special token or in the white space before it."""
        data = token.encode()
        return bool(SOLID[data[0]]) or any(
            word_starts(np.frombuffer(data + after, np.uint8))[1:len(data)].any() for after in (b"x", b"..", b" "))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_joined(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces that begin with white space and a word as one text.

        That costs far less than one by one.  A byte-level token has a character for
        each byte that it stands for, so its length tells where a piece ends.  If the
        lengths do not add up, each piece is encoded alone.
        """
        ids = self._encode([b"".join(pieces).decode()])[0]
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, np.uint32)])
        piece_ends = np.cumsum(list(map(len, pieces)))
        last = np.searchsorted(token_ends, piece_ends)
        if not np.array_equal(token_ends[-1:], piece_ends[-1:]) or (token_ends[last] != piece_ends).any():
            return self._encode(list(map(bytes.decode, pieces)))
        cuts = [0, *((last + 1) * 4).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_pieces(self, new: list[bytes]) -> dict[bytes, bytes]:
        joined = [x for x in new if len(x) > 1 and x[0] in SPACES and x[1] in SOLIDS]
        alone = list(set(new).difference(joined))
        found = dict(zip(alone, self._encode(list(map(bytes.decode, alone)))))
        for at in range(0, len(joined), JOINED_PIECES):
            some = joined[at:at + JOINED_PIECES]
            found.update(zip(some, self._encode_joined(some)))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_piece:
            return [np.frombuffer(x, np.uint32) for x in self._encode(texts)]
        coded = list(map(str.encode, texts))
        data, sizes = b"".join(coded), np.array(list(map(len, coded)), np.int64)
        text_ends = np.cumsum(sizes)
        starts = word_starts(np.frombuffer(data, np.uint8))
        starts[text_ends[sizes > 0] - 1] = False  # judged together with the next text
        starts[(text_ends - sizes)[sizes > 0]] = True
        bounds = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()

        known, distinct = self._known, words.dictionary.to_pylist()
        fresh = self._encode_pieces([x for x in distinct if x not in known])
        found = [fresh[x] if x in fresh else known[x] for x in distinct]
        if len(known) < CACHED_PIECES:
            known.update((x, ids) for x, ids in fresh.items() if len(x) <= CACHED_BYTES)

        # the ids of the distinct words stand in a row; each word of the texts takes its own from there
        lengths = np.array(list(map(len, found)), np.int64) // 4
        which = words.indices.to_numpy()
        begins = np.append(0, np.cumsum(lengths[which]))
        source = np.repeat((np.cumsum(lengths) - lengths)[which] - begins[:-1], lengths[which])
        ids = np.frombuffer(b"".join(found), np.uint32)[source + np.arange(begins[-1])]
        return np.split(ids, begins[np.searchsorted(bounds, text_ends)])[:len(texts)]


@cache
def encoder_for(path: str) -> Encoder:
    """The encoder of this process; it outlives a task, and so does what it remembers."""
    return Encoder(path)


def vocabulary_width(path: str) -> int:
    """Bits that hold every id of the tokenizer's vocabulary."""
    from tokenizers import Tokenizer

    return max(1, int(Tokenizer.from_file(path).get_vocab_size() - 1).bit_length())


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", by_id: bool = True) -> str:
    """Encode every whole text, append ``end_id`` to each, and write packed blocks.

    Documents go in ascending order of their id (nulls first, equal ids by
    text), or with ``by_id=False`` in the order in which they are read.  A null
    text counts as empty and is stored as the end id alone.  ``folder`` gets
    two tables: ``blocks``, and ``parts`` with the place of each part's first
    id.  An empty table gives empty ones.
    """
    width = vocabulary_width(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), encoder_for(tokenizer)
        number = start = size = 0
        doc_ids, ids = [], []

        def block() -> pa.RecordBatch:
            lengths = [len(x) for x in ids]
            values = [[part], [number], [start], [sum(lengths)], [width], [doc_ids], [lengths],
                      [pack(np.concatenate(ids), width)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [x or "" for x in rows.column(1).to_pylist()]
                for doc_id, found in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, np.uint32(end_id)))
                    size += len(found) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        number, start, size, doc_ids, ids = number + 1, start + size, 0, [], []
        if ids:
            yield block()

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if by_id:
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        plain = plain.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    plain.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{folder}/blocks")
    # one row for each part; the window over all of them is as small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
     .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{folder}/parts"))
    return folder


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Read packed blocks back: one row for each document.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, ``ids_crc32`` of the ids as little-endian
    32-bit integers, and with ``with_ids`` the ``ids`` themselves.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                each = np.split(ids, ends[:-1])
                columns = [pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["start"] + ends - row["lengths"]),
                           pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    starts = spark.read.parquet(f"{folder}/parts").select("part", F.col("start").alias("part_at"))
    blocks = spark.read.parquet(f"{folder}/blocks").join(F.broadcast(starts), "part").select(
        (F.col("part_at") + F.col("part_start")).alias("start"), "n_ids", "width", "doc_ids",
        "lengths", "packed")
    return blocks.mapInArrow(decode, schema)


def tokenize_documents(docs: DataFrame, tokenizer: str, folder: str | None = None,
                       **options) -> DataFrame:
    """Write ``docs`` as packed token files and return what is read back from them.

    Without a ``folder`` the files go to shared scratch storage and last as
    long as the application.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    return read_tokens(docs.sparkSession, write_tokens(docs, tokenizer, folder, **options))
