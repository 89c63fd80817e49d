"""Vectorised hashing of whole texts: words, shingles and sliding windows.

All functions work on a block: the UTF-8 bytes of some neighbouring documents
of one Arrow batch, end to end, with their offsets.  A hash of any range of
elements comes from one running sum of a polynomial over 64-bit integers, so
its cost does not depend on the length of the range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 19
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i in 0..n."""
    if len(_POWERS["up"]) <= n:
        size = max(2 * n, 2 * BLOCK_BYTES)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n + 1], _POWERS["down"][:n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHash:
    """Hashes of ranges [start, end) of a sequence of 64-bit elements."""

    def __init__(self, elements: np.ndarray):
        up, self._down = _powers(len(elements))
        self._sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(elements * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` elements, by start position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self._sums[length:] - self._sums[:n]) * self._down[:n]


@dataclass
class Block:
    """Rows first..last-1 of a batch: their bytes, and where each text starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; null counts as empty.

    A text is never divided: a longer one has a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, last, raw[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def split_words(block: Block, lower: bool = False) -> Words:
    """Words are maximal runs of bytes other than blank and 0x09-0x0D."""
    data = lower_ascii(block.data) if lower else block.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = mix(RangeHash(data.astype(np.uint64) + np.uint64(1))(start, end)
                 + (end - start).astype(np.uint64))
    return Words(start, end, hashes, np.searchsorted(start, block.offsets))


def shingles(words: Words, doc: int, size: int, hashes: RangeHash) -> np.ndarray:
    """Sorted distinct hashes of a document's shingles of ``size`` words.

    A document with fewer words has its whole sequence as one shingle, and a
    document without words has none.
    """
    lo, hi = words.offsets[doc], words.offsets[doc + 1]
    if hi == lo:
        return np.zeros(0, np.uint64)
    length = min(size, hi - lo)
    start = np.arange(lo, hi - length + 1)
    return np.unique(mix(hashes(start, start + length) + np.uint64(length)))


@dataclass
class Stretches:
    """Runs of neighbouring windows that share one anchor.

    ``first`` and ``last`` are the starts of a run's first and last window,
    counted from the start of document ``doc``; ``core`` is the hash of the
    elements after the anchor that all its windows hold, ``span`` the hash of
    everything they cover.
    """

    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    span: np.ndarray


def anchored_stretches(elements: np.ndarray, offsets: np.ndarray, window: int,
                       reach: int, gram: int) -> Stretches:
    """Winnow the windows of ``window`` elements of every document of a block.

    A window's anchor is the position with the smallest hash of ``gram``
    elements among its first ``reach`` positions (the leftmost of equals).  It
    depends on the window's own content alone, so two equal windows have the
    same anchor, and the same core after it, wherever they stand.
    """
    hashes = RangeHash(elements)
    n = len(elements) - window + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return Stretches(none, none, none, none, none)
    least = (mix(hashes.windows(gram)) & np.uint64(0xFFFFFFFF00000000))
    least |= np.arange(len(least), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[:width - reach], least[reach - width:])
    anchor = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], sizes)[:n]
    start = np.flatnonzero(np.arange(n) + window <= ends)
    if len(start) == 0:
        return Stretches(none, none, none, none, none)
    anchor = anchor[start]
    fresh = np.flatnonzero(np.concatenate(
        [[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
    first = start[fresh]
    last = start[np.concatenate([fresh[1:], [len(start)]]) - 1]
    anchor = anchor[fresh]
    doc = np.searchsorted(offsets, first, "right") - 1
    core = mix(hashes(anchor, anchor + (window - reach + 1)))
    span = mix(hashes(first, last + window) + (last - first).astype(np.uint64))
    return Stretches(doc, first - offsets[doc], last - offsets[doc],
                     core.view(np.int64), span.view(np.int64))


def covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Mark which of ``size`` elements lie in any of the ranges [first, end)."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0
