"""Hashed words of Arrow string columns, computed over whole batches with numpy.

A word is a run of bytes other than space and the ASCII controls tab to carriage return.
Every word gets a 64-bit hash of its bytes, so that windows and shingles of words can be
compared, sorted and joined as integers. Two different words (or windows) share a hash
with a chance of about 2**-60 per pair, which the operators built on this module accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the memory of a batch whatever the length of its texts.
BLOCK_BYTES = 1 << 20
#: Bytes of text put into one group of documents by :func:`text_groups`.
GROUP_BYTES = 4 << 20

#: The bytes that words consist of: all but space and the controls from tab to carriage return.
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: ASCII letters, and all bytes of characters beyond ASCII.
LETTERS = np.array([chr(byte).isalpha() or byte >= 128 for byte in range(256)])

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Words of a batch of texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random value per byte, that of a-z for A-Z if case is folded."""
    values = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@cache
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n."""
    up, down = (np.full(n, b, np.uint64) for b in (base, pow(base, -1, 2**64)))
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES
    while size < n:
        size *= 2
    return _powers(int(base), size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets that delimit each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = False, word_bytes: np.ndarray = NOT_SPACE,
               part_bytes: int | None = None) -> Words:
    """Split texts into words and hash each; ``fold_case`` makes A-Z equal to a-z.

    ``word_bytes`` tells for each byte whether words consist of it. Words of more than ``part_bytes``
    bytes are cut into parts of that size, each a word of its own.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    stops = ~inside
    stops[offsets] = True
    behind = np.zeros(len(data) + 1, bool)
    behind[1:] = inside[:-1]
    ends = np.flatnonzero(stops & behind)
    if part_bytes and len(starts):
        parts = -(-(ends - starts) // part_bytes)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + number * part_bytes
        ends = np.minimum(starts + part_bytes, np.repeat(ends, parts))
    values = _byte_values(fold_case)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")))
        up, down = _power_tables(_BYTE_BASE, int(ends[to - 1] - origin))
        part = values[data[origin:ends[to - 1]]]
        part *= up[:len(part)]
        part *= inside[origin:ends[to - 1]]
        begin = starts[at:to] - origin
        hashes[at:to] = np.add.reduceat(part, begin) * down[begin]
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows of ``length`` words within one text, and their hashes."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n - length + 1, np.uint64)
    scale = np.uint64(1)
    for k in range(length):
        total += words.hashes[k:n - length + 1 + k] * scale
        scale = np.uint64(int(scale) * int(_WORD_BASE) % 2**64)
    inside = np.ones(n - length + 1, bool)
    for k in range(1, length):
        crossing = words.first[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    at = np.flatnonzero(inside)
    return at, mix(total[at])


def text_groups(batches: Iterator[pa.RecordBatch], column: str,
                group_bytes: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``group_bytes`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + group_bytes, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
