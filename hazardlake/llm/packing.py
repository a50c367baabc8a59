"""Packing of tokenized documents into training sequences of fixed length.

Every task packs the documents of its partition as they arrive. A document of more than one
sequence fills whole sequences first; what remains is placed by the sum-of-squares rule: among
all fill levels that can take it, and a new window, it goes where the sum of the squared counts
of partly filled windows becomes smallest. The counts live in one array indexed by fill level.

Windows still open at the end of a partition are joined and cut anew into full sequences; the
last tokens go into sequences whose length is a power of two, which need no padding. The same
happens whenever a task holds more than ``MAX_OPEN`` open windows, which bounds its memory.

A null text counts as empty and gives the end id alone; an empty table gives no rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazardlake.llm.bpe import load_bpe
from hazardlake.llm.tokenizer_files import tokenizer_file
from hazardlake.sources.tables import read_table

#: Open windows a task holds before it closes them.
MAX_OPEN = 4096
#: Bytes of ids in one batch of results.
BATCH_BYTES = 8 << 20
#: Written after every document.
END_ID = 0
SPECIAL_TOKENS = (("<|endoftext|>", 50256),)

PIECE_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * at]),
                self._replace(start=self.start + at, ids=self.ids[4 * at:]))


class Packer:
    """Online packer; its methods yield finished sequences as lists of pieces."""

    def __init__(self, capacity: int = 1024, max_open: int = MAX_OPEN):
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def level_for(self, size: int) -> int:
        """Fill level whose window takes ``size`` more ids at the least sum of squares; 0: a new one."""
        room = self.capacity - size
        here, after = self.counts[1:room + 1], self.counts[1 + size:]
        change = np.where(here > 0, 2 * (after - here) + 2, np.iinfo(np.int64).max)
        if not len(change):
            return 0
        if here[-1]:
            change[-1] -= 1
        fullest = room - int(np.argmin(change[::-1]))
        return fullest if change[fullest - 1] <= 2 * self.counts[size] + 1 else 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[Piece]]:
        """Take a whole document."""
        piece = Piece(doc_id, 0, ids, len(ids) // 4)
        while len(piece.ids) >= 4 * self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if piece.ids:
            yield from self._place(piece)
        if self.counts.sum() > self.max_open:
            yield from self._join()

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        size = len(piece.ids) // 4
        level = self.level_for(size)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + size == self.capacity:
            yield window
        else:
            self.windows[level + size].append(window)
            self.counts[level + size] += 1

    def _take_open(self) -> tuple[deque[Piece], int]:
        """Remove all open windows; their pieces and the number of ids in them."""
        pieces = deque(piece for level in self.windows for window in level for piece in window)
        total = int(self.counts @ np.arange(self.capacity + 1))
        self.counts[:] = 0
        self.windows = [[] for _ in range(self.capacity)]
        return pieces, total

    def _join(self) -> Iterator[list[Piece]]:
        """Cut the contents of all open windows into full sequences; less than one stays open."""
        pieces, total = self._take_open()
        yield from _cut(pieces, [self.capacity] * (total // self.capacity))
        if pieces:
            self.windows[total % self.capacity].append(list(pieces))
            self.counts[total % self.capacity] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close every window: full sequences, then lengths that are powers of two."""
        yield from self._join()
        pieces, total = self._take_open()
        yield from _cut(pieces, [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1])


def _cut(pieces: deque[Piece], sizes: list[int]) -> Iterator[list[Piece]]:
    """Take sequences of the given lengths off the front of ``pieces``."""
    for size in sizes:
        window = []
        while size:
            piece = pieces.popleft()
            if len(piece.ids) > 4 * size:
                piece, rest = piece.cut(size)
                pieces.appendleft(rest)
            window.append(piece)
            size -= len(piece.ids) // 4
        yield window


def _rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[pa.RecordBatch]:
    """One row per piece, in batches of about ``BATCH_BYTES``."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), PIECE_TYPES.types)], schema=PIECE_TYPES)

    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            length = len(piece.ids) // 4
            rows.append((piece.doc_id, piece.start, length, piece.ids, piece.doc_tokens, sequence_id, offset))
            offset += length
        size += 4 * offset
        if size >= BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def pack(docs: DataFrame, rank_file: str, capacity: int = 1024) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences; one row per piece.

    ``ids`` holds the piece's packed ids, ``start`` its place in the document and ``offset``
    its place in the sequence. Sequence ids are unique over all partitions. Rows without a
    doc_id are packed too and keep the null.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = load_bpe(rank_file, SPECIAL_TOKENS), Packer(capacity)
        end = END_ID.to_bytes(4, "little")

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(doc_id, bpe.encode(text.as_py() or "") + end)
            bpe.words.clear()  # the Python worker lives on and serves other steps
            yield from packer.finish()

        return _rows(sequences(), TaskContext.get().partitionId() << 33)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        packed, from_arrow_schema(PIECE_TYPES))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 1024 ids, with a checksum per piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
