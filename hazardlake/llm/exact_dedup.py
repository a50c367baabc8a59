"""Exact deduplication through an index of live digests behind cuckoo filters.

The index is a table of one row per distinct text: its digest, the largest id that has it and
the number of copies. Each partition of digests is kept by a :class:`DigestIndex`: a cuckoo
filter answers most lookups of new digests with a certain no; a hit is verified against the
digests stored in the same bucket. Digests can be deleted again, for texts that were taken
down. When an insertion overflows the filter, it is rebuilt at twice the size from the
stored digests.

Copies are combined within map tasks before they reach the index, so a text that fills a
third of the corpus arrives as a few rows. A null text counts as empty; empty texts are
copies of one another. Rows that repeat an id and a text count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.sources.tables import read_table

#: Rows of one digest are combined in so many parts before the index combines these.
SPREAD = 16

INDEX_FIELDS = "digest binary, keep_id long, group_size long"
_EMPTY, _HOLD, _ADD, _REMOVE = 0, 0, 1, 2


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion: four 16-bit fingerprints a bucket."""

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1
        self.table = np.zeros((buckets, self.SLOTS), np.uint16)

    def places(self, key: int) -> tuple[int, int, int]:
        """Fingerprint of a key and its two buckets; each follows from the other."""
        mark = (key >> 48) or 1
        bucket = key & self.mask
        return mark, bucket, self._other(bucket, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, key: int) -> bool:
        mark, one, two = self.places(key)
        return bool((self.table[one] == mark).any() or (self.table[two] == mark).any())

    def add(self, key: int) -> bool:
        """Insert a key; False if the filter overflows, which leaves it unfit for use."""
        mark, *buckets = self.places(key)
        for bucket in buckets:
            if self._fill(bucket, mark):
                return True
        bucket = buckets[1]
        for move in range(self.MAX_MOVES):
            slot = move % self.SLOTS
            moved = int(self.table[bucket, slot])
            self.table[bucket, slot] = mark
            mark, bucket = moved, self._other(bucket, moved)
            if self._fill(bucket, mark):
                return True
        return False

    def _fill(self, bucket: int, mark: int) -> bool:
        free = np.flatnonzero(self.table[bucket] == _EMPTY)
        if len(free):
            self.table[bucket, free[0]] = mark
        return bool(len(free))

    def remove(self, key: int) -> None:
        """Delete a key that was added."""
        mark, *buckets = self.places(key)
        for bucket in buckets:
            at = np.flatnonzero(self.table[bucket] == mark)
            if len(at):
                self.table[bucket, at[0]] = _EMPTY
                return


class DigestIndex:
    """Live digests of one partition with the id to keep and the number of copies."""

    def __init__(self, buckets: int = 256):
        self.filter = CuckooFilter(buckets)
        self.stored: list[list[list]] = [[] for _ in range(buckets)]

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "little")

    def find(self, digest: bytes) -> list | None:
        """The entry of a digest: a filter hit counts only if the bucket holds the digest."""
        key = self._key(digest)
        if key not in self.filter:
            return None
        return next((entry for entry in self.stored[key & self.filter.mask] if entry[0] == digest), None)

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        """Count copies of a digest; the largest id stays, and any id before null."""
        entry = self.find(digest)
        if entry:
            entry[1] = keep_id if entry[1] is None else entry[1] if keep_id is None else max(entry[1], keep_id)
            entry[2] += copies
            return
        key = self._key(digest)
        self.stored[key & self.filter.mask].append([digest, keep_id, copies])
        if not self.filter.add(key):
            self._grow()

    def remove(self, digest: bytes) -> None:
        """Forget a digest; one that is not live changes nothing."""
        entry = self.find(digest)
        if entry:
            key = self._key(digest)
            self.stored[key & self.filter.mask].remove(entry)
            self.filter.remove(key)

    def _grow(self) -> None:
        entries, buckets = list(self), len(self.stored)
        fits = False
        while not fits:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            fits = all(self.filter.add(self._key(entry[0])) for entry in entries)
        self.stored = [[] for _ in range(buckets)]
        for entry in entries:
            self.stored[self._key(entry[0]) & self.filter.mask].append(entry)

    def __iter__(self) -> Iterator[list]:
        return (entry for bucket in self.stored for entry in bucket)


def _index(changes: DataFrame) -> DataFrame:
    """Apply changes (digest, keep_id, group_size, kind), those of a lower kind first."""

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for digest, keep_id, copies, kind in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == _REMOVE:
                    index.remove(digest)
                else:
                    index.add(digest, keep_id, copies)
        digests, ids, copies = zip(*index) if any(index.stored) else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())],
            ["digest", "keep_id", "group_size"])

    return changes.select("digest", "keep_id", "group_size", "kind").repartition("digest") \
        .sortWithinPartitions("kind").mapInArrow(applied, INDEX_FIELDS)


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest"))


def _combined(docs: DataFrame) -> DataFrame:
    """A few rows per distinct text, whatever the number of its copies."""
    part = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(SPREAD)).alias("part")
    return _digests(docs).groupBy("digest", part).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("part")


def build_index(docs: DataFrame) -> DataFrame:
    """Index of the texts of ``docs`` (doc_id, text): (digest, keep_id, group_size)."""
    return _index(_combined(docs).withColumn("kind", F.lit(_ADD)))


def update_index(index: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """A new index with the documents of ``added`` and without the texts of ``removed``.

    Removing a text takes all its copies out, those in ``added`` included; the text counts as
    new when it arrives again.
    """
    gone = _combined(removed).withColumn("kind", F.lit(_REMOVE))
    return _index(index.withColumn("kind", F.lit(_HOLD))
                  .unionByName(_combined(added).withColumn("kind", F.lit(_ADD))).unionByName(gone))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, digest)."""
    return _digests(docs).join(build_index(docs), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one of the largest doc_id."""
    return mark_copies(read_table(spark, data_dir, "documents")).withColumn(
        "text_sha256", F.lower(F.hex("digest"))).drop("digest")
