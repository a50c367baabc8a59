"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_digest(rows: DataFrame, group: str, order: Sequence[str], line: Column) -> DataFrame:
    """(group, sha256) of the lines of each group in order, joined by line feeds.

    SHA-256 reads its input in order, so one task reads each group; it holds one batch of rows at a
    time, whatever the size of the group. ``group`` is a column of whole numbers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(text.encode())
            yield _table(done)
        if state is not None:
            yield _table([(current, state.hexdigest())])

    def _table(done: list[tuple]) -> pa.RecordBatch:
        keys, found = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())], [group, "sha256"])

    lines = rows.select(F.col(group).cast("long").alias(group), *order, F.coalesce(line, F.lit("")).alias("_line"))
    return lines.repartition(group).sortWithinPartitions(group, *order).select(group, "_line").mapInArrow(
        digests, f"`{group}` long, sha256 string")
