"""Places of rows within ordered groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: monotonically_increasing_id keeps the partition above this many bits of the row number.
ROW_BITS = 33


def with_positions(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0, by ``order`` within ``group``, nulls first) and ``group_rows``.

    All rows are sorted by ranges, so that a group of a third of them lies in many partitions.
    Every partition counts its rows of each group, and the sums of these few counts tell where
    its part of the group begins. The sorted rows are checkpointed, as bounds of ranges are
    sampled and may differ when they are computed again. Equal rows lie in any order.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", ROW_BITS)
    parts = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    parts = parts.withColumns({
        "_before": F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows"),
        "group_rows": F.sum("_rows").over(whole)})
    here = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return placed.join(parts, here).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("position"), "group_rows")
