"""Keep one row per key by a version order.

Implemented as an aggregation, ``max`` (or ``min``) of a struct whose leading fields are
the version order and whose remaining fields are the rest of the row, rather than as a
``row_number`` window. The aggregate combines map-side, so a key with millions of copies
is reduced within each task before the shuffle and never lands whole in one task; a
window would sort every copy of the hot key in a single partition. Remaining columns
act as the final tie-break, so the choice is deterministic even among exact repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   earliest: bool = False, where: Column | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (the least when ``earliest``).

    Nulls in ``order`` sort lowest. Null key values form their own group. Returns the
    input columns in their original order. Rows failing ``where`` take no part; the
    condition is applied inside the aggregate rather than as a filter before it, so the
    expressions it shares with the row values are computed once.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in rest]
    pick = F.min if earliest else F.max
    value = F.struct(*fields)
    if where is not None:
        value = F.when(where, value)
    agg = df.groupBy(*keys).agg(pick(value).alias("_v"))
    if where is not None:
        agg = agg.where(F.col("_v").isNotNull())
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in order:
            cols.append(F.col(f"_v._o{order.index(c)}").alias(c))
        else:
            cols.append(F.col(f"_v.{c}").alias(c))
    return agg.select(*cols)


def value_before(probes: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, value: str) -> DataFrame:
    """Add to every probe row the value in force just before its time ``at``, null if there was none.

    ``versions`` holds (key, valid_from, value). Both sides are sorted together once per key, so many times can
    be looked up in many versions without pairing them.
    """
    asked = probes.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_kind"),
                          F.lit(None).cast(versions.schema[value].dataType).alias("_value"), F.struct(*probes.columns).alias("_row"))
    given = versions.select(F.col(key).alias("_key"), F.col(valid_from).alias("_at"), F.lit(1).alias("_kind"),
                            F.col(value).alias("_value"), F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"))
    before = Window.partitionBy("_key").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    version = F.last(F.when(F.col("_kind") == 1, F.struct("_value")), ignorenulls=True).over(before)
    return asked.unionByName(given).withColumn("_version", version).where("_kind = 0").select(
        "_row.*", F.col("_version._value").alias(value))
