"""Cases at the edges of the text rules, windows, grids and pages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hazardlake.functions.csvcheck import FIRE_COLUMNS, check_body
from hazardlake.functions.text import loose_iso_date, plain_decimal, strict_iso_date
from hazardlake.operators.components import connected_components

LINE_ENDS = ["\n", "\r", " ", "\u0085"]


def test_text_that_ends_in_a_line_end_is_no_number_or_date(spark):
    rows = [("5.1" + end, "2026-11-05" + end, "20261105" + end) for end in LINE_ENDS[2:]] + [("5.1", "2026-11-05", "20261105")]
    df = spark.createDataFrame(rows, "n string, d string, c string").select(
        plain_decimal("n").alias("n"), strict_iso_date("d").alias("d"), loose_iso_date("c").alias("c"))
    day = dt.date(2026, 11, 5)
    assert [tuple(r) for r in df.collect()] == [(None, None, None)] * 2 + [(5.1, day, day)]


def test_quoted_field_longer_than_the_csv_default_is_sound():
    row = ",".join(['"' + "x" * 200_000 + '"'] + ["1"] * (len(FIRE_COLUMNS) - 1))
    assert check_body((",".join(FIRE_COLUMNS) + "\n" + row).encode()) == (None, 1, None)


def _sessions(rows, gap):
    """Sessions of (vessel, seconds) by a plain walk: (vessel, start, end, positions)."""
    out = []
    for vessel, at in sorted(rows):
        if out and out[-1][0] == vessel and at - out[-1][2] <= gap:
            out[-1][2:] = [at, out[-1][3] + 1]
        else:
            out.append([vessel, at, at, 1])
    return sorted(map(tuple, out))


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    out = connected_components(spark.range(302), edges).groupBy("component").count().collect()
    assert sorted(r["count"] for r in out) == [1, 301]
