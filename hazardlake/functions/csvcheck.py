"""Structural check of fire CSV bodies.

A body is accepted or rejected whole. Spark's CSV reader cannot serve as the validator:
it pads short rows, cuts long ones, skips blank lines and ignores header case.

Bodies without a double quote (nearly all of them) are checked with built-in
expressions on the JVM: split into records on line ends, compare the header, count the
fields of every record. Only bodies holding a quote, whose fields may contain commas or
line ends, go to Python's ``csv`` module inside an Arrow-batched pandas UDF. Size is
checked first, so oversized bodies never reach Python, and Spark closes an Arrow batch at
``spark.sql.execution.arrow.maxBytesPerBatch``, however few bodies it holds.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fourteen column names of a fire detection file, in file order.
FIRE_COLUMNS = (
    "latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_ti5", "frp", "daynight",
)

# Largest body accepted, in bytes (20 MiB).
MAX_BODY_BYTES = 20 * 1024 * 1024

CHECK_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("bad_record", T.LongType()),
])


def check_body(body: bytes | None, header: tuple[str, ...] = FIRE_COLUMNS):
    """Return (reason, row_count, bad_record) for one body.

    A body is ``empty``, ``not_utf8``, has a ``bad_header`` or a ``bad_row``, whichever comes
    first, or is sound and has a row count. Records are numbered from 1 for the header. A BOM
    is allowed; a blank line is a record without fields.
    """
    if not body:
        return "empty", None, None
    try:
        text = str(body, "utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return "not_utf8", None, None
    csv.field_size_limit(MAX_BODY_BYTES)
    widths = []
    try:
        for record in csv.reader(io.StringIO(text, newline="")):
            if not widths and record != list(header):
                return "bad_header", None, None
            widths.append(len(record))
    except csv.Error:
        widths.append(-1)
    wrong = next((number for number, width in enumerate(widths, 1) if width != len(header)), None)
    if not widths:
        return "bad_header", None, None
    return ("bad_row", None, wrong) if wrong else (None, len(widths) - 1, None)


@F.pandas_udf(CHECK_TYPE)
def _check_bodies(bodies: pd.Series) -> pd.DataFrame:
    out = [check_body(b) for b in bodies]
    return pd.DataFrame(out, columns=["reason", "row_count", "bad_record"])


def _result(reason, row_count, bad_record) -> Column:
    return F.struct(reason.cast("string").alias("reason"), row_count.cast("long").alias("row_count"),
                    bad_record.cast("long").alias("bad_record"))


def _check_unquoted(b: Column, header: tuple[str, ...] = FIRE_COLUMNS) -> Column:
    """The same checks as :func:`check_body` for a body without any double quote."""
    text = b.cast("string")
    body_text = F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), r"(\r\n|\n|\r)\z", "")
    records = F.split(body_text, "\r\n|\n|\r", -1)
    width = len(header)
    rows = F.slice(records, 2, 2147483646)
    fits = F.transform(rows, lambda r: (r != "") & (F.size(F.split(r, ",", -1)) == width))
    first_bad = F.array_position(fits, F.lit(False))
    none = F.lit(None)
    return (
        F.when(F.octet_length(b) == 0, _result(F.lit("empty"), none, none))
        .when(~F.is_valid_utf8(text), _result(F.lit("not_utf8"), none, none))
        .when(F.try_element_at(records, F.lit(1)) != ",".join(header),
              _result(F.lit("bad_header"), none, none))
        .when(first_bad > 0, _result(F.lit("bad_row"), none, first_bad + 1))
        .otherwise(_result(none, F.size(records) - 1, none))
    )


def validate_body(body: Column | str, max_bytes: int = MAX_BODY_BYTES) -> Column:
    """Struct (reason, row_count, bad_record) for a fire CSV body column."""
    b = F.col(body) if isinstance(body, str) else body
    size = F.octet_length(b)
    quoted = F.instr(b.cast("string"), '"') > 0
    in_python = _check_bodies(F.when((size <= max_bytes) & quoted, b))
    too_large = _result(F.lit("too_large"), F.lit(None), F.lit(None))
    empty = _result(F.lit("empty"), F.lit(None), F.lit(None))
    return (F.when(b.isNull() | (size == 0), empty)
            .when(size > max_bytes, too_large)
            .when(quoted, in_python)
            .otherwise(_check_unquoted(b)))
