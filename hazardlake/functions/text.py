"""String and date column expressions shared by the ingestion jobs.

All but :func:`redact` are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in storage path tokens; every other run becomes one underscore.
SAFE_TOKEN_ALPHABET = "A-Za-z0-9._-"
UNKNOWN_TOKEN = "unknown"

# \z is the end of the text alone; $ would also match before a final line end.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_token(col: Column | str, lowercase: bool = False) -> Column:
    """Path-safe token: runs of other characters become '_', then '._-' are stripped
    from both ends; an empty result (or null input) becomes 'unknown'."""
    c = F.regexp_replace(F.trim(_c(col)), f"[^{SAFE_TOKEN_ALPHABET}]+", "_")
    c = F.regexp_replace(c, r"^[._-]+|[._-]+$", "")
    if lowercase:
        c = F.lower(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN_TOKEN)).otherwise(c)


def redact(col: Column | str, secret: str | None, mask: str = "***") -> Column:
    """Replace every literal, case-sensitive occurrence of ``secret``; null stays null.

    The secret is matched as plain text, never as a pattern. An empty secret changes
    nothing. The secret travels inside the function sent to the tasks: as a literal it
    would stand in the query plan, which event logs keep.
    """
    c = _c(col)
    if not secret:
        return c

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else t.replace(secret, mask) for t in texts], dtype="object")

    return masked(c)


def strict_iso_date(col: Column | str) -> Column:
    """A date written exactly YYYY-MM-DD that exists on the calendar, else null."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def loose_iso_date(col: Column | str) -> Column:
    """A real date written YYYY-MM-DD or YYYYMMDD, else null."""
    c = _c(col)
    return (F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd")))


def plain_decimal(col: Column | str) -> Column:
    """Plain decimal text with an optional sign as a double; anything else is null.

    'NaN', 'Infinity', exponents and stray characters are rejected, unlike a cast.
    """
    c = F.trim(_c(col))
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def blank_to_null(col: Column | str) -> Column:
    """Trim white space; an empty result becomes null."""
    c = F.trim(_c(col))
    return F.when(c != "", c)


def batch_date(batch_id: Column | str) -> Column:
    """The UTC date inside a batch id ``<source>_<yyyyMMddTHHmmssZ>_<hex>``."""
    stamp = F.regexp_extract(_c(batch_id), r"_([0-9]{8})T[0-9]{6}Z_", 1)
    return F.when(stamp != "", F.try_to_date(stamp, "yyyyMMdd"))
