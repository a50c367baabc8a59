"""Property tests of the column expressions against plain Python definitions."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hazardlake.functions.text import plain_decimal, safe_token, strict_iso_date


def _token(v):
    if v is None:
        return "unknown"
    t = re.sub(r"[^A-Za-z0-9._-]+", "_", v.strip(" ")).strip("._-")
    return t or "unknown"


def _iso(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _decimal(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    return float(t)


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aZ09._- /@é\t")), max_size=12))
dates = st.one_of(
    st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(str),
    st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", fullmatch=True),
    st.from_regex(r"[0-9]{8}", fullmatch=True))
numbers = st.one_of(
    st.none(), st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r" ?[+-]?[0-9]{0,4}\.?[0-9]{0,3}(e[0-9])? ?", fullmatch=True))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_safe_token_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(safe_token("v")).collect()]
    assert got == [_token(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_strict_date_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_iso_date("v")).collect()]
    assert got == [_iso(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_plain_decimal_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert got == [_decimal(v) for v in values]
