"""Daily headline figures and freshness periods against the jobs and definitions they sum up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hazardlake.plans import freshness


START = dt.datetime(2026, 11, 1)


def _minutes(m):
    return START + dt.timedelta(minutes=m)


def _by_minute(rows, target, end):
    """Breaches of whole-minute data found by looking at every half minute in turn."""
    first = min(max(e, a) for e, a in rows)
    found, since, worst = [], None, 0
    for half in range(2 * first, 2 * end):
        now = half / 2
        age = now - max(e for e, a in rows if max(e, a) <= now)
        if age > target:
            since, worst = (since if since is not None else (now if now == first else now - 0.5)), max(worst, age + 0.5)
        elif since is not None:
            found.append((_minutes(since), _minutes(now), worst))
            since, worst = None, 0
    return found + ([(_minutes(since), None, worst)] if since is not None else [])


@pytest.mark.parametrize("seed", range(4))
def test_breaches_equal_a_look_at_every_moment(spark, seed):
    rng = random.Random(seed)
    rows = [(e, e + rng.choice([-5, 0, 3, 40, 90])) for e in (rng.randrange(10, 600) for _ in range(25))]
    frame = spark.createDataFrame([("f", _minutes(e), _minutes(a)) for e, a in rows * 2] + [("f", None, START)],
                                  "feed string, event_ts timestamp, arrived_at timestamp")
    got = freshness.breaches(frame, _minutes(700), {"f": 20}).orderBy("started_at").collect()
    assert [tuple(r)[1:] for r in got] == _by_minute(rows, 20, 700)
