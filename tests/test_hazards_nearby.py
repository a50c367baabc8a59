"""Joins of hazards that last for a time with what was observed nearby."""

from __future__ import annotations

import datetime as dt
import random

from hazardlake.operators.latest import value_before

START = dt.datetime(2026, 11, 1)


def test_value_before_takes_touching_versions_apart(spark):
    hours = [START + dt.timedelta(hours=h) for h in range(6)]
    versions = spark.createDataFrame([(1, hours[1], "a"), (1, hours[3], None), (1, hours[4], "b"), (2, hours[0], "c")],
                                     "id long, since timestamp, value string")
    probes = spark.createDataFrame([(i, h) for i in (1, 2, 3) for h in hours], "id long, at timestamp")
    got = {(r.id, r.at): r.value for r in value_before(probes, versions, "id", "at", "since", "value").collect()}
    assert [got[1, h] for h in hours] == [None, None, "a", "a", None, "b"]
    assert [got[2, h] for h in hours] == [None, "c", "c", "c", "c", "c"] and {got[3, h] for h in hours} == {None}
