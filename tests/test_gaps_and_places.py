"""Missing fire dates and vessel places at an earthquake, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hazardlake.functions.geo import place_between
from hazardlake.plans import coverage, fire_batch, marine, snapshots


def test_gaps_equal_a_walk_over_all_dates(spark, mid_dir):
    responses = spark.read.parquet(f"{mid_dir}/fire_responses.parquet")
    windows, tried, want = {}, {}, set()
    for r in sorted(fire_batch.parse_availability(responses).where("valid").collect(), key=lambda r: (r.requested_at, r.response_id)):
        windows[r.data_id] = r.min_date, r.max_date
    for r in sorted(fire_batch.route_payloads(responses).drop("body", "bad_record").collect(), key=lambda r: (r.requested_at, r.response_id)):
        tried.setdefault((r.data_id, r.request_date), []).append(r.outcome)
    for data_id, (day, last) in windows.items():
        gap = None
        while day <= last + dt.timedelta(days=1):
            outcomes = tried.get((data_id, day.isoformat()), [])
            cause = "stored" if "written" in outcomes or day > last else outcomes[-1] if outcomes else "never_requested"
            if gap and gap[3] != cause:
                want.add(tuple(gap))
                gap = None
            if cause != "stored":
                gap = gap or [data_id, day, day, cause, 0, 0, 0]
                gap[2], gap[4], gap[5], gap[6] = day, gap[4] + 1, gap[5] + len(outcomes), gap[6] + (day > last - dt.timedelta(days=7))
            day += dt.timedelta(days=1)
    got = coverage.fire_coverage_gaps(spark, mid_dir).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("start, end, share, place", [
    ((0.0, 179.0), (0.0, -179.0), 0.75, (0.0, -179.5)), ((80.0, 10.0), (80.0, -170.0), 0.5, (90.0, None)),
    ((10.0, 20.0), (10.0, 20.0), 0.3, (10.0, 20.0)), ((0.0, 0.0), (10.0, 0.0), 0.25, (2.5, 0.0))])
def test_a_place_on_the_way(spark, start, end, share, place):
    lat, lon = place_between(*(F.lit(x) for x in (*start, *end)), F.lit(share))
    got = spark.range(1).select(lat.alias("lat"), lon.alias("lon")).first()
    assert math.isclose(got.lat, place[0], abs_tol=1e-6) and (place[1] is None or math.isclose(got.lon, place[1], abs_tol=1e-6))


def test_brackets_equal_a_search_over_all_reports(spark, mid_dir):
    quakes = marine.valid_positions(marine.significant_quakes(spark, mid_dir, 5.0))
    positions = spark.read.parquet(f"{mid_dir}/vessel_positions.parquet")
    times = {}
    for p in marine.valid_positions(positions).select("vessel_id", "ts").distinct().collect():
        times.setdefault(p.vessel_id, []).append(p.ts)
    want, reach = {}, dt.timedelta(hours=6)
    for q in quakes.collect():
        for vessel, reports in times.items():
            before = [t for t in reports if q.ts - reach <= t <= q.ts]
            after = [t for t in reports if q.ts <= t <= q.ts + reach]
            if before and after:
                want[q.quake_id, vessel] = (min(after) - max(before)).total_seconds()
    got = {(r.quake_id, r.vessel_id): r.bracket_seconds for r in snapshots.places_at(quakes, positions).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want) and got


def test_places_near_a_quake_are_those_of_a_search_everywhere(spark):
    """Made-up vessels on short and very long ways, over the pole and over 180 degrees, with copies of reports."""
    draw, start = random.Random(8), dt.datetime(2026, 11, 1)
    spots = [(0.0, 179.5), (1.0, -179.0), (89.0, 10.0), (88.0, -170.0), (0.5, 178.0), (-40.0, 20.0), (30.0, 100.0)]
    reports = [(i, i % 9, start + dt.timedelta(hours=draw.randrange(60)), start, *draw.choice(spots)) for i in range(250)]
    quakes = spark.createDataFrame([(i, start + dt.timedelta(minutes=30 * draw.randrange(120)), *draw.choice(spots)) for i in range(80)],
                                   "quake_id long, ts timestamp, lat double, lon double")
    positions = spark.createDataFrame(reports + reports[:50], "position_id long, vessel_id long, ts timestamp, arrived_at timestamp, "
                                      "lat double, lon double")
    everywhere = snapshots.places_at(quakes, positions).collect()
    near = snapshots.places_at(quakes, positions, radius_km=300.0)
    assert sorted(near.collect()) == sorted(r for r in everywhere if r.distance_km <= 300) and 0 < near.count() < len(everywhere)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
