import datetime as dt
import math

from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM
from hazardlake.plans import marine


def _haversine(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_sessions_equal_brute_force(spark, mid_dir):
    got = sorted((r.vessel_id, r.session_start, r.session_end, r.positions, r.max_sog)
                 for r in marine.vessel_voyage_sessions(spark, mid_dir).collect())
    p = marine.distinct_valid_positions(spark.read.parquet(f"{mid_dir}/vessel_positions.parquet"))
    by_vessel = {}
    for r in p.collect():
        by_vessel.setdefault(r.vessel_id, []).append((r.ts, r.sog))
    want = sorted(
        (vid, s[0][0], s[-1][0], len(s), max([x[1] for x in s if x[1] is not None], default=None))
        for vid, s in _sessions(by_vessel))
    assert got == want


def _sessions(by_vessel):
    for v, pts in by_vessel.items():
        pts = sorted(pts, key=lambda x: x[0])
        cur = [pts[0]]
        for prev, nxt in zip(pts, pts[1:]):
            if (nxt[0] - prev[0]).total_seconds() > 3600:
                yield v, cur
                cur = []
            cur.append(nxt)
        yield v, cur


def test_reconciliation_is_mutual_best(spark, mid_dir):
    out = marine.quake_source_reconciliation(spark, mid_dir).collect()
    seismic = marine.latest_quake_version(spark, mid_dir).collect()
    alerts = marine.latest_eq_alerts(spark.read.parquet(f"{mid_dir}/disaster_alerts.parquet")).collect()
    cand = []
    for s in seismic:
        for a in alerts:
            if s.magnitude is None or a.magnitude is None:
                continue
            d = _haversine(a.lat, a.lon, s.lat, s.lon)
            gap = abs((s.ts - a.ts).total_seconds())
            if d <= 100 and gap <= 60 and abs(s.magnitude - a.magnitude) <= 0.5:
                cand.append((s.quake_id, a.event_id, d, gap))
    best_s = {}
    best_a = {}
    for q, e, d, g in cand:
        if q not in best_s or (d, g, e) < best_s[q][1:]:
            best_s[q] = (e, d, g, e)
        if e not in best_a or (d, g, q) < best_a[e][1:]:
            best_a[e] = (q, d, g, q)
    pairs = {(q, v[0]) for q, v in best_s.items() if best_a.get(v[0], (None,))[0] == q}
    got_pairs = {(r.quake_id, r.alert_event_id) for r in out if r.source == "both"}
    assert got_pairs == pairs
    assert len(out) == len(seismic) + len(alerts) - len(pairs)


def test_distinct_estimate_error_bound(spark):
    df = spark.range(0, 200000).select((F.col("id") % 50).alias("g"), (F.col("id") * 7919 % 100003).alias("v"))
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    est = {r.g: r.e for r in df.groupBy("g").agg(marine.distinct_estimate("v").alias("e")).collect()}
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n
    small = spark.range(0, 99).select(marine.distinct_estimate("id").alias("e")).first().e
    assert small == 99
