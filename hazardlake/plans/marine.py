"""Earthquakes, vessels and ocean buoys.

Vessel positions are the largest feed, and one harbour shuttle sends a large share of
them. Nothing here partitions positions by vessel alone: per-vessel results are
aggregations that combine map-side, sessions use day chunks, and spatial pairing keys
positions by (cell, time bucket). The quake and anomaly sides of the proximity joins are
small; Spark broadcasts them when their measured size is under the broadcast threshold,
and otherwise shuffles both sides on (cell, bucket).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.geo import cell_id, valid_position
from hazardlake.operators.latest import latest_per_key
from hazardlake.operators.proximity import near_boxes, proximity_join
from hazardlake.operators.regions import assign_regions
from hazardlake.operators.windows import DAY_US, sessions, trailing_stats
from hazardlake.session import checkpoint_root
from hazardlake.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 11, 11, 0, 0, 0)
QUAKE_COLUMNS = ["quake_id", "ts", "updated_at", "lat", "lon", "depth_km", "magnitude",
                 "mag_type", "region_name"]
WAVE_MISSING = 99.0
PRESSURE_MISSING = 9999.0


# --- earthquakes --------------------------------------------------------------------------

def latest_quakes(quakes: DataFrame) -> DataFrame:
    """Latest version per quake: greatest updated_at, then arrived_at, then 'update'."""
    latest = latest_per_key(quakes, ["quake_id"], ["updated_at", "arrived_at", "action"])
    return latest.select(*[F.lower(F.trim("mag_type")).alias("mag_type") if c == "mag_type"
                           else F.col(c) for c in QUAKE_COLUMNS])


def latest_quake_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earthquake stream reduced to the latest version of each event."""
    return latest_quakes(read_table(spark, data_dir, "quake_events"))


def valid_positions(positions: DataFrame) -> DataFrame:
    return positions.where(valid_position("lat", "lon"))


def _whole_seconds(gap: Column) -> Column:
    """Seconds as a whole number, truncated toward zero."""
    return gap.cast("long")


def quake_vessel_pairs(quakes: DataFrame, positions: DataFrame, radius_km: float = 300.0,
                       window_hours: float = 6.0) -> DataFrame:
    """(quake, position) pairs within the radius and time window, each pair once."""
    q = quakes.select("quake_id", "ts", "lat", "lon")
    p = valid_positions(positions).select("position_id", "vessel_id", "ts", "lat", "lon")
    pairs = proximity_join(q, p, radius_km, window_hours * 3600.0)
    return pairs.select(
        F.col("p_quake_id").alias("quake_id"), F.col("b_position_id").alias("position_id"),
        F.col("b_vessel_id").alias("vessel_id"), "distance_km",
        _whole_seconds(F.col("gap_seconds")).alias("gap_seconds"),
    ).dropDuplicates(["quake_id", "position_id"])


def significant_quakes(spark: SparkSession, data_dir: str, min_magnitude: float) -> DataFrame:
    return latest_quake_version(spark, data_dir).where(F.col("magnitude") >= min_magnitude)


def quake_vessel_proximity(spark: SparkSession, data_dir: str, min_magnitude: float = 5.0,
                           radius_km: float = 300.0, window_hours: float = 6.0) -> DataFrame:
    """Significant earthquakes paired with vessel positions close in space and time."""
    quakes = significant_quakes(spark, data_dir, min_magnitude)
    return quake_vessel_pairs(quakes, read_table(spark, data_dir, "vessel_positions"),
                              radius_km, window_hours)


def quake_vessel_exposure(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          window_hours: float = 72.0, min_magnitude: float = 5.0,
                          radius_km: float = 300.0, pair_hours: float = 6.0) -> DataFrame:
    """Per recent significant quake: nearby vessels and the closest observation in time."""
    start = as_of - dt.timedelta(hours=window_hours)
    quakes = significant_quakes(spark, data_dir, min_magnitude).where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(as_of)))
    pairs = quake_vessel_pairs(quakes, read_table(spark, data_dir, "vessel_positions"),
                               radius_km, pair_hours)
    agg = pairs.groupBy("quake_id").agg(
        F.countDistinct("vessel_id").alias("vessel_count"),
        F.min(F.abs("gap_seconds")).alias("nearest_gap_seconds"),
        F.min("distance_km").alias("min_distance_km"))
    return quakes.join(agg, "quake_id", "left").select(
        "quake_id", "ts", "lat", "lon", "magnitude", "depth_km",
        F.coalesce("vessel_count", F.lit(0)).cast("long").alias("vessel_count"),
        F.col("nearest_gap_seconds").cast("long").alias("nearest_gap_seconds"),
        "min_distance_km")


def region_exposure(quakes: DataFrame, regions: DataFrame, radius_km: float) -> DataFrame:
    """Earthquakes in or near each usable watched region per day: count, greatest magnitude and least distance."""
    boxes = regions.where(F.col("active") & ~F.col("deleted") & (F.col("south") < F.col("north")) & (F.col("west") != F.col("east"))) \
        .select("region_id", "south", "north", "west", "east")
    near = near_boxes(quakes.select("quake_id", "ts", "lat", "lon", "magnitude"), boxes, radius_km)
    return near.groupBy(F.col("box_region_id").alias("region_id"), F.to_date("ts").alias("day")).agg(
        F.count("*").alias("quakes"), F.max("magnitude").alias("max_magnitude"), F.min("distance_km").alias("min_distance_km"))


def quake_region_exposure(spark: SparkSession, data_dir: str, min_magnitude: float = 5.0, radius_km: float = 300.0) -> DataFrame:
    """Significant earthquakes in or near each watched region per day."""
    quakes = significant_quakes(spark, data_dir, min_magnitude).where(~F.isnan("magnitude"))
    return region_exposure(quakes, read_table(spark, data_dir, "watch_regions"), radius_km)


def latest_eq_alerts(alerts: DataFrame) -> DataFrame:
    """Latest disaster alert row per earthquake event (greatest updated_at, then alert_id)."""
    eq = alerts.where(F.col("event_type") == "EQ").select(
        "event_id", "updated_at", "alert_id", "from_ts", "lat", "lon", "severity")
    latest = latest_per_key(eq, ["event_id"], ["updated_at", "alert_id"])
    return latest.select("event_id", F.col("from_ts").alias("ts"), "lat", "lon",
                         F.col("severity").alias("magnitude"))


def reconcile_quakes(seismic: DataFrame, alert_events: DataFrame, max_seconds: float = 60.0,
                     max_km: float = 100.0, max_magnitude_gap: float = 0.5) -> DataFrame:
    """Match quakes reported by both feeds; mutual best candidates only.

    Each side picks its best candidate by smallest distance, then time gap, then id;
    a pair is kept when each side picked the other. The seismic feed's values win.
    """
    checkpoint_root(seismic.sparkSession)
    s = seismic.select("quake_id", "ts", "lat", "lon", "magnitude")
    a = alert_events.select("event_id", "ts", "lat", "lon", "magnitude")
    pairs = proximity_join(a, s, max_km, max_seconds).where(
        F.abs(F.col("b_magnitude") - F.col("p_magnitude")) <= max_magnitude_gap)
    cand = pairs.select(
        F.col("b_quake_id").alias("quake_id"), F.col("p_event_id").alias("alert_event_id"),
        "distance_km", F.abs("gap_seconds").alias("abs_gap")).checkpoint(eager=True)
    best_for_seismic = cand.groupBy("quake_id").agg(
        F.min(F.struct("distance_km", "abs_gap", "alert_event_id")).alias("b"))
    best_for_alert = cand.groupBy("alert_event_id").agg(
        F.min(F.struct("distance_km", "abs_gap", "quake_id")).alias("b"))
    matched = best_for_seismic.select("quake_id", F.col("b.alert_event_id").alias("alert_event_id")) \
        .join(best_for_alert.select("alert_event_id", F.col("b.quake_id").alias("quake_id")),
              ["quake_id", "alert_event_id"])
    both = matched.join(s, "quake_id").select(
        "quake_id", "alert_event_id", F.lit("both").alias("source"), "ts", "lat", "lon", "magnitude")
    only_s = s.join(matched, "quake_id", "left_anti").select(
        "quake_id", F.lit(None).cast("long").alias("alert_event_id"), F.lit("seismic").alias("source"),
        "ts", "lat", "lon", "magnitude")
    only_a = a.join(matched, a["event_id"] == matched["alert_event_id"], "left_anti").select(
        F.lit(None).cast("long").alias("quake_id"), F.col("event_id").alias("alert_event_id"),
        F.lit("alert").alias("source"), "ts", "lat", "lon", "magnitude")
    return both.unionByName(only_s).unionByName(only_a)


def quake_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earthquakes from the seismic stream and the disaster alerts, each counted once."""
    seismic = latest_quake_version(spark, data_dir)
    alerts = latest_eq_alerts(read_table(spark, data_dir, "disaster_alerts"))
    return reconcile_quakes(seismic, alerts)


# --- vessels ----------------------------------------------------------------------------

def clean_ship_name(col: Column) -> Column:
    """Ship name without leading blanks and trailing blanks or '@' padding; null if empty."""
    c = F.regexp_replace(F.regexp_replace(col, r"^\s+", ""), r"[\s@]+$", "")
    return F.when(c != "", c)


def latest_vessel_positions(positions: DataFrame) -> DataFrame:
    """Most recent valid position, report count and latest clean name per vessel."""
    valid = valid_position("lat", "lon")
    name = clean_ship_name(F.col("ship_name"))
    agg = positions.groupBy("vessel_id").agg(
        F.max(F.when(valid, F.struct("ts", "arrived_at", "position_id", "lat", "lon", "sog")))
        .alias("p"),
        F.countDistinct("position_id").alias("reports"),
        F.max(F.when(name.isNotNull(), F.struct("ts", "arrived_at", "position_id",
                                                 name.alias("name")))).alias("n"),
    )
    return agg.where(F.col("p").isNotNull()).select(
        "vessel_id", F.col("p.ts").alias("ts"), F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"), F.col("p.sog").alias("sog"), "reports",
        F.col("n.name").alias("ship_name"))


def vessel_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vessel's most recent valid position, speed and name."""
    return latest_vessel_positions(read_table(spark, data_dir, "vessel_positions"))


def track_quality(positions: DataFrame) -> DataFrame:
    """Per vessel: reports, repeats, invalid, late and skewed arrivals, name variants."""
    name = F.upper(clean_ship_name(F.col("ship_name")))
    late = F.col("arrived_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")
    agg = positions.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("position_id").alias("_distinct"),
        F.count_if(~valid_position("lat", "lon")).alias("invalid_positions"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("arrived_at") < F.col("ts")).alias("skewed"),
        F.count_if(F.col("heading") == 511).alias("unknown_heading"),
        F.countDistinct(name).alias("names"),
    )
    return agg.select("vessel_id", "reports", (F.col("reports") - F.col("_distinct")).alias("repeats"),
                      "invalid_positions", "late", "skewed", "unknown_heading", "names")


def vessel_track_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each vessel's position reports."""
    return track_quality(read_table(spark, data_dir, "vessel_positions"))


def distinct_valid_positions(positions: DataFrame) -> DataFrame:
    """Valid positions with copies (same position_id) removed."""
    return valid_positions(positions).dropDuplicates(["position_id"])


def voyage_sessions(positions: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """Activity sessions per vessel, split where reports pause longer than the gap."""
    p = valid_positions(positions).select("vessel_id", "ts", "sog", "position_id")
    return sessions(p, "vessel_id", "ts", gap_minutes * 60.0, "sog", DAY_US, dedup_col="position_id")


def vessel_voyage_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 60.0) -> DataFrame:
    """Each vessel's positions grouped into sessions separated by reporting gaps."""
    return voyage_sessions(read_table(spark, data_dir, "vessel_positions"), gap_minutes)


def density_grid(positions: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Positions, distinct vessels and the busiest vessel's share per cell and day."""
    p = distinct_valid_positions(positions).select(
        cell_id("lat", "lon", degrees).alias("cell_id"), F.to_date("ts").alias("day"), "vessel_id")
    per_vessel = p.groupBy("cell_id", "day", "vessel_id").agg(F.count(F.lit(1)).alias("n"))
    return per_vessel.groupBy("cell_id", "day").agg(
        F.sum("n").alias("positions"), F.count(F.lit(1)).alias("vessels"),
        F.max("n").alias("_top")).select(
        "cell_id", "day", "positions", "vessels",
        (F.col("_top") / F.col("positions")).alias("hot_share"))


def vessel_density_grid(spark: SparkSession, data_dir: str, degrees: float = 1.0) -> DataFrame:
    """Positions and distinct vessels per one-degree cell and day."""
    return density_grid(read_table(spark, data_dir, "vessel_positions"), degrees)


def spatial_cell_key(spark: SparkSession, data_dir: str, degrees: float = 3.0) -> DataFrame:
    """Every vessel position with its grid-cell key (null for an invalid position)."""
    return read_table(spark, data_dir, "vessel_positions").select(
        "position_id", "vessel_id", cell_id("lat", "lon", degrees).alias("cell_id"))


def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.8% at 14); small counts are exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_vessels_per_region_day(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct vessels per watched region and day from mergeable HLL sketches.

    With ``lg_k`` 14 the relative standard error is about 0.8%; small counts are exact
    because the sketch keeps individual coupons until it fills.
    """
    p = valid_positions(read_table(spark, data_dir, "vessel_positions")).select(
        "vessel_id", "lat", "lon", F.to_date("ts").alias("day"))
    inside = assign_regions(p, read_table(spark, data_dir, "watch_regions"), "lat", "lon",
                            keep_unmatched=False)
    return inside.groupBy("region_id", "day").agg(
        distinct_estimate("vessel_id", lg_k).alias("vessels_estimate"))


# --- buoys ----------------------------------------------------------------------------------

def kept_buoy_readings(readings: DataFrame) -> DataFrame:
    """One reading per (station, ts): the latest arrival, then the greatest reading_id."""
    return latest_per_key(readings, ["station_id", "ts"], ["arrived_at", "reading_id"])


def anomaly_flags(readings: DataFrame, lookback_days: float = 7.0, min_baseline: int = 5,
                  z_limit: float = 3.0) -> DataFrame:
    """z-scores of wave height and pressure against each station's trailing baseline."""
    r = kept_buoy_readings(readings).select(
        "station_id", "ts", "lat", "lon",
        F.when(F.col("wave_height") != WAVE_MISSING, F.col("wave_height")).alias("wave_height"),
        F.when(F.col("pressure") != PRESSURE_MISSING, F.col("pressure")).alias("pressure"))
    s = trailing_stats(r, ["station_id"], "ts", ["wave_height", "pressure"],
                       int(lookback_days * DAY_US))

    def z(v: str) -> Column:
        ok = F.col(v).isNotNull() & (F.col(f"{v}_n") >= min_baseline) & (F.col(f"{v}_sd") > 0)
        return F.when(ok, (F.col(v) - F.col(f"{v}_mean")) / F.col(f"{v}_sd"))

    out = s.select("station_id", "ts", "lat", "lon", "wave_height", z("wave_height").alias("wave_z"),
                   "pressure", z("pressure").alias("pressure_z"))
    return out.select("station_id", "ts", "lat", "lon", "wave_height", "wave_z",
                      (F.abs("wave_z") > z_limit).alias("wave_flag"), "pressure", "pressure_z",
                      (F.abs("pressure_z") > z_limit).alias("pressure_flag"))


def buoy_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buoy readings flagged when far from the station's recent baseline."""
    return anomaly_flags(read_table(spark, data_dir, "buoy_readings")).drop("lat", "lon")


def anomaly_vessels(flags: DataFrame, positions: DataFrame, radius_km: float = 100.0,
                    window_hours: float = 3.0) -> DataFrame:
    """Distinct vessels near each anomalous, located reading (0 when none)."""
    anomalies = flags.where((F.col("wave_flag") | F.col("pressure_flag"))
                            & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    a = anomalies.select("station_id", "ts", "lat", "lon")
    p = valid_positions(positions).select("vessel_id", "ts", "lat", "lon")
    pairs = proximity_join(a, p, radius_km, window_hours * 3600.0)
    counts = pairs.groupBy(F.col("p_station_id").alias("station_id"), F.col("p_ts").alias("ts")) \
        .agg(F.countDistinct("b_vessel_id").alias("vessel_count"))
    return anomalies.join(counts, ["station_id", "ts"], "left").select(
        "station_id", "ts", "wave_flag", "pressure_flag",
        F.coalesce("vessel_count", F.lit(0)).cast("long").alias("vessel_count"))


def buoy_anomaly_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomalous buoy reading, the vessels in the area around that time."""
    flags = anomaly_flags(read_table(spark, data_dir, "buoy_readings"))
    return anomaly_vessels(flags, read_table(spark, data_dir, "vessel_positions"))


# --- reference SQL (DuckDB, tables as views under their names) -------------------------------

def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0088 * asin(sqrt(least(1, greatest(0, "
            f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


LATEST_QUAKES_SQL = """
SELECT quake_id, ts, updated_at, lat, lon, depth_km, magnitude, lower(trim(mag_type)) AS mag_type,
       region_name
FROM (SELECT *, row_number() OVER (PARTITION BY quake_id
                ORDER BY updated_at DESC, arrived_at DESC, action DESC) AS rn FROM quake_events)
WHERE rn = 1"""

SPATIAL_CELL_KEY_SQL = """
SELECT position_id, vessel_id,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
            THEN CAST(least(floor((lat + 90) / 3), 59) * 120
                      + ((CAST(floor((lon + 180) / 3) AS BIGINT) % 120 + 120) % 120) AS BIGINT)
       END AS cell_id
FROM vessel_positions"""

_CLEAN_NAME = "nullif(regexp_replace(regexp_replace(ship_name, '^\\s+', ''), '[\\s@]+$', ''), '')"

VESSEL_LATEST_SQL = f"""
WITH v AS (
  SELECT vessel_id, ts, lat, lon, sog, row_number() OVER (PARTITION BY vessel_id
         ORDER BY ts DESC, arrived_at DESC, position_id DESC) AS rn
  FROM vessel_positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
n AS (
  SELECT vessel_id, name FROM (
    SELECT vessel_id, {_CLEAN_NAME} AS name, row_number() OVER (PARTITION BY vessel_id
           ORDER BY ts DESC, arrived_at DESC, position_id DESC) AS rn
    FROM vessel_positions WHERE {_CLEAN_NAME} IS NOT NULL) WHERE rn = 1),
c AS (SELECT vessel_id, count(DISTINCT position_id) AS reports FROM vessel_positions GROUP BY 1)
SELECT v.vessel_id, v.ts, v.lat, v.lon, v.sog, c.reports, n.name AS ship_name
FROM v JOIN c USING (vessel_id) LEFT JOIN n USING (vessel_id) WHERE v.rn = 1"""

TRACK_QUALITY_SQL = f"""
SELECT vessel_id, count(*) AS reports, count(*) - count(DISTINCT position_id) AS repeats,
       count(*) FILTER (WHERE NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180))
         AS invalid_positions,
       count(*) FILTER (WHERE arrived_at > ts + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE arrived_at < ts) AS skewed,
       count(*) FILTER (WHERE heading = 511) AS unknown_heading,
       count(DISTINCT upper({_CLEAN_NAME})) AS names
FROM vessel_positions GROUP BY vessel_id"""

DENSITY_GRID_SQL = """
WITH p AS (
  SELECT DISTINCT ON (position_id) position_id, vessel_id, CAST(ts AS DATE) AS day,
         CAST(least(floor(lat + 90), 179) * 360 + ((CAST(floor(lon + 180) AS BIGINT) % 360 + 360) % 360)
              AS BIGINT) AS cell_id
  FROM vessel_positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
v AS (SELECT cell_id, day, vessel_id, count(*) AS n FROM p GROUP BY ALL)
SELECT cell_id, day, sum(n) AS positions, count(*) AS vessels, max(n) / sum(n) AS hot_share
FROM v GROUP BY cell_id, day"""

QUAKE_VESSEL_PROXIMITY_SQL = f"""
WITH q AS (SELECT * FROM ({LATEST_QUAKES_SQL}) WHERE magnitude >= 5.0),
p AS (SELECT DISTINCT ON (position_id) * FROM vessel_positions
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
j AS (SELECT q.quake_id, p.position_id, p.vessel_id,
             {haversine_sql('q.lat', 'q.lon', 'p.lat', 'p.lon')} AS distance_km,
             (epoch_us(p.ts) - epoch_us(q.ts)) / 1e6 AS gap
      FROM q, p)
SELECT quake_id, position_id, vessel_id, distance_km, CAST(trunc(gap) AS BIGINT) AS gap_seconds
FROM j WHERE distance_km <= 300 AND abs(gap) <= 6 * 3600"""

QUAKE_VESSEL_EXPOSURE_SQL = f"""
WITH q AS (SELECT * FROM ({LATEST_QUAKES_SQL}) WHERE magnitude >= 5.0
           AND ts >= TIMESTAMP '2026-11-08 00:00:00' AND ts <= TIMESTAMP '2026-11-11 00:00:00'),
pairs AS ({QUAKE_VESSEL_PROXIMITY_SQL})
SELECT q.quake_id, q.ts, q.lat, q.lon, q.magnitude, q.depth_km,
       count(DISTINCT pairs.vessel_id) AS vessel_count,
       min(abs(pairs.gap_seconds)) AS nearest_gap_seconds, min(pairs.distance_km) AS min_distance_km
FROM q LEFT JOIN pairs USING (quake_id)
GROUP BY q.quake_id, q.ts, q.lat, q.lon, q.magnitude, q.depth_km"""

BUOY_FLAGS_SQL = """
WITH k AS (
  SELECT station_id, ts, lat, lon,
         CASE WHEN wave_height <> 99.0 THEN wave_height END AS wave_height,
         CASE WHEN pressure <> 9999.0 THEN pressure END AS pressure
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ts
                  ORDER BY arrived_at DESC, reading_id DESC) AS rn FROM buoy_readings) WHERE rn = 1),
b AS (
  SELECT r.station_id, r.ts, r.wave_height, r.pressure,
         count(h.wave_height) AS wn, avg(h.wave_height) AS wm, stddev_samp(h.wave_height) AS ws,
         count(h.pressure) AS pn, avg(h.pressure) AS pm, stddev_samp(h.pressure) AS ps
  FROM k r LEFT JOIN k h ON h.station_id = r.station_id AND h.ts >= r.ts - INTERVAL 7 DAY
                        AND h.ts < r.ts
  GROUP BY r.station_id, r.ts, r.wave_height, r.pressure),
z AS (
  SELECT station_id, ts, wave_height,
         CASE WHEN wave_height IS NOT NULL AND wn >= 5 AND ws > 0 THEN (wave_height - wm) / ws END AS wave_z,
         pressure,
         CASE WHEN pressure IS NOT NULL AND pn >= 5 AND ps > 0 THEN (pressure - pm) / ps END AS pressure_z
  FROM b)
SELECT station_id, ts, wave_height, wave_z, abs(wave_z) > 3 AS wave_flag, pressure, pressure_z,
       abs(pressure_z) > 3 AS pressure_flag
FROM z"""


def region_visits(positions: DataFrame, regions: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """Visits of vessels to watched regions: per (vessel, region), positions inside the
    region grouped into visits that end when reports inside pause longer than the gap."""
    p = valid_positions(positions).select("vessel_id", "ts", "lat", "lon", "sog", "position_id")
    inside = assign_regions(p, regions, "lat", "lon", keep_unmatched=False)
    keyed = inside.select(F.struct("vessel_id", "region_id").alias("_vr"), "ts", "sog", "position_id")
    s = sessions(keyed, "_vr", "ts", gap_minutes * 60.0, "sog", DAY_US, dedup_col="position_id")
    return s.select(F.col("_vr.vessel_id").alias("vessel_id"), F.col("_vr.region_id").alias("region_id"),
                    F.col("session_start").alias("entered_at"), F.col("session_end").alias("left_at"),
                    "positions", "max_sog")


def vessel_region_visits(spark: SparkSession, data_dir: str, gap_minutes: float = 60.0) -> DataFrame:
    """Each vessel's visits to watched regions with entry and exit times."""
    return region_visits(read_table(spark, data_dir, "vessel_positions"),
                         read_table(spark, data_dir, "watch_regions"), gap_minutes)
