"""Silver tables of the streamed feeds against a plain reading of the messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hazardlake.sources.tables import BATCH_BYTES_SETTING
from hazardlake.streaming import silver

IDS = {"emsc_earthquakes": "quake_id", "usgs_water_gauges": "station_id", "noaa_ocean_buoys": "station_id",
       "gdacs_disaster_alerts": "disaster_id"}
PARAMETERS = {"emsc_earthquakes": ("magnitude", "depth_km"), "usgs_water_gauges": ("gauge_height", "discharge"),
              "noaa_ocean_buoys": ("wave_height", "pressure"), "gdacs_disaster_alerts": ("magnitude",)}
PLACEHOLDERS = {"gauge_height": -999999.0, "discharge": -999999.0, "wave_height": 99.0, "pressure": 9999.0}


def _plain_observations(bronze) -> dict:
    latest = {}
    for m in bronze:
        if m.feed in IDS:
            body = json.loads(m.body)
            ts = dt.datetime.fromisoformat(body["ts"].replace("Z", "")).replace(tzinfo=None)
            key = (m.feed, body[IDS[m.feed]], ts)
            latest[key] = max(latest.get(key, (m.arrived_at, m.message_id, body)), (m.arrived_at, m.message_id, body), key=lambda v: v[:2])
    out = {}
    for (feed, entity, ts), (_, message, body) in latest.items():
        for name in PARAMETERS[feed]:
            value = body.get(name)
            usable = isinstance(value, (int, float)) and not isinstance(value, bool) and value != PLACEHOLDERS.get(name)
            out[feed, entity, name, ts] = (float(value) if usable else None, body["lat"], body["lon"], message)
    return out


def _rows(observations) -> dict:
    rows = observations.collect()
    found = {(r.feed, r.entity_id, r.parameter, r.ts): (r.value, r.lat, r.lon, r.message_id) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def few_batches(spark):
    """Let a micro-batch of small tables hold several files."""
    before = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, str(40_000))
    yield
    spark.conf.set(BATCH_BYTES_SETTING, before)


BRONZE = "feed string, message_id long, shard_id string, sequence_number string, arrived_at timestamp, body string, " \
         "_batch_id string, _ingested_at timestamp"


def _bronze(spark, messages):
    """Made-up gauge messages (id, minute of arrival, fields)."""
    at = dt.datetime(2026, 11, 1)
    return spark.createDataFrame([
        ("usgs_water_gauges", i, "s", "1", at + dt.timedelta(minutes=minute),
         json.dumps({"station_id": 7, "ts": "2026-11-01T00:00:00Z", "lat": 1, "lon": 2.5, **fields}), f"batch {i}", at)
        for i, minute, fields in messages], BRONZE)


def test_incomplete_observations_are_recorded_until_a_value_arrives(spark, tmp_path):
    feeds = silver.SilverFeeds(spark, str(tmp_path))
    feeds.merge(_bronze(spark, [(1, 5, {"gauge_height": "high", "discharge": -999999.0}), (2, 4, {"gauge_height": 3})]))
    assert {(r.parameter, r.rejection_reason, r.message_id, r.batch_id) for r in feeds.incomplete().collect()} == {
        ("gauge_height", "incomplete: not_a_number", 1, "batch 1"), ("discharge", "incomplete: placeholder", 1, "batch 1")}
    feeds.merge(_bronze(spark, [(3, 6, {"gauge_height": 4, "discharge": None, "new field": [1]})]))
    assert {(r.parameter, r.value) for r in feeds.observations().collect()} == {("gauge_height", 4.0), ("discharge", None)}
    assert [(r.parameter, r.rejection_reason) for r in feeds.incomplete().collect()] == [("discharge", "incomplete: missing")]
