import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM
from hazardlake.plans import marine


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dl = np.radians(lon2) - np.radians(lon1)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_buoy_anomaly_vessels_brute_force(spark, mid_dir):
    got = {(r.station_id, r.ts): r.vessel_count for r in marine.buoy_anomaly_vessels(spark, mid_dir).collect()}
    flags = _pdf(marine.anomaly_flags(spark.read.parquet(f"{mid_dir}/buoy_readings.parquet")))
    flags = flags[(flags.wave_flag.fillna(False) | flags.pressure_flag.fillna(False))
                  & flags.lat.notna() & flags.lon.notna()]
    pos = _pdf(spark.read.parquet(f"{mid_dir}/vessel_positions.parquet").where(
        "lat between -90 and 90 and lon between -180 and 180").select("vessel_id", "ts", "lat", "lon"))
    want = {}
    for r in flags.itertuples():
        d = _hav(r.lat, r.lon, pos.lat.values, pos.lon.values)
        gap = np.abs((pos.ts - r.ts).dt.total_seconds().values)
        want[(r.station_id, r.ts.to_pydatetime())] = len(set(pos.vessel_id.values[(d <= 100) & (gap <= 3 * 3600)]))
    assert got == want
