"""Where vessels were at the moment of an earthquake, estimated from their reports before and after."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.geo import EARTH_RADIUS_KM, haversine_km, place_between
from hazardlake.operators.proximity import proximity_join
from hazardlake.plans.marine import significant_quakes, valid_positions
from hazardlake.sources.tables import read_table


#: Longest piece of a vessel's way that is looked up by its middle.
PIECE_KM = 300.0
HALF_ROUND_KM = math.pi * EARTH_RADIUS_KM


def legs(positions: DataFrame, reach: int) -> DataFrame:
    """Each vessel's way from one report to the next, in pieces of at most ``PIECE_KM`` with lat, lon and ts of their middle.

    Columns: vessel_id, t, a (place at t), end, b (place at the end), part, parts. Reports more than twice ``reach``
    microseconds apart are not joined by a way; such a report stands alone, and ``end`` is null.
    """
    w = Window.partitionBy("vessel_id").orderBy("t", "arrived", "position_id")
    reports = valid_positions(positions).select(
        "vessel_id", F.unix_micros("ts").alias("t"), F.unix_micros("arrived_at").alias("arrived"), "position_id",
        F.struct("lat", "lon").alias("a"))
    last = reports.withColumn("later", F.lead("t").over(w)).where("later is null or later > t")
    ways = last.withColumn("next", F.lead("a").over(w)).select(
        "vessel_id", "t", "a", F.when(F.col("later") - F.col("t") <= 2 * reach, F.col("later")).alias("end"),
        F.when(F.col("later") - F.col("t") <= 2 * reach, F.col("next")).alias("b"))
    pieces = F.ceil(haversine_km("a.lat", "a.lon", "b.lat", "b.lon") / PIECE_KM)
    cut = ways.withColumn("parts", F.greatest(F.lit(1), F.coalesce(pieces, F.lit(1)))).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    middle = (F.col("part") + 0.5) / F.col("parts")
    lat, lon = place_between("a.lat", "a.lon", "b.lat", "b.lon", middle)
    at = F.col("t") + F.coalesce(((F.col("end") - F.col("t")) * middle).cast("long"), F.lit(0))
    return cut.withColumns({"lat": F.coalesce(lat, "a.lat"), "lon": F.coalesce(lon, "a.lon"), "ts": F.timestamp_micros(at)})


def places_at(quakes: DataFrame, positions: DataFrame, hours: float = 6.0, radius_km: float = HALF_ROUND_KM) -> DataFrame:
    """Vessels within ``radius_km`` of an earthquake at its moment, anywhere by default.

    Columns: quake_id, vessel_id, lat, lon, distance_km, bracket_seconds. A vessel needs a report at most ``hours``
    before and one at most ``hours`` after, which may be the same. Earthquakes only meet the pieces of way near
    them, of which one at most holds the vessel's place, so no pairs are shuffled.
    """
    reach = int(hours * 3_600_000_000)
    near = min(HALF_ROUND_KM + 1, radius_km + PIECE_KM / 2 + 1)
    met = proximity_join(quakes.select("quake_id", "ts", "lat", "lon"), legs(positions, reach), near, hours * 3600 + 1)
    since = F.unix_micros("p_ts") - F.col("b_t")
    length = F.col("b_end") - F.col("b_t")
    between = (since > 0) & (since < length) & (since <= reach) & (length - since <= reach)
    met = met.where(((since == 0) & (F.col("b_part") == 0))
                    | (between & (F.floor(since * F.col("b_parts") / length) == F.col("b_part"))))
    end = F.when(since > 0, F.col("b_b")).otherwise(F.col("b_a"))
    lat, lon = place_between("b_a.lat", "b_a.lon", end["lat"], end["lon"], F.when(since > 0, since / length).otherwise(0.0))
    return met.select(
        F.col("p_quake_id").alias("quake_id"), F.col("b_vessel_id").alias("vessel_id"), lat.alias("lat"), lon.alias("lon"),
        "p_lat", "p_lon", F.when(since > 0, length / 1_000_000).otherwise(0.0).alias("bracket_seconds"),
    ).withColumn("distance_km", haversine_km("lat", "lon", "p_lat", "p_lon")).where(F.col("distance_km") <= radius_km).drop("p_lat", "p_lon")


def quake_vessel_snapshot(spark: SparkSession, data_dir: str, min_magnitude: float = 5.0, radius_km: float = 300.0) -> DataFrame:
    """Vessels near a significant earthquake at its very moment, with their estimated place."""
    quakes = valid_positions(significant_quakes(spark, data_dir, min_magnitude).where(~F.isnan("magnitude")))
    places = places_at(quakes, read_table(spark, data_dir, "vessel_positions"), radius_km=radius_km)
    return places.select("quake_id", "vessel_id", "lat", "lon", "distance_km", "bracket_seconds")
