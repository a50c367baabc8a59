"""Headline figures of the hazard questions for every day of a period.

Each figure counts items that hold over a span of midnights: an earthquake counts for three days,
a gauge stays at risk until its next reading says otherwise, an alert lasts until its event changes.
The spans are found in one pass over each feed, and running sums of their starts and ends give all
days at once, so a longer period reads no table more often.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.operators.windows import DAY_US
from hazardlake.plans.disasters import SERIOUS_LEVELS, build_history
from hazardlake.plans.fire_silver import build_silver
from hazardlake.plans.marine import anomaly_flags, latest_quakes, quake_vessel_pairs
from hazardlake.plans.rivers import daily_flood_status
from hazardlake.sources.tables import read_table

KPIS = ("significant_quakes", "quakes_near_vessels", "anomalous_buoys", "gauges_at_risk", "active_fires", "active_alert_events")
GAUGE_RISKS = ("above", "near", "rising_fast")
FIRST_DAY, LAST_DAY = dt.date(2026, 10, 12), dt.date(2026, 11, 10)


def midnight_from(ts: Column) -> Column:
    """The first midnight at or after a time, as a date."""
    return F.to_date(F.timestamp_micros(F.unix_micros(ts) + DAY_US - 1))


def _span(kpi: str, starts: Column, ends: Column) -> list[Column]:
    return [F.lit(kpi).alias("kpi"), starts.alias("starts"), ends.alias("ends")]


def quake_spans(quakes: DataFrame, positions: DataFrame, min_magnitude: float = 5.0, days: int = 3) -> DataFrame:
    """Significant earthquakes, and those with vessels nearby, from their midnight on for ``days`` days."""
    strong = quakes.where(F.col("magnitude") >= min_magnitude).select("quake_id", "ts", "lat", "lon")
    ends = F.date_add(F.to_date("ts"), days + 1)
    near = strong.join(quake_vessel_pairs(strong, positions), "quake_id", "left_semi")
    return strong.select(*_span("significant_quakes", midnight_from(F.col("ts")), ends)).unionByName(
        near.select(*_span("quakes_near_vessels", midnight_from(F.col("ts")), ends)))


def buoy_spans(readings: DataFrame) -> DataFrame:
    """Buoys with an anomalous reading, for the midnight that ends the day."""
    day = F.to_date("ts")
    flagged = anomaly_flags(readings).where(F.col("wave_flag") | F.col("pressure_flag")).select("station_id", day.alias("day")).distinct()
    return flagged.select(*_span("anomalous_buoys", F.date_add("day", 1), F.date_add("day", 2)))


def gauge_spans(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Gauges at risk, from one midnight with new readings to the next."""
    following = F.lead("as_of").over(Window.partitionBy("station_id").orderBy("as_of"))
    states = daily_flood_status(readings, rules).select("as_of", "status", following.alias("until"))
    return states.where(F.col("status").isin(*GAUGE_RISKS)).select(*_span("gauges_at_risk", F.col("as_of"), F.col("until")))


def fire_spans(fires: DataFrame, days: int = 3) -> DataFrame:
    """Fire detections, for the ``days`` midnights after them."""
    day = F.to_date("acq_ts")
    return fires.select(*_span("active_fires", F.date_add(day, 1), F.date_add(day, days + 1)))


def alert_spans(history: DataFrame) -> DataFrame:
    """Open orange and red alerts of disaster events, while they are in force."""
    return history.where(F.col("alert_level").isin(*SERIOUS_LEVELS) & ~F.col("closed")).select(
        *_span("active_alert_events", midnight_from(F.col("valid_from")), midnight_from(F.col("valid_to"))))


def daily_values(spans: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """How many spans of each figure hold at the end of every day, with the change from the day before.

    A span (kpi, starts, ends) holds at the midnights from ``starts`` up to, but without, ``ends``; null means for good.
    """
    first = F.date_add(F.lit(first_day), 1)
    last = F.date_add(F.lit(last_day), 1)
    held = spans.select("kpi", F.greatest("starts", first).alias("starts"), "ends").where(
        F.col("ends").isNull() | (F.col("starts") < F.col("ends")))
    turns = held.select("kpi", F.explode(F.array(
        F.struct(F.col("starts").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))).alias("turn"))
    steps = turns.select("kpi", "turn.*").where(F.col("at") <= last).groupBy("kpi", "at").agg(F.sum("step").alias("step"))
    days = spans.sparkSession.createDataFrame([(k,) for k in KPIS], "kpi string").select(
        "kpi", F.explode(F.sequence(first, last)).alias("at"))
    in_order = Window.partitionBy("kpi").orderBy("at")
    values = days.join(steps, ["kpi", "at"], "left").withColumn("value", F.sum(F.coalesce("step", F.lit(0))).over(in_order))
    return values.select(F.date_sub("at", 1).alias("day"), "kpi", "value",
                         (F.col("value") - F.lag("value").over(in_order)).alias("change"))


def hazard_kpi_history(spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_DAY,
                       last_day: dt.date = LAST_DAY) -> DataFrame:
    """The headline figure of each hazard question for every day, with its change."""
    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    spans = quake_spans(latest_quakes(r("quake_events")), r("vessel_positions")) \
        .unionByName(buoy_spans(r("buoy_readings"))) \
        .unionByName(gauge_spans(r("gauge_readings"), r("alert_rules"))) \
        .unionByName(fire_spans(build_silver(r("fire_bronze")))) \
        .unionByName(alert_spans(build_history(r("disaster_alerts"))))
    return daily_values(spans, first_day, last_day)
