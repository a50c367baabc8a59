"""Periods in which a feed's newest data was older than its freshness target.

A feed's age grows with time and drops when newer data arrives. Rows are first reduced per feed
and hour of arrival to the few that matter: those that open the hour, and those after which the
feed went stale or the hour ended. Only these are put in order per feed, so a busy feed is
spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.plans.fire_silver import stage_fires
from hazardlake.plans.reports import DEFAULT_AS_OF, FRESHNESS_SLA_MINUTES
from hazardlake.sources.tables import read_table

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def breaches(arrivals: DataFrame, as_of: dt.datetime, targets: Mapping[str, int] = FRESHNESS_SLA_MINUTES) -> DataFrame:
    """Every longest period above the target: feed, started_at, ended_at (null if it lasts), max_age_minutes.

    ``arrivals`` holds feed, event_ts and arrived_at. A row counts from its arrival on, or from its
    event time if that is later; rows without an event time never count. ``targets`` are minutes per feed.
    """
    target = F.create_map(*[F.lit(x) for feed, minutes in targets.items() for x in (feed, minutes * MINUTE_US)])[F.col("feed")]
    event = F.unix_micros("event_ts")
    end = F.unix_micros(F.lit(as_of).cast("timestamp"))
    seen = arrivals.where("event_ts is not null").select(
        "feed", event.alias("newest"), F.greatest(event, F.unix_micros("arrived_at")).alias("at")) \
        .where(F.col("at") <= end).groupBy("feed", "at").agg(F.max("newest").alias("newest"))

    hour = Window.partitionBy("feed", F.floor(F.col("at") / HOUR_US)).orderBy("at")
    before = F.max("newest").over(hour.rowsBetween(Window.unboundedPreceding, -1))
    newer = seen.withColumn("before", before).where("before is null or newest > before")
    newer = newer.withColumn("until", F.lead("at").over(hour)).where(
        F.col("before").isNull() | F.col("until").isNull() | (F.col("newest") + target < F.col("until")))

    feed = Window.partitionBy("feed").orderBy("at")
    steps = newer.select(
        "feed", "at", F.max("newest").over(feed).alias("newest"), F.coalesce("until", F.lead("at").over(feed)).alias("until"),
        F.lag("at").over(feed).isNull().alias("first"))
    due = F.col("newest") + target
    stale = steps.select("*", F.greatest("at", due).alias("started"), (F.col("first") | (due >= F.col("at"))).alias("opens")) \
        .where(F.col("started") < F.coalesce("until", end))
    numbered = stale.withColumn("breach", F.sum(F.col("opens").cast("int")).over(feed))
    return numbered.groupBy("feed", "breach").agg(
        F.min("started").alias("started"), F.max("until").alias("ended"), F.max(F.col("until").isNull()).alias("lasts"),
        F.max(F.coalesce("until", end) - F.col("newest")).alias("age")).select(
        "feed", F.timestamp_micros("started").alias("started_at"),
        F.when(~F.col("lasts"), F.timestamp_micros("ended")).alias("ended_at"), (F.col("age") / MINUTE_US).alias("max_age_minutes"))


def freshness_breach_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every period in which a feed's data was older than its freshness target."""
    def arrivals(feed: str, rows: DataFrame, event: str, arrival: str) -> DataFrame:
        return rows.select(F.lit(feed).alias("feed"), F.col(event).alias("event_ts"), F.col(arrival).alias("arrived_at"))

    feeds = [arrivals("fires", stage_fires(read_table(spark, data_dir, "fire_bronze")), "acq_ts", "_ingested_at")] + [
        arrivals(feed, read_table(spark, data_dir, table), event, "arrived_at") for feed, table, event in (
            ("quakes", "quake_events", "ts"), ("vessels", "vessel_positions", "ts"), ("buoys", "buoy_readings", "ts"),
            ("gauges", "gauge_readings", "ts"), ("disasters", "disaster_alerts", "updated_at"))]
    return breaches(reduce(DataFrame.unionByName, feeds), as_of)
