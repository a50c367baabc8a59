"""How far the Bronze stream has come, by what it has committed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.streaming.bus import FEEDS, BusLake, batch_name


def commit_status(lake: BusLake, messages: DataFrame, as_of: dt.datetime, retention_hours: int = 24) -> DataFrame:
    """Per feed: messages in committed batches, the last of them, and what is still waiting on the bus at ``as_of``.

    Rows of a batch that was begun but not committed do not count. Waiting messages are looked for only in
    the hours of arrival whose counts differ between the bus and the lake, so old messages are counted, not joined.
    """
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    known = F.col("source").isin(*FEEDS)
    landed = lake.bronze().select(F.col("feed").alias("source"), "message_id", "arrived_at", F.col("_batch_id").alias("batch_id"), hour)
    rejected = lake.quarantine().select(F.col("source_system").alias("source"), "message_id", "arrived_at", "batch_id", hour)
    taken = landed.unionByName(rejected).where(known & (F.col("batch_id") <= batch_name(lake.committed_epoch())))
    done = taken.groupBy("source").agg(
        F.count("*").alias("committed"), F.max(F.struct("arrived_at", "batch_id")).alias("last"))

    due = F.col("arrived_at") <= F.lit(as_of)
    sent = messages.where(known & due).select("source", "message_id", "arrived_at", hour)
    hours = ["source", "hour"]
    behind = sent.groupBy(*hours).agg(F.count("*").alias("sent")).join(
        taken.where(due).groupBy(*hours).agg(F.count("*").alias("taken")), hours, "left").where("taken is null or taken < sent")
    waiting = sent.join(behind, hours, "left_semi").join(taken.join(behind, hours, "left_semi"), "message_id", "left_anti")
    late = F.col("arrived_at") < F.lit(as_of - dt.timedelta(hours=retention_hours))
    backlog = waiting.groupBy("source").agg(
        F.count("*").alias("backlog"), F.min("arrived_at").alias("oldest"), F.count_if(late).alias("beyond_retention"))

    lag = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("oldest")) / 1_000_000)
    none = F.lit(0).cast("long")
    return messages.sparkSession.createDataFrame([(f,) for f in FEEDS], "source string").join(done, "source", "left").join(
        backlog, "source", "left").select(
        "source", F.coalesce("committed", none).alias("committed"), F.col("last.arrived_at").alias("last_arrived_at"),
        F.col("last.batch_id").alias("last_batch_id"), F.coalesce("backlog", none).alias("backlog"),
        F.coalesce(lag.cast("long"), none).alias("lag_seconds"), F.coalesce("beyond_retention", none).alias("beyond_retention"))
