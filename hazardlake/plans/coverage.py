"""Data dates that a satellite's feed offers but the raw store lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.operators.latest import latest_per_key
from hazardlake.plans.fire_batch import parse_availability, route_payloads
from hazardlake.sources.tables import read_table

BACKFILL_DAYS = 7


def coverage_gaps(availability: DataFrame, attempts: DataFrame) -> DataFrame:
    """Longest runs of dates without a stored file and with one cause, per satellite.

    ``availability`` holds parsed windows, of which the latest valid one counts, and ``attempts`` the outcome of
    every request. A date never asked for has the cause never_requested, any other the outcome of its last attempt.
    """
    windows = latest_per_key(availability.where("valid").select("data_id", "requested_at", "response_id", "min_date", "max_date"),
                             ["data_id"], ["requested_at", "response_id"]).where("min_date <= max_date")
    offered = windows.select("data_id", "max_date", F.explode(F.sequence("min_date", "max_date")).alias("date")) \
        .withColumn("request_date", F.date_format("date", "yyyy-MM-dd"))
    tried = attempts.groupBy("data_id", "request_date").agg(
        F.count("*").alias("attempts"), F.max(F.col("outcome") == "written").alias("stored"),
        F.max(F.struct("requested_at", "response_id", "outcome")).alias("last"))
    missing = offered.join(tried, ["data_id", "request_date"], "left").where(~F.coalesce("stored", F.lit(False))).select(
        "data_id", "date", "max_date", F.coalesce("last.outcome", F.lit("never_requested")).alias("cause"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"))
    in_order = Window.partitionBy("data_id", "cause").orderBy("date")
    runs = missing.withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
    return runs.groupBy("data_id", "cause", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.sum("attempts").alias("attempts"),
        F.count_if(F.col("date") > F.date_sub("max_date", BACKFILL_DAYS)).alias("fetchable_days")).select(
        "data_id", "first_date", "last_date", "cause", "days", "attempts", "fetchable_days")


def fire_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dates of each satellite that are offered but not stored, with the cause."""
    responses = read_table(spark, data_dir, "fire_responses")
    return coverage_gaps(parse_availability(responses), route_payloads(responses))
