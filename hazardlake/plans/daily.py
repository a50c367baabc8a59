"""The whole daily run, step by step in dependency order.

1. Batch fire ingest (raw landing, quarantine, Bronze load, verification).
2. Bus landing into per-feed Bronze tables with quarantine.
3. Silver fires (incremental merge of the Bronze that step 1 loaded) and Silver earthquakes.
4. History: disaster alert SCD2 and reference-table sync.
5. Gold answers: fire activity, quake exposure, buoy anomalies, flood status,
   disaster corroboration, regional situation.
6. Quality reports: batch quality, freshness, API health, run status, stream health.

Each step is a set of distributed Spark jobs whose output is written under the run's
lake folder before the next step starts, so a failure restarts from written tables
rather than from the raw inputs. The driver only sequences the steps; it returns one
report row per written table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from hazardlake.operators.regions import assign_regions
from hazardlake.plans import (
    disasters, fire_gold, fire_jobs, fire_silver, marine, reference_sync, reports, rivers,
    silver_merge,
)
from hazardlake.session import new_run_dir
from hazardlake.sources.tables import read_table
from hazardlake.streaming import bus, jobs


def daily_hazard_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run every step of the daily refresh; one report row per written table."""
    root = root or new_run_dir(spark, "daily")
    report = []

    def step(stage: str, name: str, produce) -> None:
        started = time.monotonic()
        df = produce()
        path = f"{root}/tables/{name}"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        report.append((stage, name, rows, round(time.monotonic() - started, 3)))

    step("1_batch_ingest", "fire_batch_outcomes",
         lambda: fire_jobs.fire_batch_ingest(spark, data_dir, lake_root=f"{root}/fire_lake"))
    lake = bus.BusLake(spark, f"{root}/bus_lake")
    lake.run(bus.read_bus_stream(spark, data_dir))
    step("2_stream_landing", "stream_bronze", lake.bronze)
    step("2_stream_landing", "stream_quarantine", lake.quarantine)

    silver = silver_merge.SilverFireTable(spark, f"{root}/silver_lake")
    silver.merge(fire_jobs.FireLake(spark, f"{root}/fire_lake").bronze())
    step("3_silver", "silver_fires", silver.read)
    step("3_silver", "silver_quakes", lambda: marine.latest_quake_version(spark, data_dir))
    step("4_history", "disaster_history", lambda: disasters.disaster_history_scd2(spark, data_dir))
    step("4_history", "alert_rules_synced",
         lambda: reference_sync.reference_table_sync(spark, data_dir, root=f"{root}/reference"))
    step("5_gold", "fire_activity_by_region", lambda: fire_gold.daily_region_activity(
        assign_regions(silver.read(), read_table(spark, data_dir, "watch_regions"))))
    step("5_gold", "quake_vessel_exposure", lambda: marine.quake_vessel_exposure(spark, data_dir))
    step("5_gold", "buoy_anomaly_vessels", lambda: marine.buoy_anomaly_vessels(spark, data_dir))
    step("5_gold", "gauge_flood_status", lambda: rivers.gauge_flood_status(spark, data_dir))
    step("5_gold", "disaster_corroboration", lambda: disasters.disaster_corroboration(spark, data_dir))
    step("5_gold", "region_hazard_daily", lambda: reports.region_hazard_daily(spark, data_dir))
    step("6_quality", "batch_quality_summary",
         lambda: fire_silver.batch_quality_summary(spark, data_dir))
    step("6_quality", "feed_freshness", lambda: reports.feed_freshness(spark, data_dir))
    step("6_quality", "source_api_health", lambda: reports.source_api_health(spark, data_dir))
    step("6_quality", "run_status_report", lambda: reports.run_status_report(spark, data_dir))
    step("6_quality", "stream_health", lambda: bus.stream_health(spark, data_dir))
    step("6_quality", "stream_overlap_dedup",
         lambda: jobs.stream_overlap_dedup(spark, data_dir, root=f"{root}/dedup"))
    return spark.createDataFrame(report, "step string, table_name string, row_count long, seconds double")
