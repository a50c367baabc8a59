"""Readers for the landed feed tables.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.session import checkpoint_root, use_utc

FEED_TABLES = (
    "fire_responses", "fire_bronze", "bus_messages", "quake_events", "vessel_positions",
    "buoy_readings", "gauge_readings", "disaster_alerts", "watch_regions", "alert_rules",
    "ingest_runs", "fetch_log",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; the session is switched to UTC and its checkpoint folder
    resolved first (jobs cut lineage with checkpoints)."""
    use_utc(spark)
    checkpoint_root(spark)
    return spark.read.parquet(table_path(data_dir, name))


#: Session setting that limits the bytes of one micro-batch of a replayed table, and its
#: default (16 GiB). The file source takes a plain number of bytes, without a unit.
BATCH_BYTES_SETTING, BATCH_BYTES = "hazardlake.stream.maxBytesPerTrigger", str(16 << 30)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a landed table as a stream through the file source.

    A micro-batch takes files until ``hazardlake.stream.maxBytesPerTrigger`` is reached, and
    at least one, so that a large table takes few batches.

    The schema is taken from the table itself. A table stored as a folder of files is
    read from that folder; a table stored as one file is read from its parent folder
    with a file-name filter, since the file source needs a folder.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES))
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
