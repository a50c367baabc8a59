"""Merging the many small files that the bus stream leaves into few large ones.

Only committed epochs are merged, so the stream can go on or restart meanwhile. Per feed and
arrival date, rows of new epochs join the merged files that are still below the target size;
full ones stay as they are, so a busy day is not written again each time. The merged files are
written next to the old ones and become current in one step (:mod:`hazardlake.streaming.snapshots`).
A run that stops before that step has changed nothing, and the next one does its work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.streaming.bus import EPOCH_SCHEMA, BusLake
from hazardlake.streaming.snapshots import MergedFolder, Snapshot, current_snapshot, publish, read_merged
from hazardlake.streaming.tables import remove_folder

GROUP = ["feed", "arrival_date"]


def _file_sizes(rows: DataFrame) -> DataFrame:
    """Per feed and arrival date: rows, files and bytes, a file's bytes shared out by rows."""
    parts = rows.groupBy(*GROUP, "file", "file_size").agg(F.count("*").alias("rows"))
    per_file = parts.groupBy("file").agg(F.sum("rows").alias("file_rows"))
    return parts.join(per_file, "file").groupBy(*GROUP).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"),
        F.sum(F.col("file_size") * F.col("rows") / F.col("file_rows")).cast("long").alias("size_bytes"))


def _with_files(rows: DataFrame) -> DataFrame:
    return rows.select("feed", F.to_date("arrived_at").alias("arrival_date"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.file_size").alias("file_size"))


def compact(lake: BusLake, target_mb: float = 128, through: int | None = None) -> DataFrame:
    """Merge the files of committed epochs; per feed and arrival date the rows and the files before and after.

    ``through`` is the last epoch to merge, for streams that read the Bronze files and are not as far as
    this one; all committed epochs by default. Files that ``lake`` wrote itself are removed once replaced.
    Those of earlier runs are no longer read and are left to the storage's own expiry.
    """
    spark = lake.spark
    before = current_snapshot(spark, lake.root) or Snapshot(-1, ())
    last = lake.committed_epoch() if through is None else min(through, lake.committed_epoch())
    files_before = {}
    for folder in before.folders:
        key = folder.feed, folder.arrival_date
        files_before[key] = files_before.get(key, 0) + folder.files
    after = before
    if last > before.through:
        landed = spark.read.schema(EPOCH_SCHEMA).parquet(f"{lake.root}/bronze/stream").where(
            F.col("epoch").between(before.through + 1, last))
        fresh = {(r.feed, str(r.arrival_date)): r for r in _file_sizes(_with_files(landed)).collect()}
        for key, row in fresh.items():
            files_before[key] = files_before.get(key, 0) + row.files
        after = Snapshot(last, _merge(lake, landed.drop("epoch"), fresh, before, int(target_mb * (1 << 20))))
        publish(lake.root, after)
        for epoch in lake.landed_epochs & set(range(before.through + 1, last + 1)):
            for feed in {feed for feed, _ in fresh}:
                remove_folder(spark, f"{lake.bronze_path(feed)}/epoch={epoch}")
        lake.landed_epochs -= set(range(last + 1))
        for folder in set(before.folders) - set(after.folders):
            if folder.run in lake.merge_runs:
                remove_folder(spark, f"{lake.root}/bronze/merged/{folder.path}")
    rows = [(f.feed, f.arrival_date, f.rows, f.files) for f in after.folders]
    merged = spark.createDataFrame(rows, "feed string, arrival_date string, rows long, files long").groupBy(*GROUP).agg(
        F.sum("rows").alias("rows"), F.sum("files").alias("files_after"))
    counts = spark.createDataFrame([(*key, n) for key, n in files_before.items()], "feed string, arrival_date string, files_before long")
    return merged.join(counts, GROUP).select("feed", F.to_date("arrival_date").alias("arrival_date"), "rows", "files_before", "files_after")


def _merge(lake: BusLake, landed: DataFrame, fresh: dict, before: Snapshot, target: int) -> tuple[MergedFolder, ...]:
    """Write new rows, with those of merged files still below the target, and return the folders that are then current."""
    spark = lake.spark
    small = [f for f in before.folders if (f.feed, f.arrival_date) in fresh and f.size_bytes < target]
    if not fresh:
        return before.folders
    rows = landed if not small else landed.unionByName(read_merged(spark, lake.root, small))
    sizes = {key: [row.size_bytes, row.files] for key, row in fresh.items()}
    for folder in small:
        size = sizes[folder.feed, folder.arrival_date]
        size[0], size[1] = size[0] + folder.size_bytes, size[1] + folder.files
    parts = spark.createDataFrame(
        [(feed, date, min(files, 1 + size // target)) for (feed, date), (size, files) in sizes.items()],
        "feed string, arrival_date string, parts long").withColumn("arrival_date", F.to_date("arrival_date"))
    run = uuid.uuid4().hex[:12]
    path = f"{lake.root}/bronze/merged/run={run}"
    part = F.pmod(F.xxhash64("message_id"), "parts")
    rows.withColumn("arrival_date", F.to_date("arrived_at")).join(parts, GROUP).repartition(*GROUP, part).drop("parts") \
        .write.partitionBy(*GROUP).parquet(path)
    lake.merge_runs.add(run)
    written = _file_sizes(_with_files(spark.read.schema(EPOCH_SCHEMA).parquet(path))).collect()
    merged = [MergedFolder(run, r.feed, str(r.arrival_date), r.rows, r.files, r.size_bytes) for r in written]
    return tuple(f for f in before.folders if f not in small) + tuple(merged)
