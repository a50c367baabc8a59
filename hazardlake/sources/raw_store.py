"""The raw fire file store and the Bronze fire table.

Raw files live at ``<root>/raw/api/nasa_firms_fires/ingest_date=<date>/<batch_id>/
<data id>_<YYYY-MM-DD>.csv``. The Bronze table is loaded from them by an available-now
Structured Streaming query: the file source's checkpoint remembers which files were
loaded, so a rerun adds nothing and a file that appears later (even from an old batch)
is loaded by the next run. The load is a map-only plan: CSV scan, lineage projection,
Parquet sink partitioned by batch date; no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.functions.csvcheck import FIRE_COLUMNS
from hazardlake.functions.text import batch_date, safe_token
from hazardlake.sinks.files import ObjectStore

# Data ids are stored in lower case.
RAW_FILE_PATTERN = r"^([a-z0-9._-]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FIRE_COLUMNS])

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FIRE_COLUMNS]
    + [
        T.StructField("data_id", T.StringType(), False),
        T.StructField("_batch_id", T.StringType(), False),
        T.StructField("_ingested_at", T.TimestampType(), False),
        T.StructField("_source_file", T.StringType(), False),
        T.StructField("_source_system", T.StringType(), False),
        T.StructField("_batch_date", T.DateType(), False),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]


def _file_name(path):
    return F.regexp_extract(path, r"([^/]+)$", 1)


def list_raw_dates(spark: SparkSession, raw_root: str, source_system: str) -> DataFrame:
    """Distinct (data_id, data_date) stored as raw CSV files, with the storing batch.

    Only names ``<data id>_<YYYY-MM-DD>.csv`` under ``ingest_date=<date>/<batch>/``
    count. Contents are never read: only the ``path`` column of ``binaryFile`` is
    selected, so the scan lists files without opening them.
    """
    base = f"{raw_root.rstrip('/')}/raw/api/{source_system}"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(base)
        .select("path")
    )
    name = _file_name(F.col("path"))
    folder = F.regexp_extract(
        F.col("path"), r"/ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/[^/]+$", 2)
    return (
        files.select(
            F.upper(F.regexp_extract(name, RAW_FILE_PATTERN, 1)).alias("data_id"),
            F.try_to_date(F.regexp_extract(name, RAW_FILE_PATTERN, 2), "yyyy-MM-dd")
            .alias("data_date"),
            folder.alias("stored_by_batch"),
        )
        .where((F.col("data_id") != "") & F.col("data_date").isNotNull()
               & (F.col("stored_by_batch") != ""))
    )


def list_for_partitions(partitions: DataFrame, store: ObjectStore, source_system: str) -> DataFrame:
    """What every partition (batch_id, data_id) finds stored of its satellite.

    Each partition lists on an executor and fails by itself. Returns batch_id, data_id, ``stored``, an array of
    (data_date, stored_by_batch), and ``error``, null on success.
    """
    folder = f"raw/api/{source_system}"

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for batch_id, data_id, token in pdf.itertuples(index=False):
                stored, error = [], None
                try:
                    for path in store.list_files(folder, batch_id, data_id):
                        name = re.search(r"/ingest_date=[0-9-]{10}/([^/]+)/([^/]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$", path)
                        if name and name[2] == token:
                            stored.append({"data_date": name[3], "stored_by_batch": name[1]})
                except Exception as exc:  # reported for this partition only
                    error = f"listing failed: {type(exc).__name__}"
                rows.append((batch_id, data_id, stored if error is None else [], error))
            yield pd.DataFrame(rows, columns=["batch_id", "data_id", "stored", "error"])

    names = partitions.select("batch_id", "data_id", safe_token("data_id", lowercase=True).alias("token"))
    return names.repartition("batch_id", "data_id").mapInPandas(
        listed, "batch_id string, data_id string, stored array<struct<data_date:string,stored_by_batch:string>>, error string")


def raw_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, checked through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def with_lineage(df: DataFrame, source_system: str) -> DataFrame:
    """Append Bronze lineage from the file path: data id from the file name (upper
    case), batch id from the parent folder, batch date from the batch id. A path that
    lacks one of them fails the load. Where a file mixes line ends, the reader leaves a
    carriage return at the end of a row; it is no part of the last value."""
    path = F.col("_metadata.file_path")
    name = _file_name(path)
    data_id = F.upper(F.regexp_extract(name, RAW_FILE_PATTERN, 1))
    batch_id = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    checked_id = F.when(data_id != "", data_id).otherwise(
        F.raise_error(F.concat(F.lit("raw file name yields no data id: "), path)))
    date = F.coalesce(batch_date(batch_id), F.raise_error(
        F.concat(F.lit("raw file path yields no batch date: "), path)).cast("date"))
    last = FIRE_COLUMNS[-1]
    return df.select(
        *FIRE_COLUMNS[:-1],
        F.nullif(F.regexp_replace(last, "\r\\z", ""), F.lit("")).alias(last),
        checked_id.alias("data_id"),
        batch_id.alias("_batch_id"),
        F.current_timestamp().alias("_ingested_at"),
        path.alias("_source_file"),
        F.lit(source_system).alias("_source_system"),
        date.alias("_batch_date"),
    )


def load_bronze(spark: SparkSession, raw_root: str, table_path: str,
                checkpoint_path: str, source_system: str) -> None:
    """Append every raw CSV file not loaded before to the Bronze table.

    Creates the table on first use; refuses to run if the stored table's columns
    differ from the Bronze schema. Quoted fields may hold newlines, so the reader runs
    in multi-line mode; an empty field, quoted or not, becomes null.
    """
    if raw_path_exists(spark, f"{table_path}/_spark_metadata"):
        existing = spark.read.parquet(table_path)
        have = [(f.name, f.dataType) for f in existing.schema.fields]
        want = [(f.name, f.dataType) for f in BRONZE_SCHEMA.fields]
        if sorted(have, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
            raise ValueError(f"Bronze table schema changed: {have} != {want}")
    base = f"{raw_root.rstrip('/')}/raw/api/{source_system}"
    if not raw_path_exists(spark, base):
        return
    stream = (
        spark.readStream.schema(RAW_CSV_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", "36500d")
        .csv(base)
    )
    query = (
        with_lineage(stream, source_system)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("_batch_date")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The Bronze table in its column order (an empty frame if never loaded)."""
    if not raw_path_exists(spark, f"{table_path}/_spark_metadata"):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.parquet(table_path).select(*BRONZE_COLUMNS)
