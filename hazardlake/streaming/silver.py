"""Silver tables of the streamed feeds, and the observations that all later answers rest on.

A stream reads the Bronze tables of the bus (all but vessel positions). Every feed has a typed table with its
known fields, one row per entity and time: of redeliveries, overlapping polls and revisions the
message that arrived last stays, whatever order they are read in. Tables are partitioned by
day, and a micro-batch rewrites only the days it has messages for.

An observation is one parameter of such a row. Those without a usable value stay, with a null, and
are recorded as incomplete in a quarantine table; a later message that has the value clears the record.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.operators.latest import latest_per_key
from hazardlake.session import new_run_dir
from hazardlake.sources.raw_store import raw_path_exists
from hazardlake.sources.tables import BATCH_BYTES, BATCH_BYTES_SETTING
from hazardlake.streaming.bus import BRONZE_SCHEMA, FEED_ID_FIELDS, land_bus, number_field, parse_ts
from hazardlake.streaming.tables import KeyedTable, run_batches


class FeedFields(NamedTuple):
    """Known fields of a feed's messages besides id, ts, lat and lon.

    ``parameters`` maps each observed quantity to the number that stands for a missing value.
    """

    parameters: dict[str, float | None]
    texts: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()


FEED_FIELDS = {
    "emsc_earthquakes": FeedFields({"magnitude": None, "depth_km": None}, texts=("action",)),
    "usgs_water_gauges": FeedFields({"gauge_height": -999999.0, "discharge": -999999.0}),
    "noaa_ocean_buoys": FeedFields({"wave_height": 99.0, "pressure": 9999.0}),
    "gdacs_disaster_alerts": FeedFields({"magnitude": None}, texts=("event_type", "alert_level", "country"),
                                        times=("updated_at",), flags=("closed",)),
}
KEY = ["entity_id", "ts"]
VERSION = ["arrived_at", "message_id"]
INCOMPLETE_FIELDS = ("source_system string, entity_id bigint, parameter string, ts timestamp, message_id bigint, "
                     "rejection_reason string, batch_id string, rejected_at timestamp, _day date")


def typed_messages(bronze: DataFrame, feed: str) -> DataFrame:
    """The messages of one feed with typed fields.

    ``<parameter>_issue`` tells why a parameter has no value: missing, not_a_number or placeholder.
    """
    known = FEED_FIELDS[feed]
    body = F.col("_json")

    def get(name: str, kind: str) -> Column:
        return F.try_variant_get(body, f"$.{name}", kind)

    def parameter(name: str, placeholder: float | None) -> list[Column]:
        number, present = number_field(body, name), get(name, "variant")
        replaced = number == placeholder if placeholder is not None else F.lit(False)
        issue = F.when(present.isNull() | F.is_variant_null(present), "missing").when(
            number.isNull(), "not_a_number").when(replaced, "placeholder")
        return [F.when(issue.isNull(), number).alias(name), issue.alias(f"{name}_issue")]

    ts = parse_ts(get("ts", "string"))
    return bronze.where(F.col("feed") == feed).withColumn("_json", F.try_parse_json("body")).select(
        get(FEED_ID_FIELDS[feed], "long").alias("entity_id"), ts.alias("ts"), "arrived_at", "message_id",
        get("lat", "double").alias("lat"), get("lon", "double").alias("lon"),
        *(column for name, placeholder in known.parameters.items() for column in parameter(name, placeholder)),
        *(get(name, "string").alias(name) for name in known.texts),
        *(parse_ts(get(name, "string")).alias(name) for name in known.times),
        *(get(name, "boolean").alias(name) for name in known.flags),
        F.col("_batch_id").alias("batch_id"), F.to_date(ts).alias("_day"))


class SilverFeeds:
    """The typed table of every feed, the incomplete observations and the stream that maintains them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        nothing = spark.createDataFrame([], BRONZE_SCHEMA)
        self.tables = {feed: KeyedTable(spark, f"{self.root}/silver/{feed}", typed_messages(nothing, feed).schema, KEY, "_day")
                       for feed in FEED_FIELDS}
        self.quarantine = KeyedTable(spark, f"{self.root}/quarantine/observations", T.StructType.fromDDL(INCOMPLETE_FIELDS),
                                     ["source_system", "entity_id", "parameter", "ts"], "_day")

    def merge(self, bronze: DataFrame) -> None:
        """Fold in Bronze messages; merging some of them again changes nothing."""
        bronze = bronze.where(F.col("feed").isin(*FEED_FIELDS)).persist()
        touched, incomplete = [], []
        for feed, table in self.tables.items():
            updates = typed_messages(bronze, feed)
            if updates.isEmpty():
                continue
            table.upsert(updates, combine=lambda rows: latest_per_key(rows, KEY, VERSION))
            keys = updates.select(F.lit(feed).alias("source_system"), *KEY, "_day").distinct()
            days = [row[0] for row in updates.select("_day").distinct().collect()]
            touched.append(keys)
            incomplete.append(self._incomplete(feed, table.read_partitions(days).join(keys.select(*KEY), KEY, "left_semi")))
        if touched:
            self.quarantine.upsert(reduce(DataFrame.unionByName, incomplete), delete_keys=reduce(DataFrame.unionByName, touched))
        bronze.unpersist()

    @staticmethod
    def _incomplete(feed: str, rows: DataFrame) -> DataFrame:
        issues = F.explode(F.array(*(F.struct(F.lit(name).alias("parameter"), F.col(f"{name}_issue").alias("issue"))
                                     for name in FEED_FIELDS[feed].parameters)))
        return rows.select("*", issues.alias("i")).where("i.issue is not null").select(
            F.lit(feed).alias("source_system"), "entity_id", "i.parameter", "ts", "message_id",
            F.concat(F.lit("incomplete: "), "i.issue").alias("rejection_reason"), "batch_id",
            F.current_timestamp().alias("rejected_at"), "_day")

    def run(self, bronze_path: str) -> None:
        """Fold in the Bronze files that the stream has not read before."""
        if not raw_path_exists(self.spark, bronze_path):
            return
        schema = T.StructType([*BRONZE_SCHEMA, T.StructField("epoch", T.IntegerType())])
        stream = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)).parquet(bronze_path)
        run_batches(stream, lambda batch, _: self.merge(batch), f"{self.root}/_checkpoints/silver_feeds")

    def observations(self) -> DataFrame:
        """One row per feed, entity, parameter and time."""
        def of_feed(feed: str) -> DataFrame:
            values = F.explode(F.array(*(F.struct(F.lit(name).alias("parameter"), F.col(name).alias("value"))
                                         for name in FEED_FIELDS[feed].parameters)))
            return self.tables[feed].read().select(F.lit(feed).alias("feed"), *KEY, "lat", "lon", "message_id", values.alias("v"))

        return reduce(DataFrame.unionByName, map(of_feed, FEED_FIELDS)).select(
            "feed", "entity_id", "v.parameter", "ts", "v.value", "lat", "lon", "message_id")

    def incomplete(self) -> DataFrame:
        """Observations without a usable value, with source, batch, reason and time."""
        return self.quarantine.read().drop("_day")


def stream_silver_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Observations of the earthquake, gauge, buoy and disaster feeds, folded in as messages land.

    With an existing ``root`` only messages that were not landed before are folded in.
    """
    root = root or new_run_dir(spark, "silver-feeds")
    lake = land_bus(spark, data_dir, root)
    silver = SilverFeeds(spark, root)
    silver.run(f"{lake.root}/bronze/stream")
    return silver.observations()
