"""Fire batch jobs over the recorded feed responses.

The ``fire_responses`` table holds every HTTP answer the batch feed gave; these jobs
replay it. Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
store objects or load Bronze work in a fresh lake folder under the shared checkpoint
folder (see :mod:`hazardlake.session`), or in ``lake_root`` when one is given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.text import redact, safe_token, strict_iso_date
from hazardlake.plans import fire_batch as fb
from hazardlake.session import new_run_dir
from hazardlake.sinks.files import ObjectStore, write_named_files
from hazardlake.sinks.quarantine import envelopes
from hazardlake.sources import raw_store
from hazardlake.sources.tables import read_table

# The access key embedded in the sample feed tables' URLs and error texts. It is made
# up for the sample data; a deployment passes its own key from its secret store.
SAMPLE_FEED_KEY = "7f3c2a9e41b08d6e5c1fa2b94d7e6031"

log = logging.getLogger(__name__)

DEFAULT_AS_OF_DATE = dt.date(2026, 11, 11)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_responses")


# --- pure per-response decisions -------------------------------------------------------

def fire_availability_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each availability response parsed into the satellite's data window."""
    return fb.parse_availability(_responses(spark, data_dir)).drop("requested_at")


def fire_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-body structure check of every area body fetched with status 200."""
    return fb.validate_payloads(_responses(spark, data_dir))


def fire_request_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area request parameters checked and the request path built, before any fetch."""
    return fb.build_requests(_responses(spark, data_dir))


def fire_outcome_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one outcome per area payload: error, quarantined, empty or written."""
    return fb.route_payloads(_responses(spark, data_dir)).select(
        "response_id", "batch_id", "data_id", "request_date", "outcome", "row_count")


def fire_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object counts per batch and satellite, with a total row per batch."""
    return fb.summarize_outcomes(fb.outcome_events(_responses(spark, data_dir)))


def fire_fetch_plan(spark: SparkSession, data_dir: str, backfill_days: int = 0) -> DataFrame:
    """Data dates each valid availability window asks for, newest first."""
    return fb.plan_dates(fb.parse_availability(_responses(spark, data_dir)), backfill_days)


def fire_source_lag(spark: SparkSession, data_dir: str,
                    as_of: dt.date = DEFAULT_AS_OF_DATE, warn_days: int = 3) -> DataFrame:
    """Days each satellite's newest data lags the run date, with a warning flag."""
    return fb.source_lag(fb.parse_availability(_responses(spark, data_dir)), as_of, warn_days)


def raw_object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage key and metadata of every raw or quarantine object of the batches."""
    return fb.object_manifest(fb.route_payloads(_responses(spark, data_dir))).select(
        "response_id", "kind", "name", "key", "metadata")


def secret_redaction(spark: SparkSession, data_dir: str,
                     secret: str = SAMPLE_FEED_KEY) -> DataFrame:
    """URLs and error texts of the fetch records with the feed key masked."""
    fr = _responses(spark, data_dir).select(
        F.lit("fire_responses").alias("table_name"), F.col("response_id").alias("row_id"),
        redact("url", secret).alias("url"), redact("error", secret).alias("error"))
    fl = read_table(spark, data_dir, "fetch_log").select(
        F.lit("fetch_log").alias("table_name"), F.col("fetch_id").alias("row_id"),
        F.lit(None).cast("string").alias("url"), redact("error", secret).alias("error"))
    return fr.unionByName(fl)


# --- storing objects ------------------------------------------------------------------

class FireLake:
    """One lake folder: raw store, quarantine, Bronze table and its load checkpoint."""

    def __init__(self, spark: SparkSession, root: str | None = None, store: ObjectStore | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, "fire-lake")
        self.store = store or ObjectStore(self.root)
        self.bronze_path = f"{self.root}/bronze/{fb.SOURCE_SYSTEM}"
        self.bronze_checkpoint = f"{self.root}/_checkpoints/bronze_{fb.SOURCE_SYSTEM}"

    def land_first(self, written: DataFrame, order: DataFrame) -> DataFrame:
        """Store each data date from the earliest batch whose write succeeds: response_id and raw_error per body tried."""
        tried = write_named_files(written.join(order, "batch_id"), self.store, "response_id", "key", "body",
                                  rivals=(["data_id", "request_date"], "batch_started_at"))
        return tried.select(F.col("write_id").alias("response_id"), F.col("error").alias("raw_error")).checkpoint()

    def land_raw(self, manifest: DataFrame) -> DataFrame:
        """Store each written body byte for byte; one result row per object."""
        written = manifest.where(F.col("kind") == "written")
        result = write_named_files(written, self.store, "response_id", "key", "body")
        result = result.checkpoint(eager=True)
        return result.join(
            written.select(F.col("response_id").alias("write_id"), "row_count"), "write_id"
        ).select(F.col("write_id").alias("response_id"), "key", "size_bytes", "md5",
                 "row_count", "error")

    def quarantine(self, manifest: DataFrame, secret: str | None) -> DataFrame:
        """Store one JSON envelope per quarantined payload; envelope rows plus error.

        The rejection time is the time the payload was received, so a rerun rebuilds the
        same envelope bytes and the write-once store treats it as already written.
        """
        env = envelopes(manifest, fb.SOURCE_SYSTEM, secret,
                        rejected_at=F.col("requested_at")).checkpoint(eager=True)
        result = write_named_files(
            env.withColumn("data", F.encode("json", "UTF-8")), self.store,
            "response_id", "key", "data").checkpoint(eager=True)
        return env.join(
            result.select(F.col("write_id").alias("response_id"), "error"), "response_id")

    def load_bronze(self) -> DataFrame:
        raw_store.load_bronze(self.spark, self.root, self.bronze_path,
                              self.bronze_checkpoint, fb.SOURCE_SYSTEM)
        return self.bronze()

    def bronze(self) -> DataFrame:
        return raw_store.read_bronze(self.spark, self.bronze_path)

    def stored_dates(self) -> DataFrame | None:
        """Listing of stored raw dates; None, with a logged error, when it cannot be read."""
        base = f"{self.root}/raw/api/{fb.SOURCE_SYSTEM}"
        try:
            if not raw_store.raw_path_exists(self.spark, base):
                return self.spark.createDataFrame(
                    [], "data_id string, data_date date, stored_by_batch string")
            return raw_store.list_raw_dates(self.spark, self.root, fb.SOURCE_SYSTEM)
        except Exception as error:
            log.error("stored dates under %s cannot be listed: %s", base, type(error).__name__)
            return None


def _masked(responses: DataFrame, secret: str | None) -> DataFrame:
    """Responses without the feed key in url and error, fit to be checkpointed."""
    return responses.withColumns({name: redact(name, secret) for name in ("url", "error")})


def _routed_manifest(spark: SparkSession, data_dir: str, secret: str | None = SAMPLE_FEED_KEY) -> DataFrame:
    routed = fb.route_payloads(_masked(_responses(spark, data_dir), secret))
    return fb.object_manifest(routed).checkpoint(eager=True)


def raw_file_landing(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each accepted body stored as one write-once raw file, with size, MD5 and rows."""
    lake = FireLake(spark, lake_root)
    return lake.land_raw(_routed_manifest(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                       secret: str = SAMPLE_FEED_KEY) -> DataFrame:
    """One stored JSON envelope per structurally rejected body.

    A body whose envelope could not be written is not quarantined, so it has no row; the
    batch ingest counts it as an error.
    """
    lake = FireLake(spark, lake_root)
    env = lake.quarantine(_routed_manifest(spark, data_dir, secret), secret).where(F.col("error").isNull())
    return env.select("source", "name", "page", "batch_id", "ingest_date", "rejected_at",
                      "error_type", "error_message", "raw_data", "response_metadata")


def raw_date_inventory(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Satellite and data dates already stored as raw files, across ingest dates."""
    lake = FireLake(spark, lake_root)
    lake.land_raw(_routed_manifest(spark, data_dir))
    listing = lake.stored_dates()
    if listing is None:
        raise RuntimeError("raw store listing failed")
    return listing.select("data_id", "data_date").distinct()


def _mark_stored(planned: DataFrame, listing: DataFrame, order: DataFrame) -> DataFrame:
    """Flag planned (batch_id, data_id, data_date) rows stored by an earlier batch.

    Files from batches not in ``order`` predate every batch. The match is an equi-join
    on (data_id, data_date) with a filter on batch order.
    """
    stored = listing.join(
        order.select(F.col("batch_id").alias("stored_by_batch"),
                     F.col("batch_started_at").alias("stored_at")),
        "stored_by_batch", "left")
    p = planned.join(order, "batch_id")
    cond = ((p["data_id"] == stored["data_id"]) & (p["data_date"] == stored["data_date"])
            & (stored["stored_at"].isNull() | (stored["stored_at"] < p["batch_started_at"])))
    hit = p.join(stored, cond, "left_semi").withColumn("stored", F.lit(True))
    miss = p.join(stored, cond, "left_anti").withColumn("stored", F.lit(False))
    return hit.unionByName(miss)


def pending_fetch_dates(spark: SparkSession, data_dir: str, backfill_days: int = 2,
                        lake_root: str | None = None) -> DataFrame:
    """Planned dates per batch split into those to fetch and those stored earlier."""
    responses = _responses(spark, data_dir)
    lake = FireLake(spark, lake_root)
    lake.land_raw(_routed_manifest(spark, data_dir))
    plan = fb.plan_dates(fb.parse_availability(responses), backfill_days).select(
        "batch_id", "data_id", "data_date").distinct()
    listing = lake.stored_dates()
    if listing is None:
        return plan.withColumn("to_fetch", F.lit(False))
    marked = _mark_stored(plan, listing, fb.batch_order(responses))
    return marked.select("batch_id", "data_id", "data_date", (~F.col("stored")).alias("to_fetch"))


def fire_bronze_load(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Written bodies landed as raw files and loaded once each into Bronze."""
    lake = FireLake(spark, lake_root)
    lake.land_raw(_routed_manifest(spark, data_dir))
    return lake.load_bronze()


def verify_batches(totals: DataFrame, bronze: DataFrame, batches: DataFrame) -> DataFrame:
    """Verdict per batch from Bronze row counts and recorded object outcomes.

    First match: all counts zero 'skipped'; errors or quarantines 'not_clean'; no rows
    'no_rows'; fewer rows than written objects 'mismatch'; else 'passed'.
    """
    loaded = bronze.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("data_id").alias("satellite_count"))
    t = totals.where(F.col("data_id").isNull()).select(
        "batch_id", "written_count", "quarantined_count", "error_count")
    j = batches.join(t, "batch_id", "left").join(loaded, "batch_id", "left")
    rows = F.coalesce("row_count", F.lit(0))
    w, q, e = (F.coalesce(c, F.lit(0)) for c in
               (F.col("written_count"), F.col("quarantined_count"), F.col("error_count")))
    verdict = (
        F.when((w == 0) & (q == 0) & (e == 0), F.lit("skipped"))
        .when((e > 0) | (q > 0), F.lit("not_clean"))
        .when(rows == 0, F.lit("no_rows"))
        .when(rows < w, F.lit("mismatch"))
        .otherwise(F.lit("passed"))
    )
    return j.select(
        "batch_id", rows.cast("long").alias("row_count"),
        F.coalesce("satellite_count", F.lit(0)).cast("long").alias("satellite_count"),
        w.cast("long").alias("written_count"), verdict.alias("verdict"))


def fire_load_verify(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each batch judged by Bronze rows loaded against its recorded objects."""
    responses = _responses(spark, data_dir)
    bronze = fire_bronze_load(spark, data_dir, lake_root)
    totals = fb.summarize_outcomes(fb.outcome_events(responses))
    return verify_batches(totals, bronze, responses.select("batch_id").distinct())


def reconcile_loads(recorded: DataFrame, bronze: DataFrame) -> DataFrame:
    """Recorded row count per raw file against Bronze rows loaded from it."""
    name = F.regexp_extract(F.col("_source_file"), r"([^/]+)$", 1)
    loaded = bronze.groupBy(
        F.col("_batch_id").alias("batch_id"), F.col("data_id"),
        F.regexp_extract(name, raw_store.RAW_FILE_PATTERN, 2).alias("data_date"),
    ).agg(F.count(F.lit(1)).alias("loaded_rows"))
    j = recorded.join(loaded, ["batch_id", "data_id", "data_date"], "full_outer")
    rec = F.coalesce("recorded_rows", F.lit(0)).cast("long")
    lo = F.coalesce("loaded_rows", F.lit(0)).cast("long")
    status = (
        F.when(F.col("recorded_rows").isNull(), F.lit("unrecorded"))
        .when(F.col("loaded_rows").isNull(), F.lit("not_loaded"))
        .when(lo == rec, F.lit("match"))
        .when(lo < rec, F.lit("lost"))
        .otherwise(F.lit("duplicated"))
    )
    return j.select("batch_id", "data_id", "data_date", rec.alias("recorded_rows"),
                    lo.alias("loaded_rows"), status.alias("status"))


def load_reconciliation(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Each raw file's recorded row count compared with the Bronze rows loaded from it."""
    lake = FireLake(spark, lake_root)
    manifest = _routed_manifest(spark, data_dir)
    landed = lake.land_raw(manifest).where(F.col("error").isNull())
    bronze = lake.load_bronze()
    recorded = landed.join(manifest.select("response_id", "batch_id", "data_id", "request_date"),
                           "response_id").select(
        "batch_id", F.upper(safe_token("data_id", lowercase=True)).alias("data_id"),
        F.col("request_date").alias("data_date"), F.col("row_count").alias("recorded_rows"))
    return reconcile_loads(recorded, bronze)


def fire_batch_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                      secret: str = SAMPLE_FEED_KEY) -> DataFrame:
    """Replay every recorded batch end to end and report one outcome per partition.

    See :func:`ingest_batches`. Works in a fresh lake folder unless ``lake_root`` names one.
    """
    return ingest_batches(FireLake(spark, lake_root), _responses(spark, data_dir), secret).drop("errors")


def ingest_batches(lake: FireLake, responses: DataFrame, secret: str | None) -> DataFrame:
    """Ingest recorded batches into a lake; one row per partition with its counts and causes of errors.

    Batches run in order of their first request. A partition (batch_id, data_id) whose
    availability response is invalid, or whose stored dates cannot be listed, gets one error and
    its area responses are ignored; other partitions go on. An area response is skipped if
    another batch has stored its data date before: an earlier one in this replay, or any in an earlier run.
    A date whose write failed is taken from the next batch that holds it.
    Written bodies are landed, rejected bodies quarantined (a failed write is an error),
    new raw files are appended to Bronze, and each batch's verdict is stored under
    ``<lake>/audit/verification``. Rerunning over the same responses and lake changes
    nothing: keys are write-once and Bronze remembers loaded files.

    All decisions are made on rows without bodies; a body is only joined to be written.
    """
    responses = _masked(responses, secret)
    partition = ["batch_id", "data_id"]
    order = fb.batch_order(responses)
    bodies = responses.select("response_id", "body")
    availability = fb.parse_availability(responses)
    rejected = availability.where(~F.col("valid"))
    partitions = responses.select(*partition).distinct()
    listed = raw_store.list_for_partitions(partitions.join(rejected, partition, "left_anti"), lake.store,
                                           fb.SOURCE_SYSTEM).checkpoint()
    readable = listed.where(F.col("error").isNull())
    candidates = fb.route_payloads(responses).drop("body").join(readable.select(*partition), partition, "left_semi") \
        .withColumn("data_date", strict_iso_date("request_date")).checkpoint()

    listing = readable.select("data_id", F.explode("stored").alias("s")).select(
        "data_id", F.try_to_date("s.data_date", "yyyy-MM-dd").alias("data_date"), "s.stored_by_batch").distinct()
    dated = candidates.select("response_id", *partition, "data_date")
    found = dated.join(listing, ["data_id", "data_date"]).where(F.col("stored_by_batch") != F.col("batch_id"))
    found = found.select("response_id").distinct().checkpoint()
    fresh = candidates.join(found, "response_id", "left_anti")

    landed = lake.land_first(fb.object_manifest(fresh.where(F.col("outcome") == "written").join(bodies, "response_id")), order)
    stored = landed.where(F.col("raw_error").isNull()).join(fresh, "response_id").select(
        "data_id", "data_date", F.col("batch_id").alias("stored_by_batch"))
    marked = _mark_stored(fresh.select("response_id", *partition, "data_date"), stored, order).select(
        "response_id", "stored").checkpoint()
    active = candidates.join(marked.where(~F.col("stored")), "response_id")
    skipped = candidates.join(marked.where("stored").select("response_id").unionByName(found), "response_id")

    rejected_bodies = active.where(F.col("outcome") == "quarantined").join(bodies, "response_id")
    quarantined = lake.quarantine(fb.object_manifest(rejected_bodies), secret).select(
        "response_id", F.col("error").alias("quarantine_error")).checkpoint()
    lake.load_bronze()

    o = (active.select("response_id", *partition, "outcome", "request_date", "error_reason")
         .join(landed, "response_id", "left").join(quarantined, "response_id", "left"))
    write_error = F.when(F.col("outcome") == "written", F.col("raw_error")).when(
        F.col("outcome") == "quarantined", F.col("quarantine_error"))
    events = o.select(*partition, F.when(write_error.isNotNull(), "error").otherwise(F.col("outcome")).alias("outcome"),
                      "request_date", F.coalesce("error_reason", write_error).alias("error_reason"))
    partition_errors = rejected.select(*partition, "reason").unionByName(
        listed.where(F.col("error").isNotNull()).select(*partition, F.col("error").alias("reason")))
    all_events = events.unionByName(partition_errors.select(
        *partition, F.lit("error").alias("outcome"), F.lit(None).cast("string").alias("request_date"),
        F.col("reason").alias("error_reason")))
    totals = fb.summarize_outcomes(all_events).checkpoint()
    verdicts = verify_batches(totals, lake.bronze(), responses.select("batch_id").distinct())
    verdicts.write.mode("overwrite").parquet(f"{lake.root}/audit/verification")

    skipped_dates = skipped.groupBy(*partition).agg(
        F.sort_array(F.collect_set("request_date")).alias("skipped_dates"))
    per_partition = totals.where(F.col("data_id").isNotNull()).select(
        *partition, "written_count", "quarantined_count", "error_count", F.col("error_reasons").alias("errors"))
    j = partitions.join(per_partition, partition, "left").join(skipped_dates, partition, "left")
    zero = F.lit(0).cast("long")
    err = F.coalesce("error_count", zero)
    nothing = F.array().cast("array<string>")
    return j.select(
        *partition,
        F.when(err > 0, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.coalesce("written_count", zero).alias("written_count"),
        F.coalesce("quarantined_count", zero).alias("quarantined_count"),
        err.alias("error_count"), F.coalesce("skipped_dates", nothing).alias("skipped_dates"),
        F.coalesce("errors", nothing).alias("errors"),
    )


def fire_fetch(spark: SparkSession, data_dir: str, secret: str = SAMPLE_FEED_KEY) -> DataFrame:
    """Fetch results of every area request, answered from the recorded responses.

    Rejected requests are never fetched. A missing status is a network fault and any
    status other than 200 an HTTP error; each affects only its own request. URLs and
    error texts are redacted before they leave the fetch.
    """
    from hazardlake.sources.feed import classify_fetch, replay_fetch

    responses = _responses(spark, data_dir)
    requests = fb.build_requests(responses).join(
        responses.select("response_id", "batch_id", "data_id", "request_date"), "response_id")
    fetched = replay_fetch(requests, responses, secret)
    return classify_fetch(fetched)
