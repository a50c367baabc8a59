"""The daily fire-detection batch: availability, planning, validation and routing.

The batch feed answers two kinds of request per satellite ("data id"): an availability
request giving the satellite's data window, and area requests giving one CSV body of
detections per data date. These operators turn recorded responses into per-payload
decisions with built-in expressions; only the CSV structure check runs Python.

Each function takes and returns DataFrames. ``responses`` has the columns of the
``fire_responses`` table: response_id, batch_id, kind, data_id, area, day_range,
request_date, url, requested_at, elapsed_ms, status_code, error, body.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.csvcheck import MAX_BODY_BYTES, validate_body
from hazardlake.functions.text import (
    batch_date, loose_iso_date, safe_token, strict_iso_date,
)

SOURCE_SYSTEM = "nasa_firms_fires"
RAW_PREFIX = f"raw/api/{SOURCE_SYSTEM}"
QUARANTINE_PREFIX = f"quarantine/stream/{SOURCE_SYSTEM}"
AVAILABILITY_HEADER = "data_id,min_date,max_date"
MAX_BACKFILL_DAYS = 7
MIN_DAY_RANGE, MAX_DAY_RANGE = 1, 5
AREA_PATH_TEMPLATE_HEAD = "/api/area/csv/<KEY>/"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_availability(responses: DataFrame) -> DataFrame:
    """Parse availability bodies into (min_date, max_date), or a rejection reason.

    Checks in order: http, not_utf8, bad_header, row_count, field_count, wrong_data_id,
    bad_date. Lines end with LF or CRLF and one final line end is allowed.
    """
    r = responses.where(F.col("kind") == "availability")
    text = F.col("body").cast("string")
    trimmed = F.regexp_replace(text, r"(\r?\n)\z", "")
    lines = F.split(trimmed, r"\r?\n", -1)
    rest = F.filter(F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(0))), lambda x: x != "")
    fields = F.split(F.try_element_at(rest, F.lit(1)), ",", -1)
    min_d = loose_iso_date(F.try_element_at(fields, F.lit(2)))
    max_d = loose_iso_date(F.try_element_at(fields, F.lit(3)))
    ok_status = F.col("status_code").isNotNull() & (F.col("status_code") == 200)
    reason = (
        F.when(~ok_status | F.col("status_code").isNull(), F.lit("http"))
        .when(F.col("body").isNull() | ~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~F.try_element_at(lines, F.lit(1)).eqNullSafe(F.lit(AVAILABILITY_HEADER)), F.lit("bad_header"))
        .when(F.size(rest) != 1, F.lit("row_count"))
        .when(F.size(fields) != 3, F.lit("field_count"))
        .when(~F.try_element_at(fields, F.lit(1)).eqNullSafe(F.col("data_id")), F.lit("wrong_data_id"))
        .when(min_d.isNull() | max_d.isNull(), F.lit("bad_date"))
    )
    out = r.select(
        "response_id", "batch_id", "data_id", "requested_at",
        reason.alias("reason"), min_d.alias("_min"), max_d.alias("_max"),
    )
    valid = F.col("reason").isNull()
    return out.select(
        "response_id", "batch_id", "data_id", valid.alias("valid"), "reason",
        F.when(valid, F.col("_min")).alias("min_date"),
        F.when(valid, F.col("_max")).alias("max_date"),
        "requested_at",
    )


def plan_dates(availability: DataFrame, backfill_days: int = 0) -> DataFrame:
    """Data dates to request per valid availability window, newest first.

    The backfill is clamped to 0..7; 0 plans max_date alone and n plans the n days
    ending at max_date. Dates before min_date are kept and flagged out of window.
    """
    n = max(0, min(MAX_BACKFILL_DAYS, int(backfill_days)))
    count = max(n, 1)
    offsets = F.sequence(F.lit(0), F.lit(count - 1))
    return (
        availability.where("valid")
        .select("response_id", "batch_id", "data_id", "min_date", "max_date",
                F.posexplode(offsets).alias("_pos", "_off"))
        .select(
            "response_id", "batch_id", "data_id",
            F.date_sub("max_date", F.col("_off")).alias("data_date"),
            (F.col("_off") + 1).cast("int").alias("rank"),
            (F.date_sub("max_date", F.col("_off")) >= F.col("min_date")).alias("in_window"),
        )
    )


def source_lag(availability: DataFrame, as_of: dt.date, warn_days: int = 3) -> DataFrame:
    """Days from each valid window's max_date to ``as_of``; a warning, never a failure."""
    lag = F.datediff(F.lit(as_of), F.col("max_date"))
    return availability.where("valid").select(
        "response_id", "data_id", "max_date", lag.cast("int").alias("lag_days"),
        (lag > warn_days).alias("warn"),
    )


def request_reason() -> Column:
    """Why an area request is rejected before any fetch; null if it is accepted.

    Reasons in order: blank_data_id, bad_day_range, bad_date.
    """
    return (
        F.when(F.coalesce(_strip_ws(F.col("data_id")), F.lit("")) == "", F.lit("blank_data_id"))
        .when(F.col("day_range").isNull()
              | ~F.col("day_range").between(MIN_DAY_RANGE, MAX_DAY_RANGE),
              F.lit("bad_day_range"))
        .when(strict_iso_date("request_date").isNull(), F.lit("bad_date"))
    )


def build_requests(responses: DataFrame) -> DataFrame:
    """Validate area request parameters and build the request path.

    The path keeps the literal ``<KEY>`` placeholder; the key is only added by the
    fetching task.
    """
    r = responses.where(F.col("kind") == "area")
    reason = request_reason()
    path = F.concat(
        F.lit(AREA_PATH_TEMPLATE_HEAD), F.col("data_id"), F.lit("/"), F.col("area"),
        F.lit("/"), F.col("day_range").cast("string"), F.lit("/"), F.col("request_date"),
    )
    return r.select(
        "response_id", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), path).alias("path"),
    )


def validate_payloads(responses: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Structure check of each area body fetched with status 200."""
    r = responses.where((F.col("kind") == "area") & (F.col("status_code") == 200))
    checked = r.select("response_id", validate_body("body", max_bytes).alias("c"))
    valid = F.col("c.reason").isNull()
    return checked.select(
        "response_id", valid.alias("valid"), F.col("c.reason").alias("reason"),
        F.when(valid, F.col("c.row_count")).alias("row_count"),
        F.when(F.col("c.reason") == "bad_row", F.col("c.bad_record")).alias("bad_record"),
    )


def route_payloads(responses: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """One outcome per area payload: error, quarantined, empty or written.

    Each row depends only on its own response, so one failure never affects another.
    Besides the outcome, ``error_reason`` names the request reason, ``network`` or
    ``http_<status>`` for errors, and ``check_reason`` the structural reason.
    """
    area = responses.where(F.col("kind") == "area").withColumn("request_reason", request_reason())
    fetched_ok = F.col("request_reason").isNull() & (F.col("status_code") == 200)
    checked = area.select(
        "*", validate_body(F.when(fetched_ok, F.col("body")), max_bytes).alias("c"))
    error_reason = (
        F.when(F.col("request_reason").isNotNull(), F.col("request_reason"))
        .when(F.col("status_code").isNull(), F.lit("network"))
        .when(F.col("status_code") != 200,
              F.concat(F.lit("http_"), F.col("status_code").cast("string")))
    )
    outcome = (
        F.when(error_reason.isNotNull(), F.lit("error"))
        .when(F.col("c.reason").isNotNull(), F.lit("quarantined"))
        .when(F.col("c.row_count") == 0, F.lit("empty"))
        .otherwise(F.lit("written"))
    )
    return checked.select(
        "response_id", "batch_id", "data_id", "request_date", "requested_at", "url",
        "status_code", "body",
        outcome.alias("outcome"),
        F.when(outcome.isin("written", "empty"), F.col("c.row_count")).alias("row_count"),
        error_reason.alias("error_reason"),
        F.when(outcome == "quarantined", F.col("c.reason")).alias("check_reason"),
        F.when(outcome == "quarantined", F.col("c.bad_record")).alias("bad_record"),
    )


def outcome_events(responses: DataFrame, routed: DataFrame | None = None) -> DataFrame:
    """Area outcomes plus one error event per rejected availability response."""
    routed = routed if routed is not None else route_payloads(responses)
    avail = parse_availability(responses)
    area_events = routed.select(
        "batch_id", "data_id", "outcome", "request_date", "error_reason")
    avail_events = avail.select(
        "batch_id", "data_id",
        F.when(~F.col("valid"), F.lit("error")).otherwise(F.lit("availability")).alias("outcome"),
        F.lit(None).cast("string").alias("request_date"),
        F.col("reason").alias("error_reason"),
    )
    return area_events.unionByName(avail_events)


def summarize_outcomes(events: DataFrame) -> DataFrame:
    """Object counts per (batch_id, data_id), plus a data_id-null total row per batch."""
    o = F.col("outcome")
    agg = events.rollup("batch_id", "data_id").agg(
        F.count_if(o == "written").alias("written_count"),
        F.count_if(o == "quarantined").alias("quarantined_count"),
        F.count_if(o == "error").alias("error_count"),
        F.sort_array(F.collect_set(F.when(o == "written", F.col("request_date"))))
        .alias("written_dates"),
        F.sort_array(F.collect_set(F.when(o == "error", F.col("error_reason"))))
        .alias("error_reasons"),
        F.grouping_id().alias("_level"),
    )
    return agg.where(F.col("_level") < 3).select(
        "batch_id", F.when(F.col("_level") == 0, F.col("data_id")).alias("data_id"),
        "written_count", "quarantined_count", "error_count", "written_dates",
        "error_reasons",
        F.when(F.col("error_count") > 0, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
    )


def object_manifest(routed: DataFrame) -> DataFrame:
    """Storage key and metadata of every object a batch writes, raw or quarantine."""
    r = routed.where(F.col("outcome").isin("written", "quarantined"))
    name = F.concat(safe_token("data_id", lowercase=True), F.lit("_"), F.col("request_date"))
    ingest_date = F.date_format(batch_date("batch_id"), "yyyy-MM-dd")
    folder = F.concat(F.lit("ingest_date="), ingest_date, F.lit("/"), F.col("batch_id"), F.lit("/"))
    error_token = F.substring(safe_token(F.lower(F.col("check_reason"))), 1, 64)
    written = F.col("outcome") == "written"
    key = F.when(
        written, F.concat(F.lit(RAW_PREFIX + "/"), folder, name, F.lit(".csv"))
    ).otherwise(
        F.concat(F.lit(QUARANTINE_PREFIX + "/"), folder, name, F.lit("_"), error_token,
                 F.lit(".json")))
    metadata = F.when(written, F.create_map(
        F.lit("source"), F.lit(SOURCE_SYSTEM),
        F.lit("data_id"), F.col("data_id"),
        F.lit("data_date"), F.col("request_date"),
        F.lit("batch_id"), F.col("batch_id"),
        F.lit("ingest_date"), ingest_date,
        F.lit("row_count"), F.col("row_count").cast("string"),
    ))
    return r.select(
        "response_id", F.col("outcome").alias("kind"), name.alias("name"), key.alias("key"),
        metadata.alias("metadata"), "batch_id", "data_id", "request_date",
        ingest_date.alias("ingest_date"), "row_count", "check_reason", "bad_record",
        "url", "status_code", "requested_at", "body",
    )


def batch_order(responses: DataFrame) -> DataFrame:
    """Each batch with the time of its first request; batches run in this order."""
    return responses.groupBy("batch_id").agg(F.min("requested_at").alias("batch_started_at"))
