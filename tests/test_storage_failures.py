"""The fire batch when storage fails, and the feed key in plans. All responses are made up."""

import datetime as dt
from pathlib import Path

from hazardlake.functions.csvcheck import FIRE_COLUMNS
from hazardlake.plans import daily
from hazardlake.plans import fire_jobs as fj
from hazardlake.plans.fire_silver import build_silver

FIRST, SECOND, THIRD = (f"nasa_firms_fires_2026110{d}T060000Z_00000000000{d}" for d in (7, 8, 9))
BODY = (",".join(FIRE_COLUMNS) + "\n1.5,2.5,300.5,0.4,0.5,2026-11-06,130,N,VIIRS,n,2.0NRT,280.5,3.5,D").encode()


def _three_batches_of_one_date(spark, folder, body=BODY):
    """Three batches that each offer the same data date."""
    rows = []
    for day, batch in ((7, FIRST), (8, SECOND), (9, THIRD)):
        at = dt.datetime(2026, 11, day, 6)
        window = b"data_id,min_date,max_date\nVIIRS_SNPP_NRT,2026-11-01,2026-11-06"
        rows += [
            (day * 10, batch, "availability", "VIIRS_SNPP_NRT", None, None, None, "u", at, 5, 200, None, window),
            (day * 10 + 1, batch, "area", "VIIRS_SNPP_NRT", "world", 1, "2026-11-06", "u", at, 5, 200, None, body)]
    spark.createDataFrame(
        rows, "response_id long, batch_id string, kind string, data_id string, area string, day_range int, "
        "request_date string, url string, requested_at timestamp, elapsed_ms long, status_code int, "
        "error string, body binary").write.parquet(f"{folder}/fire_responses.parquet")
    return str(folder)


def test_date_of_a_failed_write_comes_from_the_next_batch(spark, tmp_path):
    tables = _three_batches_of_one_date(spark, tmp_path)
    lake = tmp_path / "lake"
    day = lake / "raw/api/nasa_firms_fires/ingest_date=2026-11-07"
    day.mkdir(parents=True)
    (day / FIRST).write_text("a file where the batch needs a folder")
    got = {r.batch_id: (r.status, r.written_count, r.error_count, r.skipped_dates)
           for r in fj.fire_batch_ingest(spark, tables, lake_root=str(lake)).collect()}
    assert got == {FIRST: ("error", 0, 1, []), SECOND: ("ok", 1, 0, []), THIRD: ("ok", 0, 0, ["2026-11-06"])}


def test_failed_envelope_is_not_quarantined(spark, tmp_path):
    tables = _three_batches_of_one_date(spark, tmp_path, BODY + b",one field too many")
    lake = tmp_path / "lake"
    day = lake / "quarantine/stream/nasa_firms_fires/ingest_date=2026-11-07"
    day.mkdir(parents=True)
    (day / FIRST).write_text("a file where the batch needs a folder")
    got = fj.payload_quarantine(spark, tables, lake_root=str(lake)).collect()
    assert sorted(r.batch_id for r in got) == [SECOND, THIRD]


def test_feed_key_is_in_no_plan(spark, small_dir):
    for job in (fj.secret_redaction, fj.fire_fetch):
        df = job(spark, small_dir)
        assert fj.SAMPLE_FEED_KEY not in df._jdf.queryExecution().toString()
        assert not any(fj.SAMPLE_FEED_KEY in str(r.url) + str(r.error) for r in df.select(
            *(c if c in df.columns else fj.F.lit("").alias(c) for c in ("url", "error"))).collect())


def test_routing_moves_no_bodies(spark, small_dir):
    plan = fj.fire_outcome_routing(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_daily_run_builds_silver_from_the_bronze_it_loaded(spark, small_dir, tmp_path):
    root = str(tmp_path / "daily")
    rows = {r.table_name: r.row_count for r in daily.daily_hazard_refresh(spark, small_dir, root).collect()}
    bronze = fj.FireLake(spark, f"{root}/fire_lake").bronze()
    assert rows["silver_fires"] == build_silver(bronze).count() > 0
    assert len(rows) == 19


def test_daily_run_goes_on_after_a_malformed_request_date(spark, small_dir, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for table in Path(small_dir).iterdir():
        if table.name != "fire_responses.parquet":
            (tables / table.name).symlink_to(table)
    responses = spark.read.parquet(f"{small_dir}/fire_responses.parquet")
    responses.withColumn("request_date", fj.F.regexp_replace("request_date", "^2026-11-08$", "20261108")).write.parquet(
        f"{tables}/fire_responses.parquet")
    rows = {r.table_name: r.row_count for r in daily.daily_hazard_refresh(spark, str(tables), f"{tmp_path}/daily").collect()}
    assert len(rows) == 19 and rows["silver_fires"] > 0
