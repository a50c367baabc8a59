from pyspark.sql import functions as F

from hazardlake.plans import fire_silver as fs
from tests.frames import assert_same, duck


def test_staging_matches_sql(spark, mid_dir):
    assert_same(fs.fire_silver_stage(spark, mid_dir), duck(mid_dir), fs.STAGED_FIRES_SQL)


def test_silver_matches_sql(spark, mid_dir):
    assert_same(fs.fire_silver_build(spark, mid_dir), duck(mid_dir), fs.SILVER_FIRES_SQL)


def test_bronze_reports_match_sql(spark, mid_dir):
    con = duck(mid_dir)
    assert_same(fs.batch_row_counts(spark, mid_dir), con, fs.BATCH_ROW_COUNTS_SQL)
    assert_same(fs.duplicate_key_report(spark, mid_dir), con, fs.DUPLICATE_KEYS_SQL)
    assert_same(fs.feed_profile(spark, mid_dir), con, fs.FEED_PROFILE_SQL)
    assert_same(fs.column_quality_checks(spark, mid_dir), con, fs.COLUMN_CHECKS_SQL)


def test_latest_per_key_matches_sql(spark, mid_dir):
    assert_same(fs.latest_fire_per_key(spark, mid_dir), duck(mid_dir), fs.LATEST_FIRE_PER_KEY_SQL)


def test_valid_plus_rejected_equals_input(spark, mid_dir):
    bronze = spark.read.parquet(f"{mid_dir}/fire_bronze.parquet")
    q = fs.row_quarantine(bronze)
    invalid = q.where(F.col("kind") == "invalid").count()
    accepted = fs.accepted_rows(bronze).count()
    assert invalid + accepted == bronze.count()


def test_staging_edge_values(spark):
    # Made-up Bronze rows with the dirty values the feed is known to send.
    rows = [
        (" 12.5 ", "181.00000", "NaN", "2026-11-7", "7", " n20 ", "-1.0"),
        ("-90", "180", "1e3", "2026-11-07", "2460", "N", ""),
        ("45.1", "10.2", "+3.", "2026-11-07", "0007", "N21", "12.5"),
    ]
    cols = ["latitude", "longitude", "bright_ti4", "acq_date", "acq_time", "satellite", "frp"]
    df = spark.createDataFrame(rows, cols)
    for c in ("scan", "track", "instrument", "confidence", "version", "bright_ti5", "daynight",
              "data_id", "_batch_id", "_source_file", "_source_system"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("_ingested_at", F.current_timestamp())
    out = [r.asDict() for r in fs.stage_fires(df).collect()]
    assert out[0]["latitude"] == 12.5 and out[0]["longitude"] == 181.0
    assert out[0]["bright_ti4"] is None and out[0]["acq_date"] is None
    assert out[0]["satellite"] == "N20" and out[0]["frp"] == -1.0
    assert out[1]["bright_ti4"] is None and out[1]["acq_ts"] is None and out[1]["frp"] is None
    assert out[2]["bright_ti4"] == 3.0 and str(out[2]["acq_ts"]) == "2026-11-07 00:07:00"
