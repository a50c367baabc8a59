"""Bronze fire rows to Silver: staging, row quarantine, deduplication and checks.

Bronze keeps every source value as text. Staging types it (unparseable values become
null), the row quarantine rejects invalid or incomplete rows with a record of why, and
Silver keeps one row per detection, the most recently ingested version. Quality jobs
profile Bronze and test staged columns. All of it is built-in expressions; the only
shuffles are the aggregations themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.text import ISO_DATE_PATTERN, PLAIN_DECIMAL_PATTERN
from hazardlake.operators.latest import latest_per_key
from hazardlake.sources.tables import read_table

NATURAL_KEY = ["satellite", "latitude", "longitude", "acq_date", "acq_time"]
DETECTION_KEY = ["satellite", "latitude", "longitude", "acq_ts"]
VERSION_ORDER = ["_ingested_at", "_source_file", "frp"]

# Accepted category values of the fire feed.
SATELLITES = ("N", "N20", "N21")
DAYNIGHT_VALUES = ("D", "N")
CONFIDENCE_VALUES = ("n", "l", "h")

STAGED_COLUMNS = [
    "latitude", "longitude", "bright_ti4", "scan", "track", "acq_date", "acq_ts", "satellite",
    "instrument", "confidence", "version", "bright_ti5", "frp", "daynight", "data_id",
    "_batch_id", "_ingested_at", "_source_file",
]
SILVER_COLUMNS = [
    "satellite", "latitude", "longitude", "acq_ts", "acq_date", "bright_ti4", "bright_ti5",
    "scan", "track", "frp", "confidence", "daynight", "version", "_batch_id", "_source_file",
]


# White-space characters trimmed from every source value (those of Java's \s).
WHITESPACE = " \t\n\u000b\f\r"


def _text(col: str) -> Column:
    c = F.btrim(F.col(col), F.lit(WHITESPACE))
    return F.when(c != "", c)


def _number(col: str) -> Column:
    c = _text(col)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def _acq_ts(date_col: Column, time_text: Column) -> Column:
    digits = time_text.rlike(r"^[0-9]{1,4}\z")
    padded = F.lpad(time_text, 4, "0")
    hours = F.substring(padded, 1, 2).cast("int")
    minutes = F.substring(padded, 3, 2).cast("int")
    ok = digits & (hours <= 23) & (minutes <= 59)
    seconds = F.unix_date(date_col).cast("long") * 86400 + hours * 3600 + minutes * 60
    return F.when(date_col.isNotNull() & ok, F.timestamp_seconds(seconds))


def stage_with_source(bronze: DataFrame) -> DataFrame:
    """Staged columns plus the raw Bronze values the row quarantine reports."""
    acq_date_text = _text("acq_date")
    acq_date = F.when(acq_date_text.rlike(ISO_DATE_PATTERN), acq_date_text.try_cast("date"))
    return bronze.select(
        _number("latitude").alias("latitude"),
        _number("longitude").alias("longitude"),
        _number("bright_ti4").alias("bright_ti4"),
        _number("scan").alias("scan"),
        _number("track").alias("track"),
        acq_date.alias("acq_date"),
        _acq_ts(acq_date, _text("acq_time")).alias("acq_ts"),
        F.upper(_text("satellite")).alias("satellite"),
        _text("instrument").alias("instrument"),
        F.lower(_text("confidence")).alias("confidence"),
        _text("version").alias("version"),
        _number("bright_ti5").alias("bright_ti5"),
        _number("frp").alias("frp"),
        F.upper(_text("daynight")).alias("daynight"),
        "data_id", "_batch_id", "_ingested_at", "_source_file", "_source_system",
        F.col("latitude").alias("src_latitude"), F.col("longitude").alias("src_longitude"),
        F.col("acq_date").alias("src_acq_date"), F.col("acq_time").alias("src_acq_time"),
        F.col("satellite").alias("src_satellite"), F.col("frp").alias("src_frp"),
    )


def stage_fires(bronze: DataFrame) -> DataFrame:
    """Typed fire rows, one per Bronze row; unparseable values become null."""
    return stage_with_source(bronze).select(*STAGED_COLUMNS)


def with_rejection(staged: DataFrame) -> DataFrame:
    """Add ``_kind`` (valid, invalid, incomplete) and ``_reasons`` in rule order."""
    lat, lon, sat, frp = F.col("latitude"), F.col("longitude"), F.col("satellite"), F.col("frp")
    reasons = F.array_compact(F.array(
        F.when(lat.isNull() | lon.isNull() | F.col("acq_ts").isNull() | sat.isNull(),
               F.lit("bad_key")),
        F.when(~lat.between(-90.0, 90.0), F.lit("bad_latitude")),
        F.when(~lon.between(-180.0, 180.0), F.lit("bad_longitude")),
        F.when(~sat.isin(*SATELLITES), F.lit("bad_satellite")),
        F.when(F.col("src_frp").isNotNull() & (frp.isNull() | (frp < 0)), F.lit("bad_frp")),
    ))
    kind = (F.when(F.size(reasons) > 0, F.lit("invalid"))
            .when(frp.isNull(), F.lit("incomplete"))
            .otherwise(F.lit("valid")))
    return staged.withColumn("_reasons", reasons).withColumn("_kind", kind)


def row_quarantine(bronze: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Invalid and incomplete Bronze rows with their rejection record, repeats kept."""
    rejected_at = rejected_at if rejected_at is not None else F.current_timestamp()
    r = with_rejection(stage_with_source(bronze)).where(F.col("_kind") != "valid")
    reason = F.when(F.col("_kind") == "invalid", F.array_join("_reasons", ",")).otherwise(
        F.lit("missing_frp"))
    return r.select(
        F.col("_kind").alias("kind"),
        F.col("_source_system").alias("source_system"),
        F.col("_source_file").alias("source_file"),
        F.col("_batch_id").alias("batch_id"),
        rejected_at.alias("rejection_timestamp"),
        reason.alias("rejection_reason"),
        F.col("src_latitude").alias("latitude"), F.col("src_longitude").alias("longitude"),
        F.col("src_acq_date").alias("acq_date"), F.col("src_acq_time").alias("acq_time"),
        F.col("src_satellite").alias("satellite"), F.col("src_frp").alias("frp"),
    )


def accepted_rows(bronze: DataFrame) -> DataFrame:
    """Staged rows that are not invalid (incomplete rows stay, with null frp)."""
    return (with_rejection(stage_with_source(bronze)).where(F.col("_kind") != "invalid")
            .select(*STAGED_COLUMNS))


def build_silver(bronze: DataFrame) -> DataFrame:
    """One row per detection key, the most recently ingested version kept."""
    rows = with_rejection(stage_with_source(bronze)).select(
        *SILVER_COLUMNS, "_ingested_at", "_kind")
    latest = latest_per_key(rows, DETECTION_KEY, VERSION_ORDER,
                            where=F.col("_kind") != "invalid")
    return latest.select(*SILVER_COLUMNS)


def latest_bronze_per_key(bronze: DataFrame) -> DataFrame:
    """The most recently ingested Bronze row per natural key, all columns unchanged."""
    return latest_per_key(bronze, NATURAL_KEY, VERSION_ORDER).select(*bronze.columns)


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Natural keys stored more than once, with their row counts."""
    return (bronze.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def profile_bronze(bronze: DataFrame) -> DataFrame:
    """Rows, batches, keys, date range and frp health per data id."""
    acq = F.col("acq_date")
    real_date = F.when(acq.rlike(ISO_DATE_PATTERN), F.try_to_date(acq, "yyyy-MM-dd"))
    frp_text = F.btrim(F.col("frp"), F.lit(WHITESPACE))
    frp_ok = F.when(frp_text.rlike(PLAIN_DECIMAL_PATTERN), frp_text.try_cast("double")) >= 0
    return bronze.groupBy("data_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("_batch_id").alias("batch_count"),
        F.countDistinct(*NATURAL_KEY).alias("key_count"),
        F.min(real_date).alias("first_date"),
        F.max(real_date).alias("last_date"),
        F.count("frp").alias("frp_filled"),
        F.count_if(F.col("frp").isNull()).alias("frp_null"),
        F.count_if(F.col("frp").isNotNull() & ~F.coalesce(frp_ok, F.lit(False)))
        .alias("frp_invalid"),
    )


# (test_name, column_name, failure predicate) for the staged fire columns.
def _column_tests() -> list[tuple[str, str, Column]]:
    c = F.col
    tests = [("not_null", name, c(name).isNull())
             for name in ("latitude", "longitude", "acq_date", "acq_ts", "satellite")]
    tests += [
        ("accepted_values", "satellite", c("satellite").isNotNull() & ~c("satellite").isin(*SATELLITES)),
        ("accepted_values", "daynight", c("daynight").isNotNull() & ~c("daynight").isin(*DAYNIGHT_VALUES)),
        ("accepted_values", "confidence",
         c("confidence").isNotNull() & ~c("confidence").isin(*CONFIDENCE_VALUES)),
        ("frp_non_negative", "frp", c("frp").isNotNull() & (c("frp") < 0)),
        ("latitude_range", "latitude", c("latitude").isNotNull() & ~c("latitude").between(-90.0, 90.0)),
    ]
    return tests


def column_checks(staged: DataFrame) -> DataFrame:
    """Failure count per column test over all staged rows: one pass, then unpivot."""
    tests = _column_tests()
    counts = staged.agg(*[F.count_if(pred).alias(f"t{i}") for i, (_, _, pred) in enumerate(tests)])
    stack = ", ".join(f"'{name}', '{col}', t{i}" for i, (name, col, _) in enumerate(tests))
    return counts.selectExpr(f"stack({len(tests)}, {stack}) as (test_name, column_name, failures)") \
        .select("test_name", "column_name", F.col("failures").cast("long").alias("failures"),
                (F.col("failures") == 0).alias("passed"))


def batch_quality(bronze: DataFrame) -> DataFrame:
    """Per batch: rows ingested, invalid and incomplete rows, and failing column tests."""
    tests = _column_tests()
    r = with_rejection(stage_with_source(bronze))
    agg = r.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("rows_ingested"),
        F.count_if(F.col("_kind") == "invalid").alias("rows_invalid"),
        F.count_if(F.col("_kind") == "incomplete").alias("rows_incomplete"),
        *[F.count_if(pred).alias(f"t{i}") for i, (_, _, pred) in enumerate(tests)],
    )
    failed = sum((F.col(f"t{i}") > 0).cast("long") for i in range(len(tests)))
    return agg.select("batch_id", "rows_ingested", "rows_invalid", "rows_incomplete",
                      failed.alias("failed_tests"))


# --- registered jobs --------------------------------------------------------------------

def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_bronze")


def fire_silver_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze fire rows standardised into typed columns."""
    return stage_fires(_bronze(spark, data_dir))


def fire_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid or incomplete fire rows with a rejection record."""
    return row_quarantine(_bronze(spark, data_dir))


def fire_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver fire table: one row per detection, latest ingested version."""
    return build_silver(_bronze(spark, data_dir))


def latest_fire_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently ingested Bronze row per fire natural key."""
    return latest_bronze_per_key(_bronze(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire natural keys occurring more than once in Bronze."""
    return duplicate_keys(_bronze(spark, data_dir))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per satellite data id and batch."""
    return _bronze(spark, data_dir).groupBy("data_id", "_batch_id").agg(
        F.count(F.lit(1)).alias("row_count"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze profile per satellite: rows, batches, keys, dates and frp health."""
    return profile_bronze(_bronze(spark, data_dir))


def column_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null, accepted-value and rule tests on staged fire rows."""
    return column_checks(stage_fires(_bronze(spark, data_dir)))


def batch_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire batch: ingested, invalid and incomplete rows, failed tests."""
    return batch_quality(_bronze(spark, data_dir))


# --- reference SQL (DuckDB, tables as views under their names) -------------------------------

def _ws(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _num_sql(c: str) -> str:
    t = _ws(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END")


_STAGED_SQL_BODY = f"""
  SELECT {_num_sql('latitude')} AS latitude, {_num_sql('longitude')} AS longitude,
         {_num_sql('bright_ti4')} AS bright_ti4, {_num_sql('scan')} AS scan,
         {_num_sql('track')} AS track,
         CASE WHEN regexp_full_match({_ws('acq_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_ws('acq_date')} AS DATE) END AS acq_date,
         CASE WHEN regexp_full_match({_ws('acq_time')}, '[0-9]{{1,4}}') THEN lpad({_ws('acq_time')}, 4, '0') END AS _hm,
         upper({_ws('satellite')}) AS satellite, {_ws('instrument')} AS instrument,
         lower({_ws('confidence')}) AS confidence, {_ws('version')} AS version,
         {_num_sql('bright_ti5')} AS bright_ti5, {_num_sql('frp')} AS frp,
         upper({_ws('daynight')}) AS daynight, data_id, _batch_id, _ingested_at, _source_file,
         frp AS _src_frp
  FROM fire_bronze"""

STAGED_FIRES_SQL = f"""
WITH s AS ({_STAGED_SQL_BODY})
SELECT latitude, longitude, bright_ti4, scan, track, acq_date,
       CASE WHEN acq_date IS NOT NULL AND CAST(substr(_hm, 1, 2) AS INT) <= 23
                 AND CAST(substr(_hm, 3, 2) AS INT) <= 59
            THEN CAST(acq_date AS TIMESTAMP) + to_hours(CAST(substr(_hm, 1, 2) AS INT))
                 + to_minutes(CAST(substr(_hm, 3, 2) AS INT)) END AS acq_ts,
       satellite, instrument, confidence, version, bright_ti5, frp, daynight, data_id,
       _batch_id, _ingested_at, _source_file
FROM s"""

SILVER_FIRES_SQL = f"""
WITH s AS ({_STAGED_SQL_BODY}),
t AS (
  SELECT *, CASE WHEN acq_date IS NOT NULL AND CAST(substr(_hm, 1, 2) AS INT) <= 23
                      AND CAST(substr(_hm, 3, 2) AS INT) <= 59
                 THEN CAST(acq_date AS TIMESTAMP) + to_hours(CAST(substr(_hm, 1, 2) AS INT))
                      + to_minutes(CAST(substr(_hm, 3, 2) AS INT)) END AS acq_ts
  FROM s),
v AS (
  SELECT * FROM t
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_ts IS NOT NULL
    AND satellite IS NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND satellite IN ('N', 'N20', 'N21')
    AND NOT (_src_frp IS NOT NULL AND (frp IS NULL OR frp < 0))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY satellite, latitude, longitude, acq_ts
            ORDER BY _ingested_at DESC, _source_file DESC, frp DESC NULLS LAST,
                     acq_date DESC NULLS LAST, bright_ti4 DESC NULLS LAST,
                     bright_ti5 DESC NULLS LAST, scan DESC NULLS LAST, track DESC NULLS LAST,
                     confidence DESC NULLS LAST, daynight DESC NULLS LAST,
                     version DESC NULLS LAST, _batch_id DESC NULLS LAST) AS rn
  FROM v)
SELECT satellite, latitude, longitude, acq_ts, acq_date, bright_ti4, bright_ti5, scan, track,
       frp, confidence, daynight, version, _batch_id, _source_file
FROM r WHERE rn = 1"""

BATCH_ROW_COUNTS_SQL = """
SELECT data_id, _batch_id, count(*) AS row_count FROM fire_bronze GROUP BY data_id, _batch_id"""

DUPLICATE_KEYS_SQL = """
SELECT satellite, latitude, longitude, acq_date, acq_time, count(*) AS n
FROM fire_bronze GROUP BY satellite, latitude, longitude, acq_date, acq_time HAVING count(*) > 1"""

LATEST_FIRE_PER_KEY_SQL = """
SELECT latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite, instrument,
       confidence, version, bright_ti5, frp, daynight, data_id, _batch_id, _ingested_at,
       _source_file, _source_system, _batch_date
FROM (SELECT *, row_number() OVER (PARTITION BY satellite, latitude, longitude, acq_date, acq_time
                ORDER BY _ingested_at DESC, _source_file DESC, frp DESC NULLS LAST,
                         bright_ti4 DESC NULLS LAST, scan DESC NULLS LAST, track DESC NULLS LAST,
                         instrument DESC NULLS LAST, confidence DESC NULLS LAST,
                         version DESC NULLS LAST, bright_ti5 DESC NULLS LAST,
                         daynight DESC NULLS LAST, data_id DESC NULLS LAST,
                         _batch_id DESC NULLS LAST, _source_system DESC NULLS LAST,
                         _batch_date DESC NULLS LAST) AS rn
      FROM fire_bronze) WHERE rn = 1"""

FEED_PROFILE_SQL = """
SELECT data_id, count(*) AS row_count, count(DISTINCT _batch_id) AS batch_count,
       count(DISTINCT CASE WHEN satellite IS NOT NULL AND latitude IS NOT NULL
             AND longitude IS NOT NULL AND acq_date IS NOT NULL AND acq_time IS NOT NULL
             THEN [satellite, latitude, longitude, acq_date, acq_time] END) AS key_count,
       min(CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(acq_date AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(acq_date AS DATE) END) AS last_date,
       count(frp) AS frp_filled, count(*) - count(frp) AS frp_null,
       count(*) FILTER (WHERE frp IS NOT NULL AND NOT coalesce(
           regexp_full_match(trim(frp), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
           AND CAST(trim(frp) AS DOUBLE) >= 0, false)) AS frp_invalid
FROM fire_bronze GROUP BY data_id"""

COLUMN_CHECKS_SQL = f"""
WITH s AS ({STAGED_FIRES_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE latitude IS NULL) AS t0,
         count(*) FILTER (WHERE longitude IS NULL) AS t1,
         count(*) FILTER (WHERE acq_date IS NULL) AS t2,
         count(*) FILTER (WHERE acq_ts IS NULL) AS t3,
         count(*) FILTER (WHERE satellite IS NULL) AS t4,
         count(*) FILTER (WHERE satellite NOT IN ('N', 'N20', 'N21')) AS t5,
         count(*) FILTER (WHERE daynight NOT IN ('D', 'N')) AS t6,
         count(*) FILTER (WHERE confidence NOT IN ('n', 'l', 'h')) AS t7,
         count(*) FILTER (WHERE frp < 0) AS t8,
         count(*) FILTER (WHERE latitude NOT BETWEEN -90 AND 90) AS t9
  FROM s)
SELECT test_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'not_null' AS test_name, 'latitude' AS column_name, t0 AS failures FROM c
  UNION ALL SELECT 'not_null', 'longitude', t1 FROM c
  UNION ALL SELECT 'not_null', 'acq_date', t2 FROM c
  UNION ALL SELECT 'not_null', 'acq_ts', t3 FROM c
  UNION ALL SELECT 'not_null', 'satellite', t4 FROM c
  UNION ALL SELECT 'accepted_values', 'satellite', t5 FROM c
  UNION ALL SELECT 'accepted_values', 'daynight', t6 FROM c
  UNION ALL SELECT 'accepted_values', 'confidence', t7 FROM c
  UNION ALL SELECT 'frp_non_negative', 'frp', t8 FROM c
  UNION ALL SELECT 'latitude_range', 'latitude', t9 FROM c)"""
