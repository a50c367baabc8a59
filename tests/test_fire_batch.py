import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from hazardlake.functions.csvcheck import FIRE_COLUMNS, check_body
from hazardlake.functions.text import safe_token
from hazardlake.plans import fire_batch as fb
from hazardlake.plans import fire_jobs as fj

HEADER = ",".join(FIRE_COLUMNS)
ROW = "10.00001,20.00002,300.5,0.4,0.5,2026-11-05,1234,N,VIIRS,h,2.0NRT,280.25,7.5,D"

RESPONSE_SCHEMA = (
    "response_id long, batch_id string, kind string, data_id string, area string, day_range int, "
    "request_date string, url string, requested_at timestamp, elapsed_ms long, status_code int, "
    "error string, body binary")


def _resp(rid, kind, body, data_id="VIIRS_SNPP_NRT", status=200, day_range=1,
          request_date="2026-11-07", batch="nasa_firms_fires_20261108T060000Z_0123456789ab",
          at=dt.datetime(2026, 11, 8, 6, 0, 0)):
    return (rid, batch, kind, data_id, "world" if kind == "area" else None,
            day_range if kind == "area" else None, request_date if kind == "area" else None,
            f"https://feed.example/{kind}/SECRETKEY/{data_id}", at, 10, status, None,
            None if body is None else bytes(body))


@pytest.mark.parametrize("body,expected", [
    ((HEADER + "\n" + ROW).encode(), (None, 1, None)),
    (HEADER.encode(), (None, 0, None)),
    (("﻿" + HEADER + "\n" + ROW).encode(), (None, 1, None)),
    ((HEADER + "\n" + ROW + "\n").encode(), (None, 1, None)),
    ((HEADER + "\n\n" + ROW).encode(), ("bad_row", None, 2)),
    ((HEADER.replace("frp", "FRP") + "\n" + ROW).encode(), ("bad_header", None, None)),
    (("a,b,c\n1,2,3").encode(), ("bad_header", None, None)),
    ((HEADER + "\n" + ROW + "\n1,2,3").encode(), ("bad_row", None, 3)),
    (b"", ("empty", None, None)),
    (b"\xff\xfe\x00", ("not_utf8", None, None)),
    ((HEADER + '\n1,2,3,4,5,2026-11-02,26,N,"VI,\nIRS",n,2.0NRT,1,2,N').encode(), (None, 1, None)),
])
def test_body_check_cases(body, expected):
    assert check_body(body) == expected


def test_body_check_against_csv_module():
    # Property: the count equals csv.reader's records after the header when all are 14 wide.
    bodies = [HEADER + "\n" + "\n".join([ROW] * n) for n in range(0, 5)]
    for text in bodies:
        records = list(csv.reader(io.StringIO(text, newline="")))
        assert check_body(text.encode()) == (None, len(records) - 1, None)


def test_validation_size_limit(spark):
    big = (HEADER + "\n" + ROW).encode()
    df = spark.createDataFrame([_resp(1, "area", big)], RESPONSE_SCHEMA)
    out = fb.validate_payloads(df, max_bytes=len(big) - 1).first()
    assert (out.valid, out.reason) == (False, "too_large")


def test_availability_cases(spark):
    av = "data_id,min_date,max_date\n"
    rows = [
        _resp(1, "availability", (av + "VIIRS_SNPP_NRT,2026-08-01,2026-11-07").encode()),
        _resp(2, "availability", (av + "VIIRS_SNPP_NRT,2026-08-01,20261107\r\n").encode()),
        _resp(3, "availability", (av + "VIIRS_SNPP_NRT,2026-08-01,2026-11-07\nX,1,2").encode()),
        _resp(4, "availability", (av + "VIIRS_NOAA20_NRT,2026-08-01,2026-11-07").encode()),
        _resp(5, "availability", (av + "VIIRS_SNPP_NRT,2026-08-01,2026-13-07").encode()),
        _resp(6, "availability", (av + "VIIRS_SNPP_NRT,2026-08-01").encode()),
        _resp(7, "availability", b"oops", status=503),
        _resp(8, "availability", b"\xff\xfe"),
        _resp(9, "availability", ("DATA_ID,min_date,max_date\nVIIRS_SNPP_NRT,1,2").encode()),
    ]
    out = {r.response_id: r for r in fb.parse_availability(
        spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    assert out[1].valid and out[1].max_date == dt.date(2026, 11, 7)
    assert out[2].valid and out[2].max_date == dt.date(2026, 11, 7)
    assert [out[i].reason for i in range(3, 10)] == [
        "row_count", "wrong_data_id", "bad_date", "field_count", "http", "not_utf8", "bad_header"]


def test_plan_dates_cases(spark):
    windows = spark.createDataFrame(
        [(1, "b", "S", True, dt.date(2026, 11, 1), dt.date(2026, 11, 7)),
         (2, "b", "T", True, dt.date(2026, 11, 5), dt.date(2026, 11, 7)),
         (3, "b", "U", True, dt.date(2026, 11, 1), dt.date(2026, 11, 2))],
        "response_id long, batch_id string, data_id string, valid boolean, min_date date, max_date date")

    def plan(n):
        return sorted((r.response_id, r.data_date.isoformat(), r.rank, r.in_window)
                      for r in fb.plan_dates(windows, n).collect())

    assert [p for p in plan(0) if p[0] == 1] == [(1, "2026-11-07", 1, True)]
    assert [p for p in plan(3) if p[0] == 2] == [
        (2, "2026-11-05", 3, True), (2, "2026-11-06", 2, True), (2, "2026-11-07", 1, True)]
    assert len([p for p in plan(5) if p[0] == 2]) == 5
    assert len([p for p in plan(99) if p[0] == 3]) == 7
    assert len([p for p in plan(-4) if p[0] == 3]) == 1


def test_safe_token_cases(spark):
    df = spark.createDataFrame([("fire map:north",), ("--_tile.7_--",), ("   ",), ("-.-",), ("??",), (None,)], "v string")
    assert [r[0] for r in df.select(safe_token("v")).collect()] == [
        "fire_map_north", "tile.7", "unknown", "unknown", "unknown", "unknown"]


def test_request_build_cases(spark):
    rows = [_resp(1, "area", b"x", day_range=0), _resp(2, "area", b"x", day_range=6),
            _resp(3, "area", b"x", request_date="2026-11-7"),
            _resp(4, "area", b"x", request_date="20261107"),
            _resp(5, "area", b"x", data_id="  "), _resp(6, "area", b"x", day_range=5)]
    out = {r.response_id: r for r in fb.build_requests(
        spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    assert [out[i].reason for i in range(1, 6)] == [
        "bad_day_range", "bad_day_range", "bad_date", "bad_date", "blank_data_id"]
    assert out[6].path == "/api/area/csv/<KEY>/VIIRS_SNPP_NRT/world/5/2026-11-07"


def test_verify_verdicts(spark):
    totals = spark.createDataFrame(
        [("a", None, 3, 0, 0), ("b", None, 3, 0, 0), ("c", None, 3, 0, 0), ("d", None, 0, 0, 0),
         ("e", None, 1, 0, 1), ("f", None, 1, 1, 0)],
        "batch_id string, data_id string, written_count long, quarantined_count long, error_count long")
    bronze_rows = [("a", "S")] * 10 + [("b", "S")]
    bronze = spark.createDataFrame(bronze_rows, "_batch_id string, data_id string")
    batches = totals.select("batch_id")
    got = {r.batch_id: r.verdict for r in fj.verify_batches(totals, bronze, batches).collect()}
    assert got == {"a": "passed", "b": "mismatch", "c": "no_rows", "d": "skipped",
                   "e": "not_clean", "f": "not_clean"}


def test_bronze_round_trip_and_rerun(spark, mid_dir, tmp_path):
    root = str(tmp_path / "lake")
    bronze = fj.fire_bronze_load(spark, mid_dir, lake_root=root)
    n = bronze.count()
    # Brute force: parse every written body with the csv module.
    routed = fb.route_payloads(spark.read.parquet(f"{mid_dir}/fire_responses.parquet"))
    expected = []
    for r in routed.where(F.col("outcome") == "written").select("body").collect():
        text = bytes(r.body).decode("utf-8").removeprefix("﻿")
        for rec in list(csv.reader(io.StringIO(text, newline="")))[1:]:
            expected.append(tuple(v if v != "" else None for v in rec))
    got = [tuple(r) for r in bronze.select(*FIRE_COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert bronze.where(F.col("_ingested_at").isNull() | F.col("_source_file").isNull()).count() == 0
    again = fj.fire_bronze_load(spark, mid_dir, lake_root=root)
    assert again.count() == n


def test_batch_ingest_rerun_and_no_key(spark, mid_dir, tmp_path):
    import os

    root = str(tmp_path / "lake")
    first = sorted(map(tuple, fj.fire_batch_ingest(spark, mid_dir, lake_root=root).collect()))
    bronze_rows = fj.FireLake(spark, root).bronze().count()
    second = sorted(map(tuple, fj.fire_batch_ingest(spark, mid_dir, lake_root=root).collect()))
    assert first == second
    assert fj.FireLake(spark, root).bronze().count() == bronze_rows
    key = fj.SAMPLE_FEED_KEY.encode()
    for folder, _, files in os.walk(root):
        for name in files:
            with open(os.path.join(folder, name), "rb") as f:
                assert key not in f.read(), os.path.join(folder, name)


def test_ingest_counts_a_malformed_request_date_as_an_error(spark, tmp_path):
    """The responses are made up for this test."""
    window = b"data_id,min_date,max_date\nVIIRS_SNPP_NRT,2026-08-01,2026-11-07"
    body = (HEADER + "\n" + ROW).encode()
    rows = [_resp(1, "availability", window), _resp(2, "area", body), _resp(3, "area", body, request_date="20261107"),
            _resp(4, "area", body, request_date="2026-11-31")]
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{tmp_path}/fire_responses.parquet")
    got = fj.fire_batch_ingest(spark, str(tmp_path), lake_root=f"{tmp_path}/lake").collect()
    assert [(r.status, r.written_count, r.error_count, r.skipped_dates) for r in got] == [("error", 1, 2, [])]


def test_bronze_load_line_ends_bom_and_quotes(spark, tmp_path):
    import os

    from hazardlake.sources import raw_store

    root = str(tmp_path / "lake")
    folder = os.path.join(root, "raw/api/nasa_firms_fires/ingest_date=2026-11-08",
                          "nasa_firms_fires_20261108T060000Z_0123456789ab")
    os.makedirs(folder)
    row = '1.5,2.5,300,0.5,0.5,2026-11-07,7,N,VIIRS,n,2.0NRT,290,"5,1",N'
    with open(os.path.join(folder, "viirs_snpp_nrt_2026-11-07.csv"), "wb") as f:
        f.write(("﻿" + HEADER + "\r\n" + row + "\r\n" + row.replace('"5,1"', '""') + "\r\n").encode())
    raw_store.load_bronze(spark, root, root + "/bronze", root + "/ckpt", "nasa_firms_fires")
    rows = sorted(raw_store.read_bronze(spark, root + "/bronze").collect(), key=lambda r: str(r.frp))
    assert [(r.latitude, r.frp, r.daynight) for r in rows] == [("1.5", "5,1", "N"), ("1.5", None, "N")]
    assert {r.data_id for r in rows} == {"VIIRS_SNPP_NRT"}
    assert {str(r._batch_date) for r in rows} == {"2026-11-08"}
    raw_store.load_bronze(spark, root, root + "/bronze", root + "/ckpt", "nasa_firms_fires")
    assert raw_store.read_bronze(spark, root + "/bronze").count() == 2


def test_builtin_check_equals_csv_module(spark):
    # Made-up bodies without quotes: line ends of every kind, blank lines, short rows.
    import random

    from hazardlake.functions.csvcheck import validate_body

    rnd = random.Random(3)
    pieces = [ROW, "1,2,3", "", ROW + ",x", "a" * 5]
    ends = ["\n", "\r\n", "\r"]
    bodies = [b"", b"\xef\xbb\xbf", HEADER.encode(), (HEADER + "\n").encode(), (HEADER + "\n\n").encode(),
              b"\xff" + HEADER.encode()]
    for _ in range(300):
        n = rnd.randrange(0, 6)
        head = rnd.choice([HEADER, HEADER, HEADER.upper(), "x"])
        lines = [head] + [rnd.choice(pieces[:1] * 6 + pieces[1:]) for _ in range(n)]
        text = ""
        for line in lines:
            text += line + rnd.choice(ends)
        if rnd.random() < 0.5:
            text = text.rstrip("\r\n")
        if rnd.random() < 0.2:
            text = "﻿" + text
        bodies.append(text.encode())
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i long, b binary")
    got = {r.i: (r.c.reason, r.c.row_count, r.c.bad_record)
           for r in df.select("i", validate_body("b").alias("c")).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == check_body(b), (b, got[i], check_body(b))


def test_batch_ingest_equals_sequential_replay(spark, data_root, tmp_path):
    # The largest sample is used because it has batches re-requesting stored dates.
    mid_dir = f"{data_root}/sf0.1"
    responses = spark.read.parquet(f"{mid_dir}/fire_responses.parquet")
    avail = fb.parse_availability(responses).collect()
    routed = fb.route_payloads(responses).select(
        "response_id", "batch_id", "data_id", "request_date", "outcome").collect()
    starts = {}
    for r in responses.select("batch_id", "requested_at").collect():
        starts[r.batch_id] = min(starts.get(r.batch_id, r.requested_at), r.requested_at)
    bad_avail = {(a.batch_id, a.data_id) for a in avail if not a.valid}
    partitions = {(r.batch_id, r.data_id) for r in responses.select("batch_id", "data_id").collect()}
    stored, want = set(), {}
    for batch in sorted(starts, key=starts.get):
        written_now = set()
        for part in sorted(p for p in partitions if p[0] == batch):
            if part in bad_avail:
                want[part] = ("error", 0, 0, 1, [])
                continue
            counts = {"written": 0, "quarantined": 0, "error": 0}
            skipped = set()
            for r in routed:
                if (r.batch_id, r.data_id) != part:
                    continue
                if (r.data_id, r.request_date) in stored:
                    skipped.add(r.request_date)
                    continue
                if r.outcome in counts:
                    counts[r.outcome] += 1
                if r.outcome == "written":
                    written_now.add((r.data_id, r.request_date))
            status = "error" if counts["error"] else "ok"
            want[part] = (status, counts["written"], counts["quarantined"], counts["error"],
                          sorted(skipped))
        stored |= written_now
    got = {(r.batch_id, r.data_id): (r.status, r.written_count, r.quarantined_count, r.error_count,
                                     list(r.skipped_dates))
           for r in fj.fire_batch_ingest(spark, mid_dir, lake_root=str(tmp_path / "lake")).collect()}
    assert any(v[4] for v in want.values())
    assert got == want


def test_pending_dates_equal_brute_force(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    responses = spark.read.parquet(f"{d}/fire_responses.parquet")
    starts = {}
    for r in responses.select("batch_id", "requested_at").collect():
        starts[r.batch_id] = min(starts.get(r.batch_id, r.requested_at), r.requested_at)
    written = [(r.batch_id, r.data_id.upper(), r.request_date) for r in fb.route_payloads(responses)
               .where(F.col("outcome") == "written").collect()]
    plan = {(r.batch_id, r.data_id, r.data_date) for r in
            fb.plan_dates(fb.parse_availability(responses), 2).collect()}
    want = {}
    for b, data_id, day in plan:
        stored = any(data_id == w_id and str(day) == w_day and starts[w_b] < starts[b]
                     for w_b, w_id, w_day in written)
        want[(b, data_id, day)] = not stored
    got = {(r.batch_id, r.data_id, r.data_date): r.to_fetch
           for r in fj.pending_fetch_dates(spark, d, lake_root=str(tmp_path / "lake")).collect()}
    assert any(not v for v in want.values())
    assert got == want


def test_batch_summary_equals_brute_force(spark, data_root):
    d = f"{data_root}/sf0.1"
    responses = spark.read.parquet(f"{d}/fire_responses.parquet")
    routed = fb.route_payloads(responses).collect()
    avail = fb.parse_availability(responses).collect()
    parts = {}

    def part(b, i):
        return parts.setdefault((b, i), {"w": 0, "q": 0, "e": 0, "dates": set(), "reasons": set()})

    for r in responses.select("batch_id", "data_id").collect():
        part(r.batch_id, r.data_id)
    for a in avail:
        if not a.valid:
            p = part(a.batch_id, a.data_id)
            p["e"] += 1
            p["reasons"].add(a.reason)
    for r in routed:
        p = part(r.batch_id, r.data_id)
        if r.outcome == "written":
            p["w"] += 1
            p["dates"].add(r.request_date)
        elif r.outcome == "quarantined":
            p["q"] += 1
        elif r.outcome == "error":
            p["e"] += 1
            p["reasons"].add(r.error_reason)
    want = {}
    for (b, i), p in parts.items():
        want[(b, i)] = (p["w"], p["q"], p["e"], sorted(p["dates"]), sorted(p["reasons"]),
                        "error" if p["e"] else "ok")
    for b in {b for b, _ in parts}:
        ps = [p for (bb, _), p in parts.items() if bb == b]
        e = sum(p["e"] for p in ps)
        want[(b, None)] = (sum(p["w"] for p in ps), sum(p["q"] for p in ps), e,
                           sorted(set().union(*[p["dates"] for p in ps])),
                           sorted(set().union(*[p["reasons"] for p in ps])), "error" if e else "ok")
    got = {(r.batch_id, r.data_id): (r.written_count, r.quarantined_count, r.error_count,
                                     list(r.written_dates), list(r.error_reasons), r.status)
           for r in fj.fire_batch_summary(spark, d).collect()}
    assert got == want


def test_reconciliation_matches_every_file(spark, mid_dir, tmp_path):
    rows = fj.load_reconciliation(spark, mid_dir, lake_root=str(tmp_path / "lake")).collect()
    routed = fb.route_payloads(spark.read.parquet(f"{mid_dir}/fire_responses.parquet")).where(
        F.col("outcome") == "written").collect()
    assert len(rows) == len(routed)
    assert {r.status for r in rows} == {"match"}
    assert sum(r.loaded_rows for r in rows) == sum(r.row_count for r in routed)
