import datetime as dt
import glob
import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from hazardlake.plans import fire_batch as fb
from hazardlake.plans import fire_jobs as fj
from hazardlake.sources.feed import FetchLimits, SimulatedClock, fetch_attempts, fetch_payloads


def test_fetch_redacts_and_isolates_failures(spark):
    # A made-up key and transport; no network is used.
    key = "k3y-made-up-for-test"

    def transport(url):
        if url.endswith("/boom"):
            raise ConnectionError(f"reset while reading {url}")
        if url.endswith("/400"):
            return 400, b"bad day range", f"HTTP 400 for {url}"
        return 200, b"latitude", None

    requests = spark.createDataFrame(
        [(1, True, "/api/<KEY>/ok"), (2, True, "/api/<KEY>/boom"), (3, True, "/api/<KEY>/400"),
         (4, False, None)], "response_id long, accepted boolean, path string")
    out = {r.response_id: r for r in fetch_payloads(
        requests, transport, "https://feed.example", lambda: key, parallelism=2).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].status_code == 200 and bytes(out[1].body) == b"latitude"
    assert out[2].status_code is None and "reset" in out[2].error
    assert out[3].status_code == 400
    for r in out.values():
        assert key not in r.url and (r.error is None or key not in r.error)


def test_attempts_keep_waits_and_the_shared_limit(spark):
    # A made-up feed that answers request n at attempt n % 6 + 1, or never.
    def answer(request, attempt):
        if request["response_id"] % 7 == 0:
            raise TimeoutError("no answer to k3y-made-up")
        if attempt <= request["response_id"] % 6:
            return 503, b"busy", None
        return (200, b"body", None) if request["response_id"] % 5 else (404, b"gone", None)

    limits = FetchLimits(max_starts=50, window_seconds=60.0, tasks=4)
    start = dt.datetime(2026, 11, 1)
    rows = fetch_attempts(spark.range(1, 400).withColumnRenamed("id", "response_id"), answer, "k3y-made-up", limits,
                          SimulatedClock(start)).collect()
    requests = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.attempt):
        requests[row.response_id].append(row)
    assert set(requests) == set(range(1, 400))
    for number, tries in requests.items():
        busy = 4 if number % 7 == 0 else number % 6
        assert [t.attempt for t in tries] == list(range(1, min(busy + 1, 4) + 1))
        assert [t.wait_seconds for t in tries] == [0, 0, 2, 4][:len(tries)]
        assert [t.outcome for t in tries[:-1]] == ["retry"] * (len(tries) - 1)
        assert tries[-1].outcome == ("ok" if busy < 4 and number % 5 else "failed")
        assert [t.body for t in tries if t.outcome == "ok"] == [b"body"] * (busy < 4 and number % 5 > 0)
        assert all((b.started_at - a.started_at).total_seconds() >= b.wait_seconds for a, b in zip(tries, tries[1:]))
    starts = sorted(row.started_at for row in rows)
    assert all(b - a > dt.timedelta(seconds=60) for a, b in zip(starts, starts[50:]))
    assert not any("k3y" in (row.error or "") for row in rows)


def test_quarantine_files_written_once(spark, mid_dir, tmp_path):
    root = str(tmp_path / "lake")
    first = fj.payload_quarantine(spark, mid_dir, lake_root=root).collect()
    files = glob.glob(os.path.join(root, "quarantine", "**", "*.json"), recursive=True)
    assert len(files) == len(first) > 0
    for f in files:
        with open(f, encoding="utf-8") as h:
            assert json.load(h)["source"] == "nasa_firms_fires"
    again = fj.payload_quarantine(spark, mid_dir, lake_root=root).collect()
    assert len(again) == len(first)


def test_manifest_keys(spark, mid_dir):
    rows = fj.raw_object_manifest(spark, mid_dir).collect()
    for r in rows:
        if r.kind == "written":
            assert r.key.startswith("raw/api/nasa_firms_fires/ingest_date=") and r.key.endswith(".csv")
            assert r.metadata["source"] == "nasa_firms_fires"
        else:
            assert r.key.startswith("quarantine/stream/nasa_firms_fires/") and r.metadata is None


def test_inventory_ignores_other_files(spark, mid_dir, tmp_path):
    root = str(tmp_path / "lake")
    fj.raw_file_landing(spark, mid_dir, lake_root=root)
    base = os.path.join(root, "raw", "api", "nasa_firms_fires", "ingest_date=2026-11-01", "other_batch")
    os.makedirs(base)
    for name in ("viirs_snpp_nrt_2026-10-01.csv", "other_viirs_2026-10-02.ndjson", "notes.txt"):
        with open(os.path.join(base, name), "w") as h:
            h.write("x")
    inv = {(r.data_id, str(r.data_date)) for r in fj.FireLake(spark, root).stored_dates().collect()}
    assert ("VIIRS_SNPP_NRT", "2026-10-01") in inv
    assert not any(d == "2026-10-02" for _, d in inv)


def test_summary_totals_are_sums(spark, mid_dir):
    s = fb.summarize_outcomes(fb.outcome_events(spark.read.parquet(f"{mid_dir}/fire_responses.parquet")))
    per = s.where(F.col("data_id").isNotNull()).groupBy("batch_id").agg(
        F.sum("written_count").alias("w"), F.sum("error_count").alias("e"))
    tot = s.where(F.col("data_id").isNull()).select("batch_id", "written_count", "error_count")
    for r in per.join(tot, "batch_id").collect():
        assert r.w == r.written_count and r.e == r.error_count
