"""Fetching fire feed bodies.

A fetch runs on executors through an injected transport: any picklable callable
``transport(url) -> (status_code, body, error)``. The access key is only inserted into the URL
inside the task and every error text is redacted there, so the key never appears in a plan, a log or a table.

Network failures and overload answers are tried again after growing waits. The feed allows a number of
requests in any ten minutes. All tasks keep under it together without talking to each other: each
has an equal share, and spaces its attempts so that no ten minutes hold more than that. So no task
needs to see all requests, and a task that runs again spaces its attempts anew.

:func:`replay_fetch` answers requests from recorded responses instead, as a join.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.text import redact

ATTEMPT_SCHEMA = ("response_id long, attempt int, wait_seconds long, status_code int, outcome string, "
                  "started_at timestamp, elapsed_ms long, body binary, error string")
#: Overload and server faults, which may pass; None stands for a network failure.
RETRIED_STATUSES = (None, 429, 500, 502, 503, 504)

Transport = Callable[[str], tuple]


class FetchLimits(NamedTuple):
    """Retries of one request, and attempts that all requests together may start in a window."""

    retries: int = 3
    first_wait: int = 2
    max_starts: int = 5000
    window_seconds: float = 600.0
    tasks: int = 16

    def wait_before(self, attempt: int) -> int:
        """Least seconds between an attempt and the one before: none before the second, then doubling."""
        return self.first_wait * 2 ** (attempt - 3) if attempt > 2 else 0

    def spacing(self) -> float:
        """Seconds between attempts of one task, a little over its share of the window."""
        share = self.max_starts // self.tasks
        if not share:
            raise ValueError(f"{self.tasks} tasks cannot share {self.max_starts} attempts")
        return self.window_seconds / share * 1.000001


class Clock:
    """Real time, in seconds since 1970."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, moment: float) -> None:
        time.sleep(max(0.0, moment - self.now()))


class SimulatedClock(Clock):
    """A clock that waiting moves on at once."""

    def __init__(self, start: dt.datetime):
        self.moment = start.replace(tzinfo=dt.timezone.utc).timestamp()

    def now(self) -> float:
        return self.moment

    def wait_until(self, moment: float) -> None:
        self.moment = max(self.moment, moment)


def fetch_attempts(requests: DataFrame, answer: Callable[[dict, int], tuple], key: str | None = None,
                   limits: FetchLimits = FetchLimits(), clock: Clock | None = None) -> DataFrame:
    """Try every request until it is answered for good; one row per attempt.

    ``answer(request, attempt)`` gets a request's columns as a dict, of which ``response_id`` is needed, and
    returns (status_code, body, error); an exception is a network failure of that attempt only. The outcome
    is ``ok`` for status 200, ``retry`` if another attempt follows, else ``failed``. Only ``ok`` attempts keep
    their body. Store the result before using it twice, as every evaluation fetches again.
    """
    spacing = limits.spacing()
    clock = clock or Clock()

    def tried(request: dict, next_start: float) -> Iterator[tuple]:
        started = None
        for attempt in range(1, limits.retries + 2):
            wait = limits.wait_before(attempt)
            clock.wait_until(next_start if started is None else max(next_start, started + wait))
            started = clock.now()
            next_start = started + spacing
            try:
                status, body, error = answer(request, attempt)
            except Exception as exc:  # a failed request is a row, not a task failure
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            again = status in RETRIED_STATUSES and attempt <= limits.retries
            yield (request["response_id"], attempt, wait, status, "ok" if status == 200 else "retry" if again else "failed",
                   dt.datetime.fromtimestamp(started, dt.timezone.utc), int((clock.now() - started) * 1000),
                   body if status == 200 else None, error.replace(key, "***") if error and key else error)
            if not again:
                return

    names = [field.split()[0] for field in ATTEMPT_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_start = clock.now()
        for pdf in batches:
            for request in pdf.to_dict("records"):
                rows = list(tried(request, next_start))
                next_start = rows[-1][5].timestamp() + spacing
                out = pd.DataFrame(rows, columns=names)
                yield out.astype({"status_code": "Int32"})

    return requests.repartition(limits.tasks, "response_id").mapInPandas(run, ATTEMPT_SCHEMA)


def fetch_payloads(requests: DataFrame, transport: Transport, base_url: str,
                   key_provider: Callable[[], str], parallelism: int = 4) -> DataFrame:
    """Fetch ``base_url + path`` (``<KEY>`` replaced on the executor) for accepted requests.

    Returns response_id, redacted url, status_code, body, redacted error and elapsed_ms of the last
    attempt of each request. A transport exception becomes a network error for that request only.
    """
    base = base_url.rstrip("/")

    def answer(request: dict, attempt: int) -> tuple:
        key = key_provider()
        try:
            status, body, error = transport(base + request["path"].replace("<KEY>", key))
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return status, body, error.replace(key, "***") if error and key else error

    accepted = requests.where("accepted").select("response_id", "path")
    last = fetch_attempts(accepted, answer, limits=FetchLimits(tasks=parallelism)).where("outcome != 'retry'")
    urls = accepted.select("response_id", F.concat(F.lit(base), F.replace("path", F.lit("<KEY>"), F.lit("***"))).alias("url"))
    return last.join(urls, "response_id").select("response_id", "url", "status_code", "body", "error", "elapsed_ms")


def replay_fetch(requests: DataFrame, recorded: DataFrame, secret: str | None) -> DataFrame:
    """Answer each accepted request with its recorded response, redacted."""
    answers = recorded.select(
        "response_id", redact("url", secret).alias("url"), "status_code", "body",
        redact("error", secret).alias("error"), "elapsed_ms")
    return requests.join(answers, "response_id", "left").select(
        "response_id", *[c for c in requests.columns if c != "response_id"],
        "url", "status_code", "body", "error", "elapsed_ms")


def classify_fetch(fetched: DataFrame) -> DataFrame:
    """One fetch result per request: rejected, network, http_<status> or ok."""
    result = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("status_code").isNull(), F.lit("network"))
        .when(F.col("status_code") != 200,
              F.concat(F.lit("http_"), F.col("status_code").cast("string")))
        .otherwise(F.lit("ok"))
    )
    accepted = F.col("accepted")
    return fetched.select(
        "response_id", "batch_id", "data_id", "request_date", "path",
        result.alias("result"), F.col("reason").alias("request_reason"),
        F.when(accepted, F.col("status_code")).alias("status_code"),
        F.when(accepted, F.col("url")).alias("url"),
        F.when(accepted, F.col("error")).alias("error"),
        F.when(accepted, F.octet_length("body")).cast("long").alias("body_bytes"),
        F.when(accepted, F.col("elapsed_ms")).alias("elapsed_ms"),
    )
