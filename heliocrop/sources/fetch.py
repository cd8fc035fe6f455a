"""Fetching archive bodies from the weather service, as a partitioned Spark source.

The plan (one row per site-year request, see ``requests.request_plan``) is
spread over ``partitions`` tasks; each task sends its requests one at a time
and pauses ``pause_seconds`` after each, so ``partitions`` is the number of
requests in flight and sets the request rate.  The fetch loop is the only
per-row Python in the package, because it waits on the network.

Retry rules: up to ``attempts`` attempts; a 200 ends the request with its
body; a 429 or a timeout / transport error is retried after the backoff
``20 * 2^(k-1)`` seconds (for a 429 with a whole-number Retry-After, the larger
of the two); any other status gives up at once.  There is no wait after the
last attempt.  Every reply's body is logged as received; only a 200 body is
ever ingested.

Every attempt becomes one row, in the layout of the fetch log
(``archive_responses``) plus ``wait_seconds``, the wait before the attempt.
Task retries and recomputation would send the requests again, so the result
must be written once (``fetch_to_log``) and later steps read that log.

This module's functions run in Python workers; it is registered for pickling
by value, so workers need no installed copy of the package.
"""

from __future__ import annotations

import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_SCHEMA = (
    "response_id bigint, request_id bigint, site_id bigint, year int, start_date string, "
    "end_date string, attempt int, status int, retry_after string, fetched_at timestamp, "
    "body string, wait_seconds bigint"
)


@dataclass(frozen=True)
class Reply:
    status: int
    retry_after: str | None
    body: str | None


class UrlTransport:
    """HTTP GET with the standard library; picklable, so tasks can use it."""

    def get(self, url: str, timeout: float) -> Reply:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return Reply(resp.status, resp.headers.get("Retry-After"), resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return Reply(err.code, err.headers.get("Retry-After") if err.headers else None, body)


@dataclass(frozen=True)
class Pacing:
    attempts: int = 5
    base_backoff: int = 20
    pause_seconds: float = 60.0
    timeout_seconds: float = 10.0


_WHOLE = re.compile(r"^[0-9]+$")


def retry_wait(attempt: int, reply: Reply | None, pacing: Pacing) -> int:
    """Seconds to wait after a failed ``attempt`` (1-based) before the next one."""
    backoff = pacing.base_backoff * 2 ** (attempt - 1)
    if reply is not None and reply.status == 429 and reply.retry_after and _WHOLE.match(reply.retry_after):
        return max(int(reply.retry_after), backoff)
    return backoff


def fetch_one(
    url: str,
    transport,
    pacing: Pacing,
    sleep: Callable[[float], None],
    now: Callable[[], datetime],
) -> list[tuple[int, Reply | None, datetime, int]]:
    """All attempts of one request: (attempt, reply or None on error, time, wait before)."""
    out = []
    wait = 0
    for attempt in range(1, pacing.attempts + 1):
        if wait:
            sleep(wait)
        fetched_at = now()
        try:
            reply = transport.get(url, pacing.timeout_seconds)
        except Exception:
            reply = None
        out.append((attempt, reply, fetched_at, wait))
        if reply is not None and reply.status != 429:
            break
        wait = retry_wait(attempt, reply, pacing)
    return out


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def archive_source(
    plan: DataFrame,
    transport=None,
    partitions: int = 1,
    pacing: Pacing = Pacing(),
    sleep: Callable[[float], None] = time.sleep,
    now: Callable[[], datetime] = _utc_now,
) -> DataFrame:
    """Fetches every planned request; one output row per attempt.

    ``plan`` needs ``request_id``, ``site_id``, ``year``, ``start_date``,
    ``end_date`` and ``url``.
    """
    client = transport or UrlTransport()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            for req in batch.itertuples(index=False):
                rows = []
                if not first and pacing.pause_seconds:
                    sleep(pacing.pause_seconds)
                first = False
                for attempt, reply, fetched_at, wait in fetch_one(req.url, client, pacing, sleep, now):
                    rows.append(
                        {
                            "response_id": int(req.request_id) * 16 + attempt,
                            "request_id": int(req.request_id),
                            "site_id": int(req.site_id),
                            "year": int(req.year),
                            "start_date": req.start_date,
                            "end_date": req.end_date,
                            "attempt": attempt,
                            "status": None if reply is None else reply.status,
                            "retry_after": None if reply is None else reply.retry_after,
                            "fetched_at": pd.Timestamp(fetched_at),
                            "body": None if reply is None else reply.body,
                            "wait_seconds": wait,
                        }
                    )
                # Passed on request by request, so a task holds the replies of one at a time.
                frame = pd.DataFrame(rows, columns=[f.split(" ")[0] for f in LOG_SCHEMA.split(", ")])
                frame["status"] = frame["status"].astype("Int32")
                yield frame

    cols = ["request_id", "site_id", "year", "start_date", "end_date", "url"]
    return plan.select(*cols).repartition(partitions).mapInPandas(run, LOG_SCHEMA)


def plan_with_request_ids(plan: DataFrame, run_id: int) -> DataFrame:
    """Adds a ``request_id`` unique to this run, site and year (stable on recompute)."""
    rid = F.pmod(F.xxhash64(F.lit(run_id), F.col("site_id"), F.col("year")), F.lit(2**58))
    return plan.withColumn("request_id", rid)


def fetch_to_log(
    plan: DataFrame,
    log_path: str,
    run_id: int,
    transport=None,
    partitions: int = 1,
    pacing: Pacing = Pacing(),
) -> str:
    """Fetches the plan and appends every attempt to the fetch log, written once."""
    responses = archive_source(plan_with_request_ids(plan, run_id), transport, partitions, pacing)
    responses.drop("wait_seconds").write.mode("append").parquet(log_path)
    return log_path
