"""The archive fetcher with a scripted in-process transport and no real waiting."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from heliocrop.plans import ingest
from heliocrop.sources import fetch, requests


class Scripted:
    """Replies scripted per URL; made up for the test, no network involved."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def get(self, url, timeout):
        key = url.split("site=")[1]
        replies = self.script[key]
        step = self.calls.get(key, 0)
        self.calls[key] = step + 1
        reply = replies[min(step, len(replies) - 1)]
        if reply == "timeout":
            raise TimeoutError("made-up timeout")
        status, retry_after = reply
        body = '{"hourly": {"time": ["1967-01-01T00:00"]}, "daily": {}, "hourly_units": {}, "daily_units": {}}'
        return fetch.Reply(status, retry_after, body if status == 200 else '{"error": true}')


SCRIPTS = {
    "ok": ([(200, None)], 1, True, [0]),
    "limited": ([(429, "7"), (200, None)], 2, True, [0, 20]),
    "limited_long": ([(429, "70"), (200, None)], 2, True, [0, 70]),
    "timeouts": (["timeout", "timeout", (200, None)], 3, True, [0, 20, 40]),
    "missing": ([(404, None)], 1, False, [0]),
    "server": ([(500, None)], 1, False, [0]),
    "always_limited": ([(429, None)] * 5, 5, False, [0, 20, 40, 80, 160]),
}


@pytest.fixture(scope="module")
def fetched(spark):
    plan = spark.createDataFrame(
        [(i, i, 1967, "1967-01-01", "1967-12-31", f"https://archive.invalid/v1?site={k}")
         for i, k in enumerate(SCRIPTS)],
        "request_id long, site_id long, year int, start_date string, end_date string, url string",
    )
    transport = Scripted({k: v[0] for k, v in SCRIPTS.items()})
    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    out = fetch.archive_source(plan, transport, partitions=3, sleep=lambda s: None, now=lambda: stamp)
    return out.collect()


@pytest.mark.parametrize("name", sorted(SCRIPTS))
def test_attempts_and_waits(fetched, name):
    _, calls, has_body, waits = SCRIPTS[name]
    rid = list(SCRIPTS).index(name)
    rows = sorted((r for r in fetched if r["request_id"] == rid), key=lambda r: r["attempt"])
    assert len(rows) == calls
    assert [r["wait_seconds"] for r in rows] == waits
    assert (rows[-1]["status"] == 200 and rows[-1]["body"] is not None) == has_body
    assert all(r["body"] is None for r in rows if r["status"] is None)


def test_fetched_log_feeds_the_extract(spark, fetched):
    log = spark.createDataFrame(fetched).drop("wait_seconds")
    assert ingest.rejected_payloads(log).count() == 0
    hourly = ingest.ingest_hourly(log)
    assert hourly.count() == sum(1 for v in SCRIPTS.values() if v[2])


class Noted(Scripted):
    """Also notes every request in a folder, as it is sent from other processes."""

    def __init__(self, script, folder):
        super().__init__(script)
        self.folder = folder

    def get(self, url, timeout):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(url)
        return super().get(url, timeout)


def test_each_request_is_sent_once_and_its_body_saved(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    keys = ["ok", "missing", "server", "ok2"]
    plan = spark.createDataFrame(
        [(i, 1967, "1967-01-01", "1967-12-31", f"https://archive.invalid/v1?site={k}") for i, k in enumerate(keys)],
        "site_id long, year int, start_date string, end_date string, url string",
    )
    transport = Noted({k: SCRIPTS[k.rstrip("2")][0] for k in keys}, str(sent))
    log = str(tmp_path / "log")
    for run in (1, 2):
        fetch.fetch_to_log(plan, log, run, transport, partitions=2, pacing=fetch.Pacing(pause_seconds=0))
        saved = spark.read.parquet(log)
        hourly = ingest.ingest_hourly(saved)
        assert saved.count() == len(list(sent.iterdir())) == 4 * run
        assert sorted(r["site_id"] for r in hourly.collect()) == sorted([0, 3] * run)
        assert saved.select("request_id").distinct().count() == 4 * run


def test_retry_wait_rules():
    pacing = fetch.Pacing()
    assert fetch.retry_wait(1, None, pacing) == 20
    assert fetch.retry_wait(3, fetch.Reply(429, "100", None), pacing) == 100
    assert fetch.retry_wait(3, fetch.Reply(429, "soon", None), pacing) == 80


def test_request_plan_urls(spark):
    sites = spark.createDataFrame(
        [(1, -7.05, 110.0, "Asia/Bangkok", 2017, 2018), (2, 1.0, 2.0, "GMT", 2019, 2018)],
        "site_id long, latitude double, longitude double, timezone string, first_year int, last_year int",
    )
    variables = spark.createDataFrame(
        [("b", "hourly", 2), ("a", "hourly", 1), ("sunrise", "daily", 1)],
        "variable string, section string, position int",
    )
    rows = sorted(requests.request_plan(sites, variables).collect(), key=lambda r: r["year"])
    assert [r["year"] for r in rows] == [2017, 2018]
    assert rows[0]["url"] == (
        "https://archive.invalid/v1/archive?latitude=-7.0500&longitude=110.0000"
        "&start_date=2017-01-01&end_date=2017-12-31&hourly=a,b&daily=sunrise&timezone=Asia%2FBangkok"
    )


def test_request_ids_are_stable_non_negative_and_distinct(spark):
    plan = spark.range(0, 5000).selectExpr("id AS site_id", "2017 AS year")
    ids = fetch.plan_with_request_ids(plan, run_id=7)
    again = fetch.plan_with_request_ids(plan.repartition(4), run_id=7)
    rows = ids.collect()
    assert all(0 <= r["request_id"] < 2**58 for r in rows)
    assert len({r["request_id"] for r in rows}) == len(rows)
    assert ids.exceptAll(again).count() == 0
