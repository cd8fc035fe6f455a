"""The lasting archive of hours, its history and its corrections, against a plain replay of made-up fetches."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from heliocrop.operators import payloads
from heliocrop.plans import ingest
from heliocrop.sources import month_tables

from .test_payloads import RESPONSE_SCHEMA

START = dt.datetime(2017, 1, 30)


def window(draw: random.Random, first: int) -> tuple[list[str], list[float | None]]:
    """Twelve hours, four hours apart, with values that often repeat; now and then a time is broken or doubled."""
    times = [(START + dt.timedelta(hours=4 * (first + i))).strftime("%Y-%m-%dT%H:%M") for i in range(12)]
    if draw.random() < 0.3:
        times[3] = draw.choice(["", "junk", times[4]])
    return times, [draw.choice([None, 1.5, 2.5]) for _ in times]


@pytest.fixture(scope="module")
def log():
    """Rows (response_id, site_id, fetched_at, times, values), several fetched at one instant."""
    draw = random.Random(8)
    return [
        (i, draw.choice([1, 1, 2]), START + dt.timedelta(days=draw.randint(0, 9)), *window(draw, draw.randint(0, 6)))
        for i in range(30)
    ]


def as_responses(spark, log):
    rows = []
    for i, site, at, times, values in log:
        day = {"time": [times[0][:10]], "sunrise": [None], "sunset": [None], "daylight_duration": [float(i)]}
        body = {"hourly": {"time": times, "temperature_2m": values}, "daily": day, "hourly_units": {}, "daily_units": {}}
        rows.append((i, i, site, 2017, "", "", 1, 200, None, at, json.dumps(body)))
    rows.append((99, 99, 1, 2017, "", "", 1, 200, None, START, "not a body"))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def fetched(log) -> dict[tuple, list]:
    """Per site and valid hour: (fetched_at, response, position, value), oldest first."""
    found = defaultdict(list)
    for i, site, at, times, values in log:
        for position, (time, value) in enumerate(zip(times, values, strict=True), 1):
            if time[:2] == "20":
                found[site, time].append((at, i, position, value))
    return {k: sorted(v, key=lambda x: x[:3]) for k, v in found.items()}


def archived(spark, folder: str) -> dict[tuple, tuple]:
    schema = "site_id long, time string, fetched_at timestamp, response_id long, position int, temperature_2m double"
    rows = month_tables.read_rows(spark, f"{folder}/hours", spark.createDataFrame([], schema).schema).collect()
    assert len(rows) == len({r[:2] for r in rows})
    return {tuple(r[:2]): tuple(r[2:6]) for r in rows}


def _by_hour(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["valid_from"]):
        found[r["site_id"], r["time"]].append(r)
    return found


def test_hours_are_taken_out_of_stored_bodies_in_compiled_code(spark, log):
    judged = ingest.judge_once(as_responses(spark, log[:2]))
    plan = payloads.flatten_hourly(judged)._jdf.queryExecution().executedPlan().toString()
    assert "posexplode" in plan and "lambda" not in plan


def test_rows_of_new_months_are_stored_once(spark, tmp_path, monkeypatch):
    names, stored = [], month_tables.stored
    monkeypatch.setattr(month_tables, "stored", lambda df, name: names.append(name) or stored(df, name))
    for at, time in ((1, "2017-01-30"), (2, "2017-02-01"), (3, "2017-01-30")):
        rows = spark.createDataFrame([(time, at), (time, 0)], "time string, at int")
        month_tables.merge_rows(rows, str(tmp_path / "table"), ["time"], ["at"])
    assert names == ["new-rows", "new-rows", "new-rows", "merged-months"]
    found = month_tables.read_rows(spark, str(tmp_path / "table"), rows.schema).collect()
    assert {(r["time"], r["at"]) for r in found} == {("2017-01-30", 3), ("2017-02-01", 2)} and len(found) == 2


def test_archiving_deals_bodies_out_by_their_number(spark, log):
    bodies = 2 * ingest.BODIES_PER_TASK + 1
    many = [(i, i, *log[i % len(log)][2:]) for i in range(bodies)]
    judged = ingest.judge_once(as_responses(spark, many)).coalesce(1)
    for section, rows in (("hourly", 12 * bodies), ("daily", bodies)):
        found = ingest.upserted_rows(judged, section)
        assert found.rdd.getNumPartitions() == 3 and found.count() == rows
