"""Judging and flattening archive bodies, including broken ones."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from heliocrop.operators import fetchlog, payloads
from heliocrop.plans import ingest
from heliocrop.schemas import HOURLY_MEASURES

RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, site_id bigint, year int, start_date string, "
    "end_date string, attempt int, status int, retry_after string, fetched_at timestamp, body string"
)


def body(hours=2, drop=(), short=None, units=True, daily=True, hourly=True, extra_int=None):
    """A small archive body made up for the test, with optional defects."""
    times = [f"1967-01-01T{h:02d}:00" for h in range(hours)]
    section = {"time": times}
    for i, m in enumerate(HOURLY_MEASURES):
        if m in drop:
            continue
        section[m] = [float(h + i) + 0.5 for h in range(hours)]
    if extra_int is not None:
        section["cloud_cover"] = [extra_int] * hours
    if short:
        section[short] = section[short][:-1]
    doc = {"latitude": 1.0, "generationtime_ms": 0.1}
    if hourly:
        doc["hourly"] = section
    if units:
        doc["hourly_units"] = {"time": "iso8601", "temperature_2m": "°C"}
        doc["daily_units"] = {"time": "iso8601", "sunrise": "iso8601"}
    if daily:
        doc["daily"] = {"time": ["1967-01-01"], "sunrise": ["1967-01-01T06:00"],
                        "sunset": ["1967-01-01T18:00"], "daylight_duration": [43200.0]}
    return json.dumps(doc)


def responses(spark, bodies, status=200):
    import datetime as dt

    rows = [
        (i, 100 + i, 7, 1967, "1967-01-01", "1967-12-31", 1, status, None,
         dt.datetime(2020, 1, 1, 0, i), b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


# Bodies made up for the test; several are deliberately corrupted.
CASES = [
    (None, "empty"),
    ("   \n", "empty"),
    ("null", "empty"),
    (" { } ", "empty"),
    ('{"hourly": ', "malformed"),
    ("[1, 2]", "malformed"),
    ('"text"', "malformed"),
    ('{"error": true, "reason": "made-up failure"}', "missing_section"),
    (body(daily=False), "missing_section"),
    ('{"hourly": [1], "daily": {}, "hourly_units": {}, "daily_units": {}}', "missing_section"),
    (body(units=False), "missing_units"),
    (body(hours=0), "no_rows"),
    (body(short="direct_radiation"), "ragged"),
    ('{"hourly": {"time": ["1967-01-01T00:00"], "temperature_2m": [1, "x"]}, "daily": {}, '
     '"hourly_units": {}, "daily_units": {}}', "ragged"),
    ('{"hourly": {"time": "now"}, "daily": {}, "hourly_units": {}, "daily_units": {}}', "no_rows"),
    ('{"hourly": {"time": ["1967-01-01T00:00"]}, "daily": {}, "hourly_units": [1], "daily_units": {}}',
     "missing_units"),
    (body() + '],"x":[1', "malformed"),
    (body() + '],"b":[' + body(), "malformed"),
    (body() + "," + body(), "malformed"),
    (body(), None),
    (body(drop=("soil_moisture_0_to_1cm", "soil_moisture_3_to_9cm")), None),
]


def test_reasons(spark):
    judged = payloads.judge(responses(spark, [b for b, _ in CASES])).collect()
    got = {r["response_id"]: r["reason"] for r in judged}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_rejected_list_and_statuses(spark):
    df = responses(spark, [b for b, _ in CASES])
    rejected = ingest.rejected_payloads(df).collect()
    assert len(rejected) == sum(1 for _, r in CASES if r)
    assert ingest.rejected_payloads(responses(spark, ["junk"], status=429)).count() == 0


def test_flatten_round_trip(spark):
    df = responses(spark, [body(hours=3, drop=("soil_moisture_0_to_1cm",), extra_int=41.9)])
    rows = ingest.ingest_hourly(df).orderBy("position").collect()
    assert [r["position"] for r in rows] == [1, 2, 3]
    assert [r["time"] for r in rows] == ["1967-01-01T00:00", "1967-01-01T01:00", "1967-01-01T02:00"]
    assert rows[0]["temperature_2m"] == 0.5
    assert rows[0]["soil_moisture_0_to_1cm"] is None
    assert rows[0]["cloud_cover"] == 41
    assert rows[0]["Time_Units"] == "iso8601" and rows[0]["rain_unit"] is None
    assert rows[0]["year"] == "1967"
    daily = ingest.ingest_daily_sun(df).collect()
    assert len(daily) == 1 and daily[0]["daylight_duration"] == 43200.0


def test_stray_values_null_only_their_element(spark):
    doc = ('{"hourly": {"time": ["1967-01-01T00:00", "1967-01-01T01:00"], '
           '"temperature_2m": [1.5, "x"], "cloud_cover": 5, "rain": [{"q": 1}, 2]}, '
           '"daily": {"time": ["1967-01-01"]}, "hourly_units": {"time": "iso8601"}, "daily_units": {}}')
    rows = ingest.ingest_hourly(responses(spark, [doc])).orderBy("position").collect()
    assert [r["temperature_2m"] for r in rows] == [1.5, None]
    assert [r["rain"] for r in rows] == [None, 2.0]
    assert [r["cloud_cover"] for r in rows] == [None, None]


def test_well_formed_bodies_are_parsed_once(spark):
    plan = ingest.ingest_hourly(responses(spark, [body()]))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    # One typed parse per row; parses by name are only for flagged bodies and unknown arrays.
    assert text.count("from_json(StructField(b,") == 1


def test_backoff_waits():
    """Scripted attempts of one request and the waits the rules require."""
    assert fetchlog.BASE_BACKOFF_SECONDS == 20


@pytest.mark.parametrize(
    "attempts, result, waits",
    [
        ([(200, None)], "body", 0),
        ([(429, "7"), (200, None)], "body", 20),
        ([(429, "70"), (200, None)], "body", 70),
        ([(None, None), (None, None), (200, None)], "body", 60),
        ([(404, None)], "gave_up", 0),
        ([(500, None)], "gave_up", 0),
        ([(429, None)] * 5, "gave_up", 20 + 40 + 80 + 160),
        ([(429, "soon"), (None, None)], "stopped", 20),
    ],
)
def test_fetch_outcome(spark, attempts, result, waits):
    import datetime as dt

    rows = [
        (k, 1, 7, 1967, "1967-01-01", "1967-12-31", k, status, retry, dt.datetime(2020, 1, 1, 0, k), None)
        for k, (status, retry) in enumerate(attempts, start=1)
    ]
    out = fetchlog.fetch_outcome(spark.createDataFrame(rows, RESPONSE_SCHEMA)).first()
    assert out["result"] == result and out["wait_seconds"] == waits
    assert out["attempts"] == len(attempts) and out["final_status"] == attempts[-1][0]


def test_request_outcome_counts_rows(spark):
    df = responses(spark, [body(hours=5)])
    counted = payloads.with_row_counts(payloads.judge(df))
    out = fetchlog.request_outcomes(counted).first()
    assert out["outcome"] == "accepted" and out["hourly_rows"] == 5 and out["daily_rows"] == 1
    assert out["reason"] is None


def test_latest_accepted_body_wins(spark):
    first = body(hours=2)
    second = body(hours=3)
    df = responses(spark, [first, second])
    judged = payloads.accepted_only(df)
    rows = ingest.upserted_rows(judged, "hourly")
    assert rows.select("response_id").distinct().collect()[0][0] == 1
    assert rows.count() == 3
    assert rows.filter(F.col("year") != "1967").count() == 0


def test_append_adds_only_new_rows(spark, tmp_path):
    from heliocrop.schemas import STAGING_HOURLY

    path = str(tmp_path / "staging")
    spark.createDataFrame([], STAGING_HOURLY).write.parquet(path)
    df = responses(spark, [body(hours=2)])
    ingest.append_accepted_hourly(df, path)
    ingest.append_accepted_hourly(df, path)
    staged = spark.read.parquet(path)
    assert staged.count() == 4 and staged.columns == STAGING_HOURLY.fieldNames()


def _changed(section: str | None = None, **values) -> str:
    """A made-up good body with some values changed."""
    body = {
        "hourly": {"time": ["2016-01-01T00:00", "2016-01-01T01:00"], "temperature_2m": [1.5, 2]},
        "hourly_units": {"time": "iso8601"},
        "daily": {"time": ["2016-01-01"], "daylight_duration": [3.5]},
        "daily_units": {"time": "iso8601"},
    }
    (body[section] if section else body).update(values)
    return json.dumps(body)


@pytest.mark.parametrize(
    ("body", "reason", "temperatures"),
    [
        (_changed(), None, [1.5, 2.0]),
        (_changed() + " and more", "malformed", None),
        (_changed() + _changed(), "malformed", None),
        (_changed() + "," + _changed(), "malformed", None),
        (_changed().replace('"', "'"), "malformed", None),
        (_changed().replace("1.5", "NaN"), "malformed", None),
        (_changed("hourly", temperature_2m=["7.5", "NaN"]), None, [None, None]),
        (_changed("hourly", temperature_2m=[True, 3]), None, [None, 3.0]),
        (_changed("hourly", other=[1]), "ragged", None),
        (_changed("hourly", other=[1, 2]), None, [1.5, 2.0]),
        (_changed("daily", other=[1, 2]), "ragged", None),
        (" \n", "empty", None),
        ("[1]", "malformed", None),
    ],
)
def test_bodies_are_judged_strictly(spark, body, reason, temperatures):
    row = spark.createDataFrame([(200, body)], "status int, body string")
    found = payloads.judge(row).selectExpr("reason", "payload.hourly.temperature_2m AS t").first()
    assert found.reason == reason
    if reason is None:
        assert found.t == temperatures


def test_older_log_keeps_the_newer_archived_body(spark, tmp_path):
    rows = [(n, n, 1, 2016, 200, datetime(2020, 1, n), _changed("hourly", temperature_2m=[n, n])) for n in (1, 2)]
    schema = "response_id long, request_id long, site_id long, year int, status int, fetched_at timestamp, body string"
    path = str(tmp_path / "archive")
    for n in (1, 0):
        ingest.update_archive(payloads.judge(spark.createDataFrame([rows[n]], schema)), "hourly", path)
    assert {r.temperature_2m for r in ingest.read_hourly_archive(spark, path).collect()} == {2.0}
