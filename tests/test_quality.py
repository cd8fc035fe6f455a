"""Staging audits and merges on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from heliocrop.operators import merge, quality
from heliocrop.schemas import STAGING_HOURLY

UTC = dt.timezone.utc


def staged(spark, rows):
    """Rows from dicts (made up for the test); missing columns are null."""
    names = STAGING_HOURLY.fieldNames()
    base = {"loaded_at": dt.datetime(2020, 1, 1, tzinfo=UTC)}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], STAGING_HOURLY)


JUNK = [None, "", "junk", "NaT", "2017-03-26", "2017-03-26T02:00:00", " 2017-03-26T02:00",
        "26/03/2017 02:00", "2017-02-30T10:00", "2017-01-01T24:00", "2017-01-01T00:60",
        "2017-01-01T00:00\n", "error: " + "x" * 300]


def test_time_parse_quality_counts_every_shape(spark):
    rows = [{"site_id": 1, "time": t} for t in JUNK] + [{"site_id": 1, "time": "2017-03-26T02:00"}]
    out = quality.time_parse_quality(staged(spark, rows)).first()
    assert (out["rows"], out["valid_rows"], out["null_rows"], out["junk_rows"]) == (14, 1, 1, 12)


def test_duplicates_and_conflicts(spark):
    t = "2017-01-01T00:00"
    rows = [
        {"site_id": 1, "time": t, "temperature_2m": 1.0},
        {"site_id": 1, "time": t, "temperature_2m": 1.0},                  # exact copy
        {"site_id": 1, "time": "2017-01-01T01:00", "temperature_2m": None},
        {"site_id": 1, "time": "2017-01-01T01:00", "temperature_2m": 2.0},  # null vs value
        {"site_id": 1, "time": "2017-01-01T02:00"},
        {"site_id": 1, "time": "2017-01-01T02:00", "Time_Units": "iso8601"},  # labels not compared
        {"site_id": 2, "time": "junk"},
    ]
    got = {r["site_id"]: r for r in quality.staging_duplicates(staged(spark, rows)).collect()}
    one = got[1]
    assert (one["hours"], one["duplicated_hours"], one["extra_rows"], one["conflicting_hours"]) == (3, 3, 3, 1)
    assert (got[2]["hours"], got[2]["extra_rows"]) == (0, 0)


def test_day_completeness(spark):
    full = [{"site_id": 1, "time": f"2017-01-01T{h:02d}:00"} for h in range(24)]
    part = [{"site_id": 1, "time": "2017-01-02T05:00"}] * 3
    got = {r["date"]: r for r in quality.day_completeness(staged(spark, full + part)).collect()}
    assert got[dt.date(2017, 1, 1)]["complete"] and got[dt.date(2017, 1, 1)]["hours"] == 24
    day2 = got[dt.date(2017, 1, 2)]
    assert (day2["rows"], day2["hours"], day2["complete"]) == (3, 1, False)


def test_late_arrivals_and_negative_delay(spark):
    rows = [
        {"site_id": 1, "time": "2017-01-01T00:00", "loaded_at": dt.datetime(2017, 1, 5, tzinfo=UTC)},
        {"site_id": 1, "time": "2017-01-01T00:00", "loaded_at": dt.datetime(2016, 12, 31, 23, tzinfo=UTC)},
        {"site_id": 2, "time": "junk"},
    ]
    got = {r["site_id"]: r for r in quality.late_arrivals(staged(spark, rows)).collect()}
    assert (got[1]["rows"], got[1]["late_rows"], got[1]["max_delay_hours"]) == (2, 1, 96.0)
    assert got[2]["rows"] == 0 and got[2]["max_delay_hours"] is None


def test_unit_labels(spark):
    rows = [
        {"site_id": 1, "time": "2017-01-01T00:00", "temperature_2m_unit": "°C"},
        {"site_id": 1, "time": "2017-01-01T01:00", "temperature_2m_unit": "°C "},
        {"site_id": 1, "time": "2017-01-01T02:00"},
    ]
    got = {r["variable"]: r for r in quality.unit_label_audit(staged(spark, rows)).collect()}
    assert len(got) == 20
    assert got["temperature_2m"]["labels"] == ["°C", "°C "] and got["temperature_2m"]["null_rows"] == 1
    assert got["rain"]["labels"] == [] and got["rain"]["null_rows"] == 3


def test_site_year_completeness_counts_each_hour_once(spark):
    rows = [{"site_id": 1, "time": "2016-02-29T00:00"}] * 4 + [{"site_id": 1, "time": "2017-01-01T00:00"}]
    got = {r["year"]: r for r in quality.site_year_completeness(staged(spark, rows)).collect()}
    assert (got[2016]["rows"], got[2016]["hours"], got[2016]["calendar_hours"]) == (4, 1, 8784)
    assert got[2017]["missing_hours"] == 8759 and not got[2017]["complete"]


def test_upsert_prefers_latest_load_and_is_repeatable(spark):
    t = "2017-01-01T00:00"
    rows = [
        {"site_id": 1, "time": t, "temperature_2m": 1.0, "loaded_at": dt.datetime(2020, 1, 1, tzinfo=UTC)},
        {"site_id": 1, "time": t, "temperature_2m": 3.0, "loaded_at": dt.datetime(2020, 1, 2, tzinfo=UTC)},
        {"site_id": 1, "time": t, "temperature_2m": 2.0, "loaded_at": dt.datetime(2020, 1, 2, tzinfo=UTC)},
        {"site_id": 1, "time": "junk", "loaded_at": dt.datetime(2021, 1, 1, tzinfo=UTC)},
    ]
    df = staged(spark, rows)
    first = merge.upsert_staged_hours(df).collect()
    again = merge.upsert_staged_hours(df.repartition(3)).collect()
    assert len(first) == 1 and first[0]["temperature_2m"] == 2.0 and first == again
    earliest = merge.earliest_by_key(df.filter("time <> 'junk'"), ["site_id", "time"]).first()
    assert earliest["temperature_2m"] == 1.0


def test_upsert_sorts_no_rows_before_they_are_dealt_out(spark, capsys):
    """Otherwise a task sorts all the wide rows of its input split in memory."""
    merge.upsert_staged_hours(staged(spark, [{"site_id": 1, "time": "2017-01-01T00:00"}])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Sort") < plan.index("Exchange")
    assert "Sort" not in plan[plan.index("Exchange") :]


def test_reconciliation_counts_a_repeated_archived_hour_once(spark):
    """Made-up rows: the archive holds one hour twice, as when clocks go back."""
    columns = "site_id long, time string, temperature_2m double"
    archived = spark.createDataFrame([(1, "2017-01-01T01:00", 1.0), (1, "2017-01-01T01:00", 2.0)], columns)
    current = spark.createDataFrame([(1, "2017-01-01T01:00", 2.0), (1, "2017-01-01T02:00", None)], columns)
    got = quality.archive_staging_reconciliation(archived, current, ["temperature_2m"]).collect()
    assert [tuple(r) for r in got] == [(1, "2017", 1, 2, 1, 0)]


def test_reconciliation_sorts_no_rows_before_they_are_dealt_out(spark, capsys):
    hours = spark.createDataFrame([(1, "2017-01-01T01:00", 1.0)], "site_id long, time string, temperature_2m double")
    quality.archive_staging_reconciliation(hours, hours, ["temperature_2m"]).explain()
    reads = [part for part in capsys.readouterr().out.split("Exchange") if "Scan" in part]
    assert len(reads) == 2 and not any("Sort" in part[: part.index("Scan")] for part in reads)
