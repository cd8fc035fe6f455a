"""Filled series, estimates from near sites, usual values and forecasts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right

import pytest

from heliocrop.operators import near_sites, profiles, series
from heliocrop.plans import solar_forecast

START = dt.datetime(2017, 2, 27)
LOADED = dt.datetime(2020, 1, 1)


def staged(spark, rows):
    """Rows (site, hours after START, temperature, precipitation, loads after the first)."""
    schema = "site_id long, time string, temperature_2m double, precipitation double, loaded_at timestamp"
    data = [
        (site, at if isinstance(at, str) else (START + dt.timedelta(hours=at)).strftime("%Y-%m-%dT%H:%M"), t, p, LOADED + dt.timedelta(days=n))
        for site, at, t, p, n in rows
    ]
    others = [m for m in (*series.SERIES_MEASURES, *profiles.PROFILED) if m not in schema]
    return spark.createDataFrame(data, schema).selectExpr("*", *[f"cast(null as double) {m}" for m in dict.fromkeys(others)])


def filled(spark, rows, **options):
    found = series.filled_series(staged(spark, rows), **options).collect()
    return {
        (r["site_id"], (r["observed_at"] - START).total_seconds() / 3600): (r["temperature_2m"], r["precipitation"], r["filled"])
        for r in found
    }


def test_gaps_of_six_hours_are_filled_and_of_seven_are_not(spark):
    rows = [(1, 0, 1.0, 0.5, 0), (1, 6, 4.0, None, 0), (1, 13, 11.0, 2.0, 0), (2, 3, 9.0, 0.0, 0)]
    expected = {(1, h): (1 + h / 2, None, 1) for h in range(1, 6)} | {(1, h): (None, None, 0) for h in range(7, 13)}
    expected |= {(1, 0): (1.0, 0.5, 0), (1, 6): (4.0, None, 0), (1, 13): (11.0, 2.0, 0), (2, 3): (9.0, 0.0, 0)}
    assert filled(spark, rows) == expected
    assert filled(spark, rows, max_gap=7)[1, 12] == (10.0, None, 1)


def test_series_takes_the_last_load_and_the_largest_of_equal_ones(spark):
    rows = [(1, 0, 9.0, 9.0, 0), (1, 0, 1.0, None, 1), (1, 0, 2.0, 0.5, 1), (1, 0, None, 0.1, 1)]
    # A null in the last load is a gap, even if an earlier one had a value; odd times do not count.
    rows += [(1, 1, 7.0, 7.0, 0), (1, 1, None, None, 1), (1, 2, 4.0, 0.0, 0)]
    rows += [(1, "2017-02-27T01:30", 50.0, 1.0, 5), (1, "junk", 50.0, 1.0, 5), (1, "", 50.0, 1.0, 5)]
    assert filled(spark, rows) == {(1, 0): (2.0, 0.5, 0), (1, 1): (3.0, None, 1), (1, 2): (4.0, 0.0, 0)}


def kilometres(a, b) -> float:
    (_, lat1, lon1), (_, lat2, lon2) = ((i, math.radians(x), math.radians(y)) for i, x, y in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_near_sites_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    places += [(draw.uniform(40, 42), draw.uniform(179, 181) % 360 - 360 * (draw.random() < 0.5)) for _ in range(60)]
    places += [(89.9, draw.uniform(-180, 180)) for _ in range(15)] + [(10.0, 20.0)] * 14
    sites = [(i, lat, lon) for i, (lat, lon) in enumerate(places)]
    rows = spark.createDataFrame([*sites, (999, None, 1.0)], "site_id long, latitude double, longitude double")
    found: dict[int, list] = {}
    for r in near_sites.nearest_sites(rows).collect():
        found.setdefault(r["site_id"], []).append((round(r["km"], 6), r["near_id"]))
    for a in sites:
        near = sorted((round(kilometres(a, b), 6), b[0]) for b in sites if b != a)[:8]
        assert sorted(found.get(a[0], [])) == [n for n in near if n[0] <= 1000]


def test_estimates_weigh_present_values_by_distance(spark):
    rows = [(1, 0, 1.0, None, 0), (1, 1, 1.0, 1.0, 0), (2, 0, None, 6.0, 0), (2, 1, 5.0, 2.0, 0), (3, 0, 8.0, 3.0, 0), (4, 0, None, 9.0, 0)]
    sites = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, -2.0), (5, 0.0, 0.1)], "site_id long, latitude double, longitude double")
    hours = series.filled_series(staged(spark, rows))
    found = {(r["site_id"], r["observed_at"].hour, r["measure"]): (r["estimate"], r["near_values"]) for r in near_sites.estimate_missing(hours, sites).collect()}
    assert found[1, 0, "precipitation"] == (pytest.approx((6 * 4 + 3) / 5), 2)
    assert found[2, 0, "temperature_2m"] == (pytest.approx((1 * 9 + 8) / 10), 2)
    assert found[4, 0, "temperature_2m"] == (None, 0)
    assert found[1, 1, "wind_speed_10m"] == (None, 0)
    assert len(found) == 6 * 6 + 3


def test_merged_profiles_agree_with_the_ranks_of_all_rows(spark, tmp_path):
    draw = random.Random(9)
    values = [round(draw.gauss(10, 4), 1) for _ in range(6000)]
    rows = [(1, i % 24, v, None, 0) for i, v in enumerate(values)] + [(2, 0, None, None, 0), (2, 1, 5.0, None, 0), (2, "junk", 99.0, None, 0)]
    path = str(tmp_path / "profiles")
    profiles.update_profiles(staged(spark, rows[:1000]), path)
    merged = profiles.update_profiles(staged(spark, rows[1000:]), path)
    usual = {r["site_id"]: r["temperature_2m_usual"] for r in profiles.quartiles(merged).collect()}
    assert tuple(usual[2]) == (5.0, 5.0)
    for share, value in zip((0.25, 0.75), usual[1], strict=True):
        rank = math.ceil(share * len(values))
        assert bisect_left(sorted(values), value) + 1 - 60 <= rank <= bisect_right(sorted(values), value) + 60
    low, high = usual[1]
    outside = {(START.hour + i % 24, v) for i, v in enumerate(values) if not low - 1.5 * (high - low) <= v <= high + 1.5 * (high - low)}
    found = profiles.unusual_values(staged(spark, rows), merged).collect()
    assert outside and {(int(r["time"][11:13]), r["value"]) for r in found} == outside and len(found) == len(outside)


def test_forecasts_use_no_later_day_and_a_saved_model(spark, tmp_path):
    draw = random.Random(4)
    days = [
        (site, dt.date(2017, 1, 1) + dt.timedelta(days=i), None if i % 37 == 5 else 20 + site + draw.gauss(0, 5))
        for site in range(3) for i in range(300)
    ]
    schema = "site_id long, date date, total_solar_radiation double"
    table = spark.createDataFrame([*days, (1, None, 7.0)], schema)
    first = solar_forecast.first_forecast_date(table)
    assert first == dt.date(2017, 1, 1) + dt.timedelta(days=210)
    path = str(tmp_path / "model")
    solar_forecast.train(table.filter(f"date < '{first}'"), path)
    found = {(r["site_id"], r["date"]): r for r in solar_forecast.forecast(table, spark.read.parquet(path), first).collect()}
    known = {(s, d): v for s, d, v in days if v is not None}
    before = {k: known.get((k[0], k[1] - dt.timedelta(days=1))) for k in known if k[1] >= first}
    assert set(found) == {k for k, v in before.items() if v is not None}
    assert sum(abs(r["forecast"] - r["actual"]) for r in found.values()) < 0.95 * sum(abs(before[k] - r["actual"]) for k, r in found.items())

    changed = first + dt.timedelta(days=40)
    other = spark.createDataFrame([(s, d, v if d < changed else 1000.0) for s, d, v in days], schema)
    again = {(r["site_id"], r["date"]): r for r in solar_forecast.forecast(other, spark.read.parquet(path), first).collect()}
    assert all(again[k]["forecast"] == pytest.approx(r["forecast"]) for k, r in found.items() if k[1] <= changed)


def test_without_days_to_learn_from_the_day_before_is_the_forecast(spark, tmp_path):
    days = spark.createDataFrame([(1, dt.date(2017, 1, i), float(i)) for i in (1, 2, 4)], "site_id long, date date, total_solar_radiation double")
    model = solar_forecast.train(days.limit(0), str(tmp_path / "model"))
    found = solar_forecast.forecast(days, model, dt.date(2017, 1, 1)).collect()
    assert [(r["actual"], r["forecast"]) for r in found] == [(2.0, 1.0)]
    assert solar_forecast.forecast(days.limit(0), model, solar_forecast.first_forecast_date(days.limit(0))).count() == 0
