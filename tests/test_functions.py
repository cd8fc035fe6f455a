"""Column functions: wall-clock parsing and indicator formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliocrop.functions import (
    growing_degree_days,
    heat_stress,
    parse_day,
    parse_hour,
    parse_hour_as_utc,
    radiation_efficiency,
    safe_range,
    wall_clock_as_utc,
)


def one_column(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-03-26T02:00", dt.datetime(2017, 3, 26, 2, 0)),
        ("2016-02-29T23:59", dt.datetime(2016, 2, 29, 23, 59)),
        ("2017-02-29T00:00", None),
        ("2017-01-01T24:00", None),
        ("2017-01-01T00:60", None),
        ("2017-01-01T00:00:00", None),
        ("2017-01-01 00:00", None),
        (" 2017-01-01T00:00", None),
        ("2017-01-01T00:00\n", None),
        ("2017-01-01", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_hour(spark, text, expected):
    got = one_column(spark, [text]).select(parse_hour("v").alias("t")).first()["t"]
    assert got == expected


def test_parse_hour_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:00 on 26 March 2017 does not exist in Madrid (clocks jump to 03:00).
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        df = one_column(spark, ["2017-03-26T02:00"]).select(
            parse_hour("v").alias("t"), F.unix_micros(wall_clock_as_utc(parse_hour("v"))).alias("u")
        )
        row = df.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["t"] == dt.datetime(2017, 3, 26, 2, 0)
    assert row["u"] == int(dt.datetime(2017, 3, 26, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_parse_day(spark):
    got = [r[0] for r in one_column(spark, ["2017-01-31", "2017-02-30", "2017-1-5", None]).select(parse_day("v")).collect()]
    assert got == [dt.date(2017, 1, 31), None, None, None]


def test_indicator_edges(spark):
    df = spark.createDataFrame(
        [(20.0, 2.0, 35.0, 10.0, 0.0), (None, 5.0, 35.0001, 10.0, -1.0), (12.0, 6.0, None, None, 3.0)],
        "tmax double, tmin double, tmean double, total double, sun double",
    )
    rows = df.select(
        growing_degree_days("tmax", "tmin").alias("gdd"),
        heat_stress("tmean").alias("hs"),
        radiation_efficiency("total", "sun").alias("eff"),
    ).collect()
    assert [r["gdd"] for r in rows] == [1.0, None, 0.0]
    assert [r["hs"] for r in rows] == [0, 1, 0]
    assert [r["eff"] for r in rows] == [0.0, 0.0, None]


def test_safe_range(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, None), (1.0, 4.0)], "lo double, hi double")
    assert [r[0] for r in df.select(safe_range(F.col("lo"), F.col("hi"))).collect()] == [1.0, 1.0, 3.0]


def test_hours_parsed_as_utc_are_the_parsed_wall_clock_hours(spark):
    times = ["2017-10-15T00:00", "2017-03-26T02:30", "2016-02-29T23:59", "0001-01-01T00:00", "9999-12-31T23:59", "0000-01-01T00:00"]
    junk = ["2017-02-29T00:00", "2017-01-01T24:00", "2017-01-01T10:60", "2017-01-01 10:00", "2017-01-01T10:00\n", "", None]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        once, twice = F.unix_micros(parse_hour_as_utc("v")), F.unix_micros(wall_clock_as_utc(parse_hour("v")))
        rows = one_column(spark, times + junk).select(once, twice).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [a for a, _ in rows] == [b for _, b in rows]
    assert [a is None for a, _ in rows] == [False] * len(times) + [True] * len(junk)
