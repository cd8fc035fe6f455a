"""The daily, monthly and seasonal tables on a hand-computed case and its edge variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliocrop.operators import indices, rollups
from heliocrop.plans import weather_tables as wt
from heliocrop.schemas import STAGING_HOURLY

COLS = [
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
]

# Six hours over four days and two seasons, made up for the test; values are
# chosen so that every branch (floored GDD, heat stress, zero sunshine, null
# day) is reached.
HAND = [
    ("1967-05-31T23:00", 8, 80, 0, 0, 0, 0, 10, 4),
    ("1967-06-01T00:00", 30, 70, 10, 0, 0, 0, 20, 6),
    ("1967-06-01T12:00", 40, 51, 20, 3600, 500, 125, 30, 10),
    ("1967-11-30T12:00", 36, 40, 10, 1800, 250, 125, 30, 2),
    ("1967-12-01T12:00", None, None, None, None, None, None, None, None),
    ("1968-07-15T12:00", 20, 90, 80, 0, 0, 250, 15, 12),
]


def staged(spark, rows, site=1):
    """Staging rows in the full 42-column layout; unused columns stay null."""
    names = STAGING_HOURLY.fieldNames()
    full = []
    for r in rows:
        values = dict(zip(COLS, r))
        full.append(
            tuple(
                site if n == "site_id" else (
                    None if values.get(n) is None else (
                        int(values[n]) if n == "relative_humidity_2m" else (
                            values[n] if n == "time" else float(values[n])
                        )
                    )
                ) if n in values else None
                for n in names
            )
        )
    return spark.createDataFrame(full, STAGING_HOURLY)


def by_date(df):
    return {r["date"]: r for r in df.collect()}


def test_daily_values(spark):
    daily = by_date(wt.daily_indicator_table(staged(spark, HAND)))
    d = dt.date
    expected = {
        d(1967, 5, 31): (8, 0, 0, 0, 0, 0, 0, 0),
        d(1967, 6, 1): (35, 3, 25, 0, 0.75, 0.375, 54, 0.015),
        d(1967, 11, 30): (36, 1, 26, 1, 1, 0.125, 32.4, 0.018),
        d(1968, 7, 15): (20, 8, 10, 0, 0.25, 1, 21.6, 0),
    }
    names = ["temperature_2m", "precipitation", "GDD", "heat_stress", "soil_moisture_index",
             "drought_index", "total_solar_radiation", "radiation_efficiency"]
    for day, values in expected.items():
        for name, value in zip(names, values):
            assert daily[day][name] == pytest.approx(value, abs=1e-9), (day, name)
    null_day = daily[d(1967, 12, 1)]
    assert null_day["GDD"] is None and null_day["heat_stress"] == 0
    assert null_day["radiation_efficiency"] == 0 and null_day["drought_index"] is None
    assert daily[d(1967, 6, 1)]["month"] == "6" and daily[d(1967, 6, 1)]["year"] == "1967"


def test_monthly_and_seasonal(spark):
    daily, monthly, seasonal = wt.weather_tables(staged(spark, HAND))
    months = {(r["year"], r["month"]): r for r in monthly.collect()}
    assert months[("1967", "6")]["direct_radiation"] == pytest.approx(43.2)
    assert months[("1967", "12")]["GDD"] is None
    seasons = {r["year"]: r for r in seasonal.collect()}
    assert set(seasons) == {"1967", "1968"}
    s67 = seasons["1967"]
    assert (s67["GDD"], s67["precipitation"], s67["sunshine_duration"]) == pytest.approx((51, 4, 5400))
    assert s67["direct_radiation"] == pytest.approx(64.8)
    assert s67["diffuse_radiation"] == pytest.approx(21.6)
    assert s67["rainfall_variability"] == pytest.approx(0.471405, abs=1e-6)
    assert s67["drought_index"] == 0 and seasons["1968"]["drought_index"] == 1


def test_one_season_gives_null_variability(spark):
    rows = [r for r in HAND if r[0].startswith("1967")]
    seasonal = wt.weather_tables(staged(spark, rows))[2].collect()
    assert len(seasonal) == 1
    assert seasonal[0]["rainfall_variability"] is None and seasonal[0]["drought_index"] == 0


def test_no_rain_gives_zero_indices(spark):
    rows = [r[:3] + (0,) + r[4:] if r[3] is not None else r for r in HAND]
    daily, _, seasonal = wt.weather_tables(staged(spark, rows))
    assert {r["drought_index"] for r in daily.collect()} <= {0.0, None}
    assert {r["rainfall_variability"] for r in seasonal.collect()} == {0.0}


def test_soil_all_null_gives_null_index(spark):
    rows = [r[:7] + (None,) + r[8:] for r in HAND]
    daily = wt.daily_indicator_table(staged(spark, rows))
    assert {r["soil_moisture_index"] for r in daily.collect()} == {None}


def test_duplicates_double_sums_only(spark):
    once = by_date(wt.daily_indicator_table(staged(spark, HAND)))
    twice = by_date(wt.daily_indicator_table(staged(spark, HAND + HAND)))
    day = dt.date(1967, 6, 1)
    assert twice[day]["precipitation"] == pytest.approx(2 * once[day]["precipitation"])
    assert twice[day]["sunshine_duration"] == pytest.approx(2 * once[day]["sunshine_duration"])
    for name in ["GDD", "temperature_2m", "soil_moisture_index", "drought_index", "radiation_efficiency"]:
        assert twice[day][name] == pytest.approx(once[day][name])


def test_junk_time_forms_null_group(spark):
    rows = HAND + [("junk", 25, 50, 5, 0, 0, 0, 20, 3)]
    daily, monthly, seasonal = wt.weather_tables(staged(spark, rows))
    assert daily.filter(F.col("date").isNull()).count() == 1
    assert monthly.filter(F.col("month").isNull()).count() == 1
    assert seasonal.count() == 2


def test_missing_direct_radiation_nulls_total_and_efficiency(spark):
    rows = [r[:5] + (None,) + r[6:] if r[0] == "1967-11-30T12:00" else r for r in HAND]
    day = by_date(wt.daily_indicator_table(staged(spark, rows)))[dt.date(1967, 11, 30)]
    assert day["total_solar_radiation"] is None and day["radiation_efficiency"] is None


def test_only_may_and_december_has_no_season(spark):
    rows = [r for r in HAND if r[0][5:7] in ("05", "12")]
    assert wt.weather_tables(staged(spark, rows))[2].count() == 0


def test_no_rows_keeps_schemas(spark):
    daily, monthly, seasonal = wt.weather_tables(staged(spark, []))
    assert daily.count() == monthly.count() == seasonal.count() == 0
    assert len(daily.columns) == 20 and len(monthly.columns) == 7 and len(seasonal.columns) == 9


def test_single_location_mode_matches_per_site(spark):
    df = staged(spark, HAND)
    per_site = wt.daily_indicator_table(df).drop("site_id")
    alone = wt.daily_indicator_table(df.drop("site_id"), by=())
    assert per_site.exceptAll(alone).count() == 0 and alone.exceptAll(per_site).count() == 0


def test_sites_are_independent(spark):
    one = staged(spark, HAND, site=1)
    doubled = [(r[0],) + tuple(None if v is None else v * 2 for v in r[1:]) for r in HAND]
    other = staged(spark, doubled, site=2)
    both = wt.daily_indicator_table(one.unionByName(other)).filter("site_id = 1")
    assert both.exceptAll(wt.daily_indicator_table(one)).count() == 0


def test_result_independent_of_time_zone_and_partitions(spark):
    df = staged(spark, HAND)
    base = wt.daily_indicator_table(df).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = wt.daily_indicator_table(df.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, shifted), key=str)


def test_invariants(spark):
    daily, monthly, seasonal = wt.weather_tables(staged(spark, HAND))
    rows = daily.collect()
    assert all(r["GDD"] is None or r["GDD"] >= 0 for r in rows)
    for name in ["soil_moisture_index", "drought_index"]:
        assert all(r[name] is None or 0 <= r[name] <= 1 for r in rows)
    total = daily.agg(F.sum("precipitation")).first()[0]
    assert monthly.agg(F.sum("precipitation")).first()[0] == pytest.approx(total)
    season_months = monthly.filter(F.col("month").cast("int").between(6, 11))
    assert season_months.agg(F.sum("GDD")).first()[0] == pytest.approx(
        seasonal.agg(F.sum("GDD")).first()[0]
    )


def test_column_ranges_default_to_one(spark):
    rows = [HAND[0]]
    daily = wt.daily_indicator_table(staged(spark, rows))
    ranges = indices.column_ranges(daily, rollups.seasonal_totals(daily)).first()
    assert ranges["soil_range"] == 1 and ranges["precip_range"] == 1
    assert ranges["season_precip_min"] is None and ranges["season_precip_range"] == 1
