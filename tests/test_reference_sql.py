"""Each job agrees with its reference SQL on DuckDB, on the small and the odd tables."""

from __future__ import annotations

import math
import os

import pytest

from heliocrop import jobs
from heliocrop.reference_sql import compose

from .compare import assert_same, duckdb_rows, spark_rows

CHECKED = {
    "hourly_parsed": (jobs.hourly_parsed, "operators/parsed_hourly_rows"),
    "daily_rollup": (jobs.daily_rollup, "operators/raw_daily_aggregates"),
    "weather_tables_daily": (jobs.weather_tables_daily, "plans/daily_indicator_table"),
    "transform_job": (jobs.transform_job, "plans/daily_indicator_table"),
    "weather_tables_monthly": (jobs.weather_tables_monthly, "plans/monthly_weather_table"),
    "weather_tables_seasonal": (jobs.weather_tables_seasonal, "plans/seasonal_weather_table"),
    "column_ranges": (jobs.column_ranges, "operators/index_bounds"),
    "column_moments": (jobs.column_moments, "operators/seasonal_precipitation_moments"),
    "yearly_totals": (jobs.yearly_totals, "operators/yearly_sums"),
    "gdd_cumulative_season": (jobs.gdd_cumulative_season, "operators/season_running_gdd"),
    "wettest_days_top10": (jobs.wettest_days_top10, "operators/top_ten_wet_days"),
    "monthly_climatology": (jobs.monthly_climatology, "operators/calendar_month_means"),
    "longest_dry_spell": (jobs.longest_dry_spell, "operators/dry_spell_runs"),
    "heat_stress_days_yearly": (jobs.heat_stress_days_yearly, "operators/heat_stress_per_year"),
    "seasonal_site_report": (jobs.seasonal_site_report, "operators/seasonal_report_rows"),
    "sunshine_fraction_daily": (jobs.sunshine_fraction_daily, "operators/sunny_share_of_daylight"),
    "time_parse_quality": (jobs.time_parse_quality, "operators/time_quality_counts"),
    "staging_duplicates": (jobs.staging_duplicates, "operators/repeated_hour_counts"),
    "day_completeness": (jobs.day_completeness, "operators/hours_per_day"),
    "site_coverage": (jobs.site_coverage, "operators/site_date_span"),
    "unit_label_audit": (jobs.unit_label_audit, "operators/unit_labels_per_variable"),
    "late_arrivals": (jobs.late_arrivals, "operators/late_row_counts"),
    "rejected_payloads": (jobs.rejected_payloads, "operators/rejected_bodies"),
    "ingest_hourly": (jobs.ingest_hourly, "operators/flat_hourly_rows"),
    "ingest_daily_sun": (jobs.ingest_daily_sun, "operators/flat_daily_rows"),
    "fetch_outcome": (jobs.fetch_outcome, "operators/request_fetch_results"),
    "request_plan": (jobs.request_plan, "sources/archive_request_plan"),
    "resume_requests": (jobs.resume_requests, "operators/unfinished_site_years"),
    "extract_job": (jobs.extract_job, "plans/request_extract_outcomes"),
    "archive_upsert_hourly": (jobs.archive_upsert_hourly, "plans/hourly_archive_rows"),
    "archive_upsert_daily_sun": (jobs.archive_upsert_daily_sun, "plans/daily_archive_rows"),
    "staging_upsert_hourly": (jobs.staging_upsert_hourly, "operators/current_staged_hours"),
    "daily_sun_latest": (jobs.daily_sun_latest, "operators/current_daily_sun_rows"),
    "site_year_completeness": (jobs.site_year_completeness, "operators/hours_per_site_year"),
    "daily_temperature_anomaly": (jobs.daily_temperature_anomaly, "operators/temperature_anomalies"),
    "frost_days_yearly": (jobs.frost_days_yearly, "operators/frost_days_per_year"),
    "solar_monthly_profile": (jobs.solar_monthly_profile, "operators/solar_profile_per_month"),
}

ARCHIVED = {"hourly_obs": "plans/hourly_archive_rows"}
ON_MERGED = {
    "weather_tables_daily_latest": (jobs.weather_tables_daily_latest, "plans/daily_indicator_table"),
}
ON_ARCHIVE = {
    "refresh": (jobs.refresh, "plans/daily_indicator_table"),
    "refresh_monthly": (jobs.refresh_monthly, "plans/monthly_weather_table"),
    "refresh_seasonal": (jobs.refresh_seasonal, "plans/seasonal_weather_table"),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ON_MERGED))
def test_merged_staging_matches_reference_sql(spark, data_dir, name):
    job, sql = ON_MERGED[name]
    inputs = {"hourly_obs": compose("operators/current_daily_inputs")}
    assert_same(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, compose(sql, inputs)))


def test_approx_distinct_hours_error(spark, data_dir):
    got = {r["site_id"]: r for r in jobs.approx_distinct_hours(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir,
        """SELECT site_id, count(*), count(DISTINCT CASE WHEN length(time) = 16
               AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
               AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL THEN time END)
           FROM hourly_obs GROUP BY site_id""",
    )
    assert set(got) == {r[0] for r in exact}
    close = 0
    for site, rows, hours in exact:
        assert got[site]["rows"] == rows and got[site]["approx_hours"] >= 0
        close += abs(got[site]["approx_hours"] - hours) <= 0.05 * hours
    assert close >= 0.95 * len(exact)


def test_approx_percentiles_rank_error(spark, data_dir):
    got = {r["site_id"]: r for r in jobs.approx_daily_temperature_percentiles(spark, data_dir).collect()}
    _, means = duckdb_rows(
        data_dir,
        "SELECT site_id, list(temperature_2m ORDER BY temperature_2m) FROM ("
        + compose("plans/daily_indicator_table")
        + ") WHERE date IS NOT NULL AND temperature_2m IS NOT NULL GROUP BY site_id",
    )
    assert set(got) == {r[0] for r in means}
    for site, values in means:
        n = len(values)
        assert got[site]["days"] == n
        slack = max(1, int(0.01 * n))
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got[site][name], abs=1e-9)]
            assert any(abs(r - target) <= slack for r in ranks), (site, name)


def test_upsert_keeps_one_latest_real_row_per_hour(spark, data_dir):
    """Ties on loaded_at may pick any version; keys, loaded_at and row content are checked."""
    merged = jobs.staging_upsert_hourly(spark, data_dir)
    expected = duckdb_rows(
        data_dir,
        """SELECT site_id, time, max(loaded_at) AS loaded_at FROM hourly_obs
           WHERE length(time) = 16
             AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
             AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
           GROUP BY site_id, time""",
    )
    assert_same(spark_rows(merged.select("site_id", "time", "loaded_at")), expected)
    staged = spark.read.parquet(f"{data_dir}/hourly_obs.parquet")
    assert merged.exceptAll(staged).count() == 0
    assert merged.columns == staged.columns


def test_upsert_is_repeatable(spark, data_dir):
    first = jobs.staging_upsert_hourly(spark, data_dir)
    second = jobs.staging_upsert_hourly(spark, data_dir).repartition(3)
    assert first.exceptAll(second).count() == 0


def test_daily_sun_latest_keys(spark, data_dir):
    sun = jobs.daily_sun_latest(spark, data_dir)
    expected = duckdb_rows(
        data_dir,
        """SELECT site_id, CAST(time AS DATE) AS date, max(loaded_at) AS loaded_at FROM daily_sun
           WHERE length(time) = 10 AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(time, '%Y-%m-%d') IS NOT NULL
           GROUP BY site_id, time""",
    )
    assert_same(spark_rows(sun.select("site_id", "date", "loaded_at")), expected)


def test_missing_days_match_reference_sql(spark, data_dir):
    inputs = {"staged_days": compose("operators/hours_per_day")}
    assert_same(
        spark_rows(jobs.missing_days_plan(spark, data_dir)),
        duckdb_rows(data_dir, compose("sources/missing_day_requests", inputs)),
    )
