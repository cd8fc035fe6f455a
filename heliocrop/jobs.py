"""Batch jobs over a data folder of staged and logged tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``hourly_obs``, ``daily_sun``, ``sites``, ``weather_variables``,
``archive_responses``; see ``heliocrop.sources.tables``) and returns a lazy
DataFrame.  Jobs whose purpose includes writing (archives, staging tables,
published tables) write under the target folder of the session, or else the
shared checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocrop.operators import analytics, fetchlog, indices, merge, near_sites, payloads, planning, profiles, quality, rollups, series, versions
from heliocrop.plans import hour_archive, ingest, solar_forecast
from heliocrop.plans import weather_tables as wt
from heliocrop.schemas import HOURLY_MEASURES, TRANSFORM_MEASURES
from heliocrop.session import TARGET_SETTING, checkpoint_root, target_path, work_path
from heliocrop.sources import archive, publish, requests
from heliocrop.sources.tables import read_table

SITE = ("site_id",)


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_obs")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return wt.daily_indicator_table(_hourly(spark, data_dir), SITE)


# --- staging views and the transform ------------------------------------------------


def hourly_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of every staged hourly row: wall-clock timestamp and date, junk → null."""
    return rollups.typed_hourly(_hourly(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw daily aggregates per site and date, before unit conversion."""
    return rollups.daily_rollup(_hourly(spark, data_dir), SITE)


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the daily, monthly and seasonal tables; returns the published daily table."""
    checkpoint_root(spark)
    published = wt.transform_job(_hourly(spark, data_dir), target_path(spark, "weather-tables"), SITE)
    return spark.read.parquet(published["daily"])


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the three tables under warehouse names; returns what each holds per site."""
    folder = spark.conf.get(TARGET_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    names = wt.publish_named(_hourly(spark, data_dir), folder, by=SITE)
    return publish.table_totals(spark, names, wt.MONTHLY_COLUMNS[2:])


def weather_tables_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-column daily indicator table per site (lazy, unpublished)."""
    return _daily(spark, data_dir)


def weather_tables_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly GDD, rainfall, sunshine and direct radiation per site."""
    return wt.monthly_table(_daily(spark, data_dir), SITE)


def weather_tables_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """June–November totals per site and year, with variability and drought index."""
    return wt.seasonal_table(_daily(spark, data_dir), SITE)


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the bounds and ranges the soil and drought indices divide by."""
    daily = _daily(spark, data_dir)
    seasonal = rollups.seasonal_totals(daily, SITE)
    return indices.column_ranges(daily, seasonal, SITE)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, mean and sample deviation of seasonal precipitation, and variability."""
    return indices.column_moments(rollups.seasonal_totals(_daily(spark, data_dir), SITE), SITE)


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year totals per site from the daily indicator table."""
    return rollups.yearly_rollup(_daily(spark, data_dir), SITE)


# --- reports over the daily table ---------------------------------------------------


def gdd_cumulative_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running growing degree days through each site's June–November season."""
    return analytics.cumulative_season_gdd(_daily(spark, data_dir), SITE)


def wettest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten wettest days of each site."""
    return analytics.wettest_days(_daily(spark, data_dir), 10, SITE)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and calendar month, mean monthly GDD and rainfall across years."""
    return analytics.monthly_climatology(weather_tables_monthly(spark, data_dir), SITE)


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the longest run of consecutive rainless days."""
    return analytics.longest_dry_spell(_daily(spark, data_dir), SITE)


def approx_daily_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily mean temperature per site."""
    return analytics.daily_temperature_percentiles(_daily(spark, data_dir), SITE)


def heat_stress_days_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, heat-stress days and the hottest daily mean."""
    return analytics.heat_stress_years(_daily(spark, data_dir), SITE)


def seasonal_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal totals with site code, name and latitude."""
    return analytics.seasonal_site_report(
        weather_tables_seasonal(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def sunshine_fraction_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, daily sunshine over daylight duration."""
    rolled = rollups.daily_rollup(_hourly(spark, data_dir), SITE)
    sun = merge.current_daily_sun(read_table(spark, data_dir, "daily_sun"))
    return analytics.sunshine_fraction(rolled, sun, SITE)


# --- staging audits and merges ------------------------------------------------------


def time_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, staged rows whose time is valid, null or junk."""
    return quality.time_parse_quality(_hourly(spark, data_dir))


def staging_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, repeated staged hours and how many of them disagree."""
    return quality.staging_duplicates(_hourly(spark, data_dir))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and date, staged rows, distinct hours and whether all 24 exist."""
    return quality.day_completeness(_hourly(spark, data_dir))


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered site, staged rows and the span of valid dates."""
    return quality.site_coverage(_hourly(spark, data_dir), read_table(spark, data_dir, "sites"))


def unit_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hourly variable, the distinct unit labels staged."""
    return quality.unit_label_audit(_hourly(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, rows loaded more than three days after their hour, and the worst delay."""
    return quality.late_arrivals(_hourly(spark, data_dir))


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, exact row count and approximate distinct valid hours."""
    return quality.approx_distinct_hours(_hourly(spark, data_dir))


def staging_upsert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per site and valid hour, the latest loaded version winning."""
    return merge.upsert_staged_hours(_hourly(spark, data_dir))


def weather_tables_daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily indicator table over the merged staging rows (each site-hour once)."""
    staged = _hourly(spark, data_dir).select("site_id", "time", "loaded_at", *TRANSFORM_MEASURES)
    return wt.daily_indicator_table(merge.upsert_staged_hours(staged), SITE)


def daily_sun_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily sun table: one current row per site and date."""
    return merge.current_daily_sun(read_table(spark, data_dir, "daily_sun"))


# --- the fetch log, the extract and the refresh --------------------------------------


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_responses")


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive request per site and calendar year, with the full request URL."""
    return requests.request_plan(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "weather_variables")
    )


def fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged request: attempts, final status, result and the retry waits required."""
    return fetchlog.fetch_outcome(_responses(spark, data_dir))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of status-200 bodies that cannot be ingested, with the reason."""
    return ingest.rejected_payloads(_responses(spark, data_dir))


def ingest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly rows flattened from every accepted body."""
    return ingest.ingest_hourly(_responses(spark, data_dir))


def ingest_daily_sun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sun rows flattened from every accepted body."""
    return ingest.ingest_daily_sun(_responses(spark, data_dir))


def resume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned site-years that still lack an accepted body, with what was tried."""
    plan = requests.request_plan(
        read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "weather_variables")
    )
    judged = payloads.judge(_responses(spark, data_dir))
    return fetchlog.resume_requests(plan, judged)


def missing_days_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair requests for every run of planned days that lack staged hours."""
    return requests.missing_days_plan(
        read_table(spark, data_dir, "sites"),
        read_table(spark, data_dir, "weather_variables"),
        quality.day_completeness(_hourly(spark, data_dir)),
    )


def _extract_paths(spark: SparkSession) -> ingest.ExtractPaths:
    root = target_path(spark, "extract")
    return ingest.ExtractPaths(
        quarantine=f"{root}/quarantine",
        hourly_archive=f"{root}/archive/hourly",
        daily_archive=f"{root}/archive/daily",
        hourly_staging=f"{root}/staging/hourly",
        daily_staging=f"{root}/staging/daily",
    )


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole extract (quarantine, archive, staging); returns per-request outcomes."""
    return ingest.extract_job(_responses(spark, data_dir), _extract_paths(spark))


def archive_upsert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the hourly site-year archive (latest accepted body wins); returns it read back."""
    path = work_path(spark, "hourly-archive")
    judged = ingest.judge_once(_responses(spark, data_dir))
    archive.write_archive(ingest.upserted_rows(judged, "hourly"), path)
    return ingest.read_hourly_archive(spark, path)


def archive_upsert_daily_sun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily sun site-year archive (latest accepted body wins); returns it read back."""
    path = work_path(spark, "daily-archive")
    judged = ingest.judge_once(_responses(spark, data_dir))
    archive.write_archive(ingest.upserted_rows(judged, "daily"), path)
    return ingest.read_daily_archive(spark, path)


def _refresh(spark: SparkSession, data_dir: str, log: str = "archive_responses") -> dict[str, str]:
    root = target_path(spark, "refresh" if log == "archive_responses" else f"refresh-{log}")
    paths = ingest.RefreshPaths(
        quarantine=f"{root}/quarantine",
        hourly_archive=f"{root}/archive/hourly",
        daily_archive=f"{root}/archive/daily",
        published=f"{root}/published",
    )
    return ingest.refresh(read_table(spark, data_dir, log), paths, SITE)


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rerunnable whole job; returns the published daily table."""
    return spark.read.parquet(_refresh(spark, data_dir)["daily"])


def refresh_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the published monthly table."""
    return spark.read.parquet(_refresh(spark, data_dir)["monthly"])


def refresh_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the published seasonal table."""
    return spark.read.parquet(_refresh(spark, data_dir)["seasonal"])


# --- the recurring run over date windows ---------------------------------------------


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds the fetched windows into the lasting hourly archive; returns the published daily table."""
    windows = read_table(spark, data_dir, "window_responses")
    published = hour_archive.incremental_refresh(windows, target_path(spark, "hour-archive"))
    return spark.read.parquet(published["daily"])


def corrections_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age of an hour when fetched, how many values were still missing or changed later."""
    judged = payloads.accepted_only(read_table(spark, data_dir, "window_responses"))
    return versions.corrections_by_age(hour_archive.fetched_hours(judged))


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each archived hour with the time in which it was the latest known."""
    windows = read_table(spark, data_dir, "window_responses")
    return hour_archive.extend_history(windows, target_path(spark, "hour-history"))


# --- series, estimates and forecasts --------------------------------------------------


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of each site once, gaps of up to six hours interpolated."""
    return series.filled_series(_hourly(spark, data_dir))


def near_site_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the filled series still lacks, estimated from the eight nearest sites."""
    return near_sites.estimate_missing(hourly_series_filled(spark, data_dir), read_table(spark, data_dir, "sites"))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged values far outside what is usual for their site and calendar month."""
    staged = _hourly(spark, data_dir)
    return profiles.unusual_values(staged, profiles.update_profiles(staged, target_path(spark, "usual-values")))


def solar_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total solar radiation of each site's last 90 days, each forecast from the days before it."""
    days = refresh(spark, data_dir).select("site_id", "date", "total_solar_radiation")
    first = solar_forecast.first_forecast_date(days)
    model = solar_forecast.train(days.filter(F.col("date") < F.lit(first).cast("date")), target_path(spark, "solar-model"))
    return solar_forecast.forecast(days, model, first)


def crop_cycle_by_sowing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every possible sowing date, when a crop would ripen and under what weather."""
    return planning.crop_cycles(spark.read.parquet(_refresh(spark, data_dir, "plan_responses")["daily"]))


def solar_storage_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the storage that a solar plant needs to deliver steadily through its worst dark period."""
    return planning.storage_need(spark.read.parquet(_refresh(spark, data_dir, "plan_responses")["daily"]))


# --- further reports ------------------------------------------------------------------


def site_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, distinct staged hours against the hours of the calendar year."""
    return quality.site_year_completeness(_hourly(spark, data_dir))


def daily_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, mean temperature minus the site's calendar-month mean."""
    return analytics.daily_temperature_anomaly(_daily(spark, data_dir), SITE)


def frost_days_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, days below 0 °C at their minimum and the coldest minimum."""
    return analytics.frost_days_years(_daily(spark, data_dir), 0.0, SITE)


def solar_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and calendar month, mean daily total radiation, efficiency and sunshine."""
    return analytics.solar_monthly_profile(_daily(spark, data_dir), SITE)


def archive_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year, hours whose archived and latest staged values disagree."""
    judged = ingest.judge_once(_responses(spark, data_dir))
    archived = ingest.upserted_rows(judged, "hourly")
    staged = _hourly(spark, data_dir).select("site_id", "time", "loaded_at", *HOURLY_MEASURES)
    current = merge.upsert_staged_hours(staged)
    return quality.archive_staging_reconciliation(archived, current)
