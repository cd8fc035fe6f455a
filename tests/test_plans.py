"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from heliocrop import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


def test_daily_rollup_aggregates_before_the_shuffle(no_aqe, small_dir):
    plan = physical(jobs.daily_rollup(no_aqe, small_dir))
    assert "partial_sum" in plan and "partial_avg" in plan
    assert plan.index("Exchange") < plan.rindex("partial_sum")
    assert "ReadSchema: struct<site_id:bigint,time:string,temperature_2m:double" in plan


def test_scan_reads_only_needed_columns(no_aqe, small_dir):
    plan = physical(jobs.weather_tables_monthly(no_aqe, small_dir))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "soil_temperature_6cm" not in schema and "dew_point_2m" not in schema
    assert "Window" not in plan


def test_distinct_counts_are_aggregations(no_aqe, small_dir):
    for job in (jobs.day_completeness, jobs.site_coverage, jobs.staging_duplicates, jobs.site_year_completeness):
        plan = physical(job(no_aqe, small_dir))
        assert "count(distinct" not in plan.lower()


def test_ingest_parses_each_body_once(no_aqe, small_dir):
    plan = jobs.ingest_hourly(no_aqe, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(b,") == 1
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in physical(jobs.ingest_hourly(no_aqe, small_dir))


@pytest.mark.parametrize(
    "job, most", [(jobs.weather_tables_daily_latest, 11), (jobs.archive_staging_reconciliation, 22)]
)
def test_merges_read_only_the_columns_used(no_aqe, small_dir, job, most):
    schemas = [line for line in physical(job(no_aqe, small_dir)).split("\n") if "ReadSchema: struct<site_id:bigint,time" in line]
    assert schemas
    for line in schemas:
        assert line[line.index("ReadSchema") :].count(",") + 1 <= most
