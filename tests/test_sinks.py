"""Archive, publishing and the rerunnable refresh."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from heliocrop import jobs
from heliocrop.plans import ingest, weather_tables
from heliocrop.schemas import INGESTED_HOURLY
from heliocrop.session import TARGET_SETTING
from heliocrop.sources import  staging

from .test_payloads import body, responses


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([(1,)], "k long")
    out = staging.union_batches(a, a, b)
    assert out.count() == 3 and out.filter(F.col("v").isNull()).count() == 1


def test_year_predicates_cover_every_row():
    clauses = staging.year_predicates(2016, 2018)
    assert clauses[:3] == ["time LIKE '2016-%'", "time LIKE '2017-%'", "time LIKE '2018-%'"]
    assert clauses[-1].startswith("time IS NULL OR NOT (")


def _paths(tmp_path, name):
    root = str(tmp_path / name)
    return ingest.RefreshPaths(
        quarantine=os.path.join(root, "q"),
        hourly_archive=os.path.join(root, "h"),
        daily_archive=os.path.join(root, "d"),
        published=os.path.join(root, "p"),
    )


def test_refresh_twice_changes_nothing(spark, tmp_path):
    df = responses(spark, [body(hours=4), "null", body(hours=3)])
    paths = _paths(tmp_path, "r")
    first = {k: sorted(map(tuple, spark.read.parquet(v).collect())) for k, v in ingest.refresh(df, paths).items()}
    second = {k: sorted(map(tuple, spark.read.parquet(v).collect())) for k, v in ingest.refresh(df, paths).items()}
    assert first == second
    archived = ingest.read_hourly_archive(spark, paths.hourly_archive)
    assert archived.count() == 3 and archived.schema == INGESTED_HOURLY
    assert spark.read.parquet(paths.quarantine).count() == 1


def test_refresh_without_accepted_body_fails_before_writing(spark, tmp_path):
    paths = _paths(tmp_path, "empty")
    with pytest.raises(ingest.NoAcceptedBodyError):
        ingest.refresh(responses(spark, ["null", "{}"]), paths)
    assert not os.path.exists(paths.published)


def test_extract_appends_staging_and_archives(spark, tmp_path):
    root = str(tmp_path / "x")
    paths = ingest.ExtractPaths(
        quarantine=f"{root}/q", hourly_archive=f"{root}/ha", daily_archive=f"{root}/da",
        hourly_staging=f"{root}/hs", daily_staging=f"{root}/ds",
    )
    df = responses(spark, [body(hours=2), '{"bad"'])
    ingest.extract_job(df, paths).collect()
    ingest.extract_job(df, paths).collect()
    assert spark.read.parquet(paths.hourly_staging).count() == 4
    assert ingest.read_hourly_archive(spark, paths.hourly_archive).count() == 2
    assert [r["reason"] for r in spark.read.parquet(paths.quarantine).collect()] == ["malformed"]


def test_missing_staging_table_raises(spark, tmp_path):
    from heliocrop import jobs
    from heliocrop.sources.tables import MissingTableError

    with pytest.raises(MissingTableError):
        jobs.transform_job(spark, str(tmp_path))


def test_jobs_leave_results_in_the_target(spark, small_dir, tmp_path):
    spark.conf.set(TARGET_SETTING, str(tmp_path))
    try:
        runs = [jobs.transform_job(spark, small_dir).count() for _ in range(2)]
    finally:
        spark.conf.unset(TARGET_SETTING)
    assert runs[0] == runs[1] == spark.read.parquet(f"{tmp_path}/weather-tables/daily").count()
    assert {p.name for p in (tmp_path / "weather-tables").iterdir()} == {"daily", "monthly", "seasonal"}


def test_bodies_without_a_year_keep_the_newest_version(spark, tmp_path):
    # Made-up bodies whose first hour is null, empty, or a long text.
    texts = [None, "", "no time " * 50]
    bodies = [json.dumps({"hourly": {"time": [t, "1967-01-01T01:00"]}, "hourly_units": {}, "daily": {}, "daily_units": {}}) for t in texts]
    older, newer = responses(spark, bodies), responses(spark, bodies * 2).filter("response_id > 2")
    path = str(tmp_path / "archive")
    for log in (newer, older):
        ingest.update_archive(ingest.judge_once(log), "hourly", path)
        rows = ingest.read_hourly_archive(spark, path).filter("position = 1").collect()
        assert {(r["response_id"], r["year"]) for r in rows} == {(3, None), (4, ""), (5, "no time " * 50)}


def test_each_branch_reads_stored_columns_instead_of_bodies(spark, tmp_path):
    log = str(tmp_path / "log")
    responses(spark, [body(), body(hours=3)]).write.parquet(log)
    judged = ingest.judge_once(spark.read.parquet(log))
    rows = ingest.upserted_rows(judged, "hourly")
    assert rows.count() == 3 and not any(log in f for f in rows.inputFiles())
    units = judged.select("payload.hourly_units")._jdf.queryExecution().executedPlan().toString()
    assert "hourly:struct" not in units
