"""Streaming jobs stop, resume from their checkpoint and end with the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from heliocrop.operators import rollups
from heliocrop.schemas import STAGING_HOURLY
from heliocrop.streaming import  staging_streams

from .compare import assert_same, spark_rows


def rows_for(spark, spec):
    """Staging rows from (site, time, temperature, precipitation, loaded_at day)."""
    names = STAGING_HOURLY.fieldNames()
    out = []
    for site, time, temp, rain, day in spec:
        values = {"site_id": site, "time": time, "temperature_2m": temp, "precipitation": rain,
                  "loaded_at": dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)}
        out.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(out, STAGING_HOURLY)


# Arrivals made up for the test: repeats, a revised hour, junk and null times.
ARRIVALS = [
    [(1, "2017-01-01T00:00", 10.0, 0.0, 1), (1, "2017-01-01T01:00", 12.0, 1.0, 1),
     (2, "2017-01-01T00:00", 20.0, 0.0, 1), (1, "junk", 5.0, 2.0, 1)],
    [(1, "2017-01-01T00:00", 11.0, 0.0, 2), (1, "2017-01-02T00:00", 9.0, None, 2),
     (2, "2017-01-01T00:00", 20.0, 0.0, 2)],
    [(1, "2017-01-01T02:00", 14.0, 3.0, 9), (2, None, 1.0, 1.0, 9),
     (1, "2017-01-01T00:00", 99.0, 0.0, 9)],
]


def land(spark, folder, batch):
    rows_for(spark, batch).coalesce(1).write.mode("append").parquet(folder)


def run_in_stages(spark, start, arrivals=ARRIVALS):
    root = tempfile.mkdtemp(prefix="heliocrop-stream-test-")
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "ck")
    for stage in (arrivals[:1], arrivals[1:]):
        for batch in stage:
            land(spark, landing, batch)
        stream = spark.readStream.schema(STAGING_HOURLY).option("maxFilesPerTrigger", 1).parquet(landing)
        query = start(stream, checkpoint, root)
        query.awaitTermination()
        assert query.exception() is None
    return root


def all_rows(spark):
    return rows_for(spark, [r for batch in ARRIVALS for r in batch])


def test_daily_rollup_resumes_to_batch_result(spark):
    root = run_in_stages(
        spark, lambda s, ck, root: staging_streams.start_daily_rollup(s, f"{root}/out", ck)
    )
    got = staging_streams.read_daily_rollup(spark, f"{root}/out")
    assert_same(spark_rows(got), spark_rows(rollups.daily_rollup(all_rows(spark))))


def test_first_arrival_keeps_earliest_load(spark):
    root = run_in_stages(
        spark, lambda s, ck, root: staging_streams.start_first_arrival(s, f"{root}/out", ck)
    )
    got = {(r["site_id"], r["time"]): r for r in staging_streams.read_first_arrival(spark, f"{root}/out").collect()}
    assert got[(1, "2017-01-01T00:00")]["temperature_2m"] == 10.0
    assert (1, "junk") not in got and len(got) == 5


def test_first_arrival_is_replaced_by_an_earlier_load(spark):
    root = run_in_stages(
        spark, lambda s, ck, root: staging_streams.start_first_arrival(s, f"{root}/out", ck), ARRIVALS[::-1]
    )
    got = {(r["site_id"], r["time"]): r for r in staging_streams.read_first_arrival(spark, f"{root}/out").collect()}
    assert got[(1, "2017-01-01T00:00")]["temperature_2m"] == 10.0
    assert len(got) == 5


def test_monthly_totals_follow_late_hours(spark):
    root = run_in_stages(
        spark,
        lambda s, ck, root: staging_streams.start_monthly_totals(
            s, f"{root}/days", f"{root}/months", ck
        ),
    )
    got = staging_streams.read_monthly_totals(spark, f"{root}/months")
    from heliocrop.plans import weather_tables as wt

    expected = wt.monthly_table(wt.daily_indicator_table(all_rows(spark)))
    assert_same(spark_rows(got), spark_rows(expected))


# Made-up arrivals: an hour of 1 January comes after 2 January has passed.
LATE = [
    [(1, "2017-01-01T00:00", 10.0, 0.0, 1), (1, "2017-01-01T01:00", 12.0, 0.0, 1)],
    [(1, "2017-01-02T00:00", 9.0, 0.0, 2)],
    [(1, "2017-01-02T01:00", 9.0, 0.0, 3)],
    [(1, "2017-01-01T02:00", 30.0, 0.0, 9), (1, "2017-01-02T02:00", 9.0, 0.0, 9)],
]


def test_watermark_drops_rows_after_the_day_closes(spark):
    root = run_in_stages(
        spark,
        lambda s, ck, root: staging_streams.start_watermarked_daily(s, f"{root}/out", ck, delay="0 seconds"),
        LATE,
    )
    got = staging_streams.read_watermarked_daily(spark, f"{root}/out").collect()
    # 1 January is final once the 2 January hour has passed the watermark; the
    # hour of 1 January arriving later is dropped, and 2 January is still open.
    assert [(r["date"], r["rows"], r["max_temperature"]) for r in got] == [(dt.date(2017, 1, 1), 2, 12.0)]


def test_far_future_hour_closes_no_day(spark):
    """Made-up hours: one site reports 2091, then another site's ordinary hours arrive."""
    arrivals = [
        [(1, "2091-01-01T00:00", 5.0, 0.0, 3), (2, "2017-01-01T00:00", 10.0, 0.0, 3)],
        [(2, "2017-01-02T01:00", 11.0, 0.0, 4)],
        [(2, "2017-01-03T01:00", 12.0, 0.0, 5)],
        [(2, "2017-01-04T01:00", 12.0, 0.0, 6)],
    ]
    root = run_in_stages(
        spark,
        lambda s, ck, root: staging_streams.start_watermarked_daily(s, f"{root}/out", ck, delay="0 seconds"),
        arrivals,
    )
    got = {(r["site_id"], r["date"].day) for r in staging_streams.read_watermarked_daily(spark, f"{root}/out").collect()}
    assert {(2, 1), (2, 2)} <= got and all(site == 2 for site, _ in got)
    root = run_in_stages(
        spark, lambda s, ck, root: staging_streams.start_future_hours(s, f"{root}/future", ck), arrivals
    )
    assert [r["time"] for r in spark.read.parquet(f"{root}/future").collect()] == ["2091-01-01T00:00"]
