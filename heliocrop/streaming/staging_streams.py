"""Streams over the hourly staging rows as they are appended.

Each function takes a streaming DataFrame of staging rows (for example
``spark.readStream.schema(STAGING_HOURLY).parquet(folder)``), starts a query
and returns it; ``read_*`` gives the current result table.  The batch
operators are reused unchanged on the stream, so a stream's final result is
the batch result over all rows that arrived.

* ``start_daily_rollup``: the ten raw daily aggregates per site and date,
  kept current in update mode; late rows are never dropped.
* ``start_first_arrival``: the first arrival of each site and valid hour;
  known hours never expire, so a repeat weeks later is still dropped.
* ``start_monthly_totals``: daily state as above; each micro-batch then
  recomputes only the months its changed days belong to.
* ``start_watermarked_daily``: the daily rollup finalised per site-day once
  the event-time watermark passes; rows arriving after that are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from heliocrop.functions import parse_hour, parse_hour_as_utc
from heliocrop.operators import rollups
from heliocrop.schemas import STAGING_HOURLY, TRANSFORM_MEASURES
from heliocrop.streaming import changelog

DAILY_ROLLUP = StructType(
    [StructField("site_id", LongType()), StructField("date", DateType())]
    + [StructField(c, DoubleType()) for c in rollups.DAILY_AGGREGATES]
)
DAILY_ROLLUP_BY_MONTH = StructType(DAILY_ROLLUP.fields + [StructField("month_key", StringType())])
MONTHLY = StructType(
    [
        StructField("site_id", LongType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in rollups.MONTHLY_SUMS]
)


HOUR = ("site_id", "time")


def start_daily_rollup(
    staged: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams the raw daily aggregates per site and date into a changelog."""
    return changelog.start_update_stream(rollups.daily_rollup(staged), output, checkpoint, trigger)


def read_daily_rollup(spark: SparkSession, output: str) -> DataFrame:
    rows = changelog.read_changelog(spark, output, DAILY_ROLLUP)
    return changelog.current_rows(rows, ["site_id", "date"])


def start_first_arrival(
    staged: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams the earliest-loaded row of each site and valid hour into a changelog.

    An earlier-loaded row that comes in a later micro-batch replaces the one before.
    Of rows loaded at one instant, the one of the first batch stays.
    """
    valid = staged.filter(parse_hour("time").isNotNull())
    return changelog.start_first_rows(valid, HOUR, "loaded_at", output, checkpoint, trigger)


def read_first_arrival(spark: SparkSession, output: str) -> DataFrame:
    return changelog.read_first_rows(spark, output, STAGING_HOURLY, HOUR)


MONTH_KEY = "month_key"


def _month_key(date: str = "date"):
    """``yyyy-MM`` of a date; null for the null-date group."""
    return F.date_format(F.col(date), "yyyy-MM")


def _monthly_for(daily_now: DataFrame) -> DataFrame:
    return rollups.monthly_rollup(rollups.daily_features(rollups.with_calendar_keys(daily_now))).select(
        *MONTHLY.fieldNames()
    )


def start_monthly_totals(
    staged: DataFrame,
    daily_output: str,
    monthly_output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams monthly GDD, rainfall, sunshine and direct radiation per site.

    A late hour changes its day's aggregates, hence its GDD and its month's
    sums: every micro-batch rewrites exactly the months of the days it changed.
    The daily changelog is laid out by month, and each batch reads back only
    the months it touched (at most the calendar span of the batch, a short
    list of partition values), so a batch costs its months, not the history.
    """
    spark = staged.sparkSession

    def months(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(MONTH_KEY).distinct().collect()]
        log = changelog.read_changelog(spark, daily_output, DAILY_ROLLUP_BY_MONTH)
        wanted = F.col(MONTH_KEY).isin([m for m in touched if m is not None])
        if None in touched:
            wanted = wanted | F.col(MONTH_KEY).isNull()
        daily_now = changelog.current_rows(log.filter(wanted), ["site_id", "date"]).drop(MONTH_KEY)
        changelog.write_batch(_monthly_for(daily_now), monthly_output, batch_id)

    daily = rollups.daily_rollup(staged).withColumn(MONTH_KEY, _month_key())
    return changelog.start_update_stream(
        daily, daily_output, checkpoint, trigger, after_write=months, partition_by=(MONTH_KEY,)
    )


def read_monthly_totals(spark: SparkSession, monthly_output: str) -> DataFrame:
    rows = changelog.read_changelog(spark, monthly_output, MONTHLY)
    return changelog.current_rows(rows, ["site_id", "year", "month"])


#: How far a wall-clock hour may lie after its loading: time zones reach 14 hours ahead of UTC.
MOST_AHEAD = "1 day"


def _event_time():
    return parse_hour_as_utc("time")


def _in_future():
    return F.coalesce(_event_time() > F.col("loaded_at") + F.expr(f"interval {MOST_AHEAD}"), F.lit(False))


def start_future_hours(
    staged: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Collects the rows that ``start_watermarked_daily`` leaves out as dated after their loading."""
    return (
        staged.filter(_in_future())
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**changelog.trigger_options(trigger))
        .start()
    )


def start_watermarked_daily(
    staged: DataFrame,
    output: str,
    checkpoint: str,
    delay: str = "3 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily aggregates per site, emitted once when the watermark passes the day.

    Event time is the wall-clock hour taken as UTC; rows without a valid time
    have no event time and are not counted, nor are hours more than
    ``MOST_AHEAD`` after their loading, which would close other sites' days.  Output goes to a Parquet file
    sink in append mode, which is exactly-once through its own commit log.
    """
    rows = staged.filter(~_in_future()).select("site_id", _event_time().alias("event_time"), *TRANSFORM_MEASURES).filter(
        F.col("event_time").isNotNull()
    )
    day = F.window("event_time", "1 day")
    agg = (
        rows.withWatermark("event_time", delay)
        .groupBy("site_id", day.alias("day"))
        .agg(
            F.avg("temperature_2m").alias("temperature_2m"),
            F.max("temperature_2m").alias("max_temperature"),
            F.min("temperature_2m").alias("min_temperature"),
            F.avg("relative_humidity_2m").alias("relative_humidity_2m"),
            F.sum("precipitation").alias("precipitation"),
            F.sum("sunshine_duration").alias("sunshine_duration"),
            F.sum("direct_radiation").alias("direct_radiation"),
            F.sum("diffuse_radiation").alias("diffuse_radiation"),
            F.avg("soil_temperature_6cm").alias("soil_temperature_6cm"),
            F.avg("wind_speed_10m").alias("wind_speed_10m"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    out = agg.select(
        "site_id",
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")).alias("date"),
        *rollups.DAILY_AGGREGATES,
        "rows",
    )
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**changelog.trigger_options(trigger))
        .start()
    )


def read_watermarked_daily(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
