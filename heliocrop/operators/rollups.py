"""Grouped rollups of staged hourly rows: daily, monthly, seasonal and yearly.

All rollups are plain ``groupBy().agg()`` calls, so Spark combines rows map-side
before the shuffle.  That matters here: one re-ingested site may hold a large
share of all rows, but after the partial aggregation each map task sends only
one row per site and day, and the days of that site spread over all reducers.

``by`` names the extra grouping keys, normally ``("site_id",)``; an empty
``by`` treats the whole input as one location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocrop.functions import (
    calendar_month,
    calendar_year,
    convert_precipitation,
    convert_radiation,
    growing_degree_days,
    heat_stress,
    observation_date,
    parse_hour,
)
from heliocrop.functions.indicators import (
    GDD_BASE,
    HEAT_STRESS_THRESHOLD,
    PRECIPITATION_DIVISOR,
    RADIATION_FACTOR,
)
from heliocrop.schemas import TRANSFORM_MEASURES

DAILY_AGGREGATES: tuple[str, ...] = (
    "temperature_2m",
    "max_temperature",
    "min_temperature",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
)

MONTHLY_SUMS: tuple[str, ...] = ("GDD", "precipitation", "sunshine_duration", "direct_radiation")
SEASONAL_SUMS: tuple[str, ...] = MONTHLY_SUMS + ("diffuse_radiation",)


def typed_hourly(staged: DataFrame, keep: Sequence[str] = ("loaded_at",), by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Staged rows with ``observed_at`` (wall-clock ``timestamp_ntz``) and ``date``.

    Junk times give null for both; the row is kept.  Only the measures the
    transform reads are carried, so the scan reads only those columns.
    """
    observed = parse_hour("time")
    return staged.select(
        *by,
        "time",
        observed.alias("observed_at"),
        observation_date(observed).alias("date"),
        *TRANSFORM_MEASURES,
        *keep,
    )


def hourly_date(time: Column | str = "time") -> Column:
    return observation_date(parse_hour(time))


def daily_rollup(staged: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Ten raw aggregates per ``by`` keys and calendar date, duplicates counted.

    Rows whose time is null or not a valid wall-clock time form one group per
    site with a null date.  Aggregates skip nulls; an all-null group gives null.
    """
    return (
        staged.select(*by, hourly_date("time").alias("date"), *TRANSFORM_MEASURES)
        .groupBy(*by, "date")
        .agg(
            F.avg("temperature_2m").alias("temperature_2m"),
            F.max("temperature_2m").cast("double").alias("max_temperature"),
            F.min("temperature_2m").cast("double").alias("min_temperature"),
            F.avg("relative_humidity_2m").alias("relative_humidity_2m"),
            F.sum("precipitation").cast("double").alias("precipitation"),
            F.sum("sunshine_duration").cast("double").alias("sunshine_duration"),
            F.sum("direct_radiation").cast("double").alias("direct_radiation"),
            F.sum("diffuse_radiation").cast("double").alias("diffuse_radiation"),
            F.avg("soil_temperature_6cm").alias("soil_temperature_6cm"),
            F.avg("wind_speed_10m").alias("wind_speed_10m"),
        )
    )


def daily_features(
    daily: DataFrame,
    radiation_factor: float = RADIATION_FACTOR,
    precipitation_divisor: float = PRECIPITATION_DIVISOR,
    gdd_base: float = GDD_BASE,
    heat_threshold: float = HEAT_STRESS_THRESHOLD,
) -> DataFrame:
    """Unit conversion in place, then ``GDD`` and ``heat_stress``.

    Conversion happens after the daily sums, so later steps see converted
    values; the order (sum, then convert; ``/ 10``, not ``* 0.1``) is kept.
    """
    converted = daily.withColumns(
        {
            "direct_radiation": convert_radiation("direct_radiation", radiation_factor),
            "diffuse_radiation": convert_radiation("diffuse_radiation", radiation_factor),
            "precipitation": convert_precipitation("precipitation", precipitation_divisor),
        }
    )
    return converted.withColumns(
        {
            "GDD": growing_degree_days("max_temperature", "min_temperature", gdd_base),
            "heat_stress": heat_stress("temperature_2m", heat_threshold),
        }
    )


def with_calendar_keys(daily: DataFrame) -> DataFrame:
    """String ``month`` (unpadded) and ``year`` of ``date``; null date gives null."""
    return daily.withColumns({"month": calendar_month("date"), "year": calendar_year("date")})


def in_season(daily: DataFrame, first_month: int = 6, last_month: int = 11) -> DataFrame:
    """Days whose month lies in the season, compared as numbers; null date is dropped."""
    return daily.filter(F.month("date").between(first_month, last_month))


def monthly_rollup(daily: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Sums of GDD, precipitation, sunshine and direct radiation per year and month.

    Diffuse radiation is not included.  The null-date row forms its own group.
    """
    return daily.groupBy(*by, "year", "month").agg(*[F.sum(c).alias(c) for c in MONTHLY_SUMS])


def seasonal_totals(
    daily: DataFrame, by: Sequence[str] = ("site_id",), first_month: int = 6, last_month: int = 11
) -> DataFrame:
    """Season sums per year; a year with no in-season day has no row."""
    return (
        in_season(daily, first_month, last_month)
        .groupBy(*by, "year")
        .agg(*[F.sum(c).alias(c) for c in SEASONAL_SUMS])
    )


def yearly_rollup(daily: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Calendar-year day counts and sums of the converted daily values."""
    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy(*by, "year")
        .agg(
            F.count(F.lit(1)).alias("days"),
            *[F.sum(c).alias(c) for c in SEASONAL_SUMS],
        )
    )
