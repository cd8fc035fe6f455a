"""Indices against whole-table statistics, and the statistics themselves.

The minimum, maximum, mean and deviation behind each index are never
collected to the driver and pasted back as literals; they stay lazy:

* with ``by`` keys (one statistic row per site) they are window aggregates
  over ``Window.partitionBy(*by)``.  The daily table holds at most one row per
  site and day, so a site's partition is bounded by the calendar, not by the
  data volume, and plans that never read an index drop the window entirely;
* with no keys they are one aggregate row, cross-joined as a broadcast (its
  size is one row by construction).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.functions import min_max_scaled, safe_range, variability


def _with_statistics(df: DataFrame, by: Sequence[str], stats: dict[str, Column]) -> DataFrame:
    """Adds whole-group statistic columns: windowed per ``by`` key, or one broadcast row."""
    if by:
        w = Window.partitionBy(*by)
        return df.withColumns({name: agg.over(w) for name, agg in stats.items()})
    row = df.agg(*[agg.alias(name) for name, agg in stats.items()])
    return df.crossJoin(F.broadcast(row))


def with_daily_indices(daily: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """``soil_moisture_index`` and ``drought_index`` of a converted daily table.

    Both are (x − min) / range over all of the group's days, the null-date row
    included, and must be computed before any season filter.  The soil index
    uses soil *temperature*, as the published tables define it.
    """
    stats = {
        "_soil_min": F.min("soil_temperature_6cm"),
        "_soil_max": F.max("soil_temperature_6cm"),
        "_precip_min": F.min("precipitation"),
        "_precip_max": F.max("precipitation"),
    }
    return (
        _with_statistics(daily, by, stats)
        .withColumns(
            {
                "soil_moisture_index": min_max_scaled(
                    "soil_temperature_6cm", F.col("_soil_min"), F.col("_soil_max")
                ),
                "drought_index": min_max_scaled(
                    "precipitation", F.col("_precip_min"), F.col("_precip_max")
                ),
            }
        )
        .drop(*stats)
    )


def with_seasonal_indices(seasonal: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """``rainfall_variability`` and seasonal ``drought_index`` across the group's years.

    Variability is the sample standard deviation over the mean of seasonal
    precipitation when the mean is above 0, else 0 (null for one season with a
    positive mean).  The drought index is not a sum of the daily one.
    """
    stats = {
        "_p_mean": F.avg("precipitation"),
        "_p_std": F.stddev_samp("precipitation"),
        "_p_min": F.min("precipitation"),
        "_p_max": F.max("precipitation"),
    }
    return (
        _with_statistics(seasonal, by, stats)
        .withColumns(
            {
                "rainfall_variability": variability(F.col("_p_std"), F.col("_p_mean")),
                "drought_index": min_max_scaled("precipitation", F.col("_p_min"), F.col("_p_max")),
            }
        )
        .drop(*stats)
    )


def column_ranges(daily: DataFrame, seasonal: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Minimum, maximum and range behind the soil, daily drought and seasonal drought indices.

    One row per group of the daily table; a group with no seasonal row gets
    null seasonal bounds and a seasonal range of 1.
    """
    day_stats = daily.groupBy(*by).agg(
        F.min("soil_temperature_6cm").alias("soil_min"),
        F.max("soil_temperature_6cm").alias("soil_max"),
        F.min("precipitation").alias("precip_min"),
        F.max("precipitation").alias("precip_max"),
    )
    season_stats = seasonal.groupBy(*by).agg(
        F.min("precipitation").alias("season_precip_min"),
        F.max("precipitation").alias("season_precip_max"),
    )
    joined = day_stats.join(season_stats, list(by), "left") if by else day_stats.crossJoin(season_stats)
    return joined.select(
        *by,
        "soil_min",
        "soil_max",
        safe_range(F.col("soil_min"), F.col("soil_max")).alias("soil_range"),
        "precip_min",
        "precip_max",
        safe_range(F.col("precip_min"), F.col("precip_max")).alias("precip_range"),
        "season_precip_min",
        "season_precip_max",
        safe_range(F.col("season_precip_min"), F.col("season_precip_max")).alias("season_precip_range"),
    )


def column_moments(seasonal: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Season count, mean and sample deviation of seasonal precipitation, and variability."""
    return (
        seasonal.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("seasons"),
            F.avg("precipitation").alias("precip_mean"),
            F.stddev_samp("precipitation").alias("precip_stddev"),
        )
        .withColumn("rainfall_variability", variability(F.col("precip_stddev"), F.col("precip_mean")))
    )
