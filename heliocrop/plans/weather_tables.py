"""The transform: staged hourly rows → daily, monthly and seasonal indicator tables.

Plan shape (per site, ``by=("site_id",)``):

1. ``groupBy(site_id, date)`` over the hourly rows (partial aggregation, one
   shuffle on both keys, so a heavily duplicated site spreads over reducers);
2. unit conversion, GDD and heat stress (projections, no shuffle);
3. soil and drought indices as window aggregates over ``partitionBy(site_id)``
   (one shuffle of the daily table, at most one row per site and day);
4. monthly and seasonal ``groupBy(site_id, ...)`` over that daily table, each a
   partial aggregation whose shuffle carries at most one row per site-month (or
   site-year) per task, and the seasonal indices over ``partitionBy(site_id)``.

Catalyst drops step 3 from plans that do not use the indices (the monthly
table), and pushes the season filter below the daily aggregate.  The daily
table feeds three outputs; ``transform_job`` checkpoints it once to the shared
checkpoint folder so the hourly rows are scanned and aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliocrop.functions import radiation_efficiency, total_solar_radiation
from heliocrop.operators.indices import with_daily_indices, with_seasonal_indices
from heliocrop.operators.rollups import (
    daily_features,
    daily_rollup,
    monthly_rollup,
    seasonal_totals,
    with_calendar_keys,
)
from heliocrop.schemas import DAILY_INDICATOR_COLUMNS
from heliocrop.session import checkpoint_root
from heliocrop.sources.publish import publish_as, publish_tables

#: Warehouse names of the daily, monthly and seasonal tables.
TABLE_NAMES = ("Daily_WeatherData", "Monthly_WeatherData", "Seasonal_WeatherData")

SEASONAL_COLUMNS: tuple[str, ...] = (
    "year",
    "GDD",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "rainfall_variability",
    "drought_index",
)
MONTHLY_COLUMNS: tuple[str, ...] = (
    "year",
    "month",
    "GDD",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
)


def daily_indicator_table(staged_hourly: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """The 19-column daily indicator table (plus ``by`` keys first)."""
    return indicators(daily_rollup(staged_hourly, by), by)


def indicators(rolled: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """The daily indicator table from raw daily aggregates."""
    daily = daily_features(rolled)
    daily = with_daily_indices(daily, by)
    daily = daily.withColumns(
        {
            "total_solar_radiation": total_solar_radiation("direct_radiation", "diffuse_radiation"),
        }
    )
    daily = daily.withColumn(
        "radiation_efficiency", radiation_efficiency("total_solar_radiation", "sunshine_duration")
    )
    return with_calendar_keys(daily).select(*by, *DAILY_INDICATOR_COLUMNS)


def monthly_table(daily: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    return monthly_rollup(daily, by).select(*by, *MONTHLY_COLUMNS)


def seasonal_table(daily: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    return with_seasonal_indices(seasonal_totals(daily, by), by).select(*by, *SEASONAL_COLUMNS)


def weather_tables(
    staged_hourly: DataFrame, by: Sequence[str] = ("site_id",)
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily, monthly and seasonal tables, lazily, sharing one daily plan."""
    daily = daily_indicator_table(staged_hourly, by)
    return daily, monthly_table(daily, by), seasonal_table(daily, by)


def publish_named(
    staged_hourly: DataFrame,
    folder: str,
    names: Sequence[str] = TABLE_NAMES,
    by: Sequence[str] = ("site_id",),
    fmt: str = "parquet",
) -> Sequence[str]:
    """Publishes the three tables under warehouse names, each replacing its last version.

    The monthly and seasonal tables are derived from the published daily one.
    """
    daily_name, monthly_name, seasonal_name = names
    daily = publish_as(daily_indicator_table(staged_hourly, by), daily_name, folder, fmt)
    publish_as(monthly_table(daily, by), monthly_name, folder, fmt)
    publish_as(seasonal_table(daily, by), seasonal_name, folder, fmt)
    return names


def publish_daily(
    daily: DataFrame,
    target: str,
    by: Sequence[str] = ("site_id",),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """Publishes a daily indicator table with its monthly and seasonal tables, each replacing its last version.

    The daily table is checkpointed (reliably, to the shared checkpoint folder)
    before the monthly and seasonal tables are derived from it, so all three
    published tables come from one consistent read of the rows below it.
    """
    checkpoint_root(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    tables = {"daily": daily, "monthly": monthly_table(daily, by), "seasonal": seasonal_table(daily, by)}
    return publish_tables(tables, target, fmt, options)


def transform_job(
    staged_hourly: DataFrame,
    target: str,
    by: Sequence[str] = ("site_id",),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """Computes and publishes the three tables from staged hourly rows."""
    return publish_daily(daily_indicator_table(staged_hourly, by), target, by, fmt, options)
