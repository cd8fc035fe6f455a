"""Append-only staging tables, in Parquet or in a database over JDBC.

The extract appends every accepted row, by column name, and never merges or
removes anything: a site-year fetched twice is staged twice.  Merging is the
job of ``heliocrop.operators.merge``.

The JDBC reader splits the table read into one partition per predicate (for
example one per year), so a large staging table is not read by one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocrop.schemas import STAGING_HOURLY, HOURLY_MEASURES, HOURLY_UNIT_COLUMNS


def staging_hourly_rows(ingested_hourly: DataFrame, loaded_at: str = "fetched_at") -> DataFrame:
    """Ingested hourly rows in the staging layout, ``loaded_at`` taken from ``loaded_at``."""
    return ingested_hourly.select(
        "site_id",
        "time",
        *HOURLY_MEASURES,
        *HOURLY_UNIT_COLUMNS,
        F.col(loaded_at).alias("loaded_at"),
    )


def staging_daily_rows(ingested_daily: DataFrame, loaded_at: str = "fetched_at") -> DataFrame:
    return ingested_daily.select(
        "site_id",
        "time",
        "sunrise",
        "sunset",
        "daylight_duration",
        "Time_Units",
        "sunrise_unit",
        "sunset_unit",
        "daylight_duration_unit",
        F.col(loaded_at).alias("loaded_at"),
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept, missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def append_parquet(rows: DataFrame, path: str) -> str:
    """Appends rows to a Parquet staging table, creating it when absent."""
    rows.write.mode("append").parquet(path)
    return path


def append_jdbc(rows: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Appends rows to a database table, creating it when absent; errors are raised."""
    rows.write.jdbc(url, table, mode="append", properties=dict(properties))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Reads a whole staging table; a missing table raises."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def year_predicates(first_year: int, last_year: int, column: str = "time") -> list[str]:
    """One ``WHERE`` clause per year of text times, for a parallel JDBC read.

    Rows whose time matches no year (junk, null) get a final catch-all clause,
    so the predicates still cover the whole table.
    """
    clauses = [f"{column} LIKE '{y:04d}-%'" for y in range(first_year, last_year + 1)]
    covered = " OR ".join(clauses)
    return clauses + [f"{column} IS NULL OR NOT ({covered})"]


STAGING_HOURLY_COLUMNS = tuple(STAGING_HOURLY.fieldNames())
