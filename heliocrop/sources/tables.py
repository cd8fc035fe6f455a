"""Readers for the staged and logged tables stored as Parquet.

A data folder holds one Parquet dataset per table, named after the table:
``sites``, ``weather_variables``, ``hourly_obs`` (hourly staging),
``daily_sun`` (daily staging), and the fetch logs of whole years
(``archive_responses``), of 14-day windows (``window_responses``) and of the whole
plan (``plan_responses``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

TABLES = ("sites", "weather_variables", "hourly_obs", "daily_sun", "archive_responses", "window_responses", "plan_responses")


class MissingTableError(RuntimeError):
    """A required input table does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one table; a missing table raises ``MissingTableError``."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"table {name!r} not found at {path}") from exc
