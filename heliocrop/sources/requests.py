"""Request planning: one archive request per site and calendar year.

The plan is built on the executors from the ``sites`` table: ``sequence``
expands each site's year range and ``explode`` turns it into rows, so a site
table of any size plans in parallel.  The variable lists come from the
``weather_variables`` table, which is fixed and tiny (one row per variable),
and are joined in as one broadcast row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://archive.invalid/v1/archive"


def _coordinate(c: Column) -> Column:
    """Degrees with exactly four decimals, leading minus when negative, no grouping."""
    return F.format_string("%.4f", c)


def _timezone_param(tz: Column) -> Column:
    return F.replace(F.replace(tz, F.lit("/"), F.lit("%2F")), F.lit("+"), F.lit("%2B"))


def variable_lists(variables: DataFrame) -> DataFrame:
    """One row: the hourly and the daily variable names, comma-joined in position order."""

    def joined(section: str) -> Column:
        ordered = F.array_sort(
            F.collect_list(F.when(F.col("section") == section, F.struct("position", "variable")))
        )
        return F.array_join(F.transform(ordered, lambda s: s["variable"]), ",")

    return variables.agg(joined("hourly").alias("_hourly"), joined("daily").alias("_daily"))


def _request_url(base_url: str, start: Column, end: Column) -> Column:
    """The request address for a site's row that was joined with ``variable_lists``."""
    return F.concat(
        F.lit(base_url),
        F.lit("?latitude="),
        _coordinate(F.col("latitude")),
        F.lit("&longitude="),
        _coordinate(F.col("longitude")),
        F.lit("&start_date="),
        start,
        F.lit("&end_date="),
        end,
        F.lit("&hourly="),
        F.col("_hourly"),
        F.lit("&daily="),
        F.col("_daily"),
        F.lit("&timezone="),
        _timezone_param(F.col("timezone")),
    )


def request_plan(sites: DataFrame, variables: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per site and year from ``first_year`` to ``last_year``: dates and the request URL.

    A site with ``first_year > last_year`` has nothing to request and no row.
    """
    years = sites.filter(F.col("first_year") <= F.col("last_year")).select(
        "site_id",
        "latitude",
        "longitude",
        "timezone",
        F.explode(F.sequence(F.col("first_year"), F.col("last_year"))).alias("year"),
    )
    start = F.format_string("%04d-01-01", F.col("year"))
    end = F.format_string("%04d-12-31", F.col("year"))
    return years.crossJoin(F.broadcast(variable_lists(variables))).select(
        "site_id",
        F.col("year").cast("int").alias("year"),
        start.alias("start_date"),
        end.alias("end_date"),
        _request_url(base_url, start, end).alias("url"),
    )


def missing_days_plan(
    sites: DataFrame, variables: DataFrame, staged_days: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """One repair request per site and unbroken run of planned days that lack staged hours.

    ``staged_days`` has ``site_id``, ``date``, ``hours`` and ``complete``; days
    that it lacks have no hours.  A run may cross a year's end.
    """
    first, last = (F.make_date(F.col(y), F.lit(m), F.lit(d)) for y, m, d in (("first_year", 1, 1), ("last_year", 12, 31)))
    planned = sites.filter("first_year <= last_year").select("site_id", F.explode(F.sequence(first, last)).alias("date"))
    known = planned.join(staged_days.select("site_id", "date", "hours", "complete"), ["site_id", "date"], "left")
    missing = known.filter(~F.coalesce("complete", F.lit(False)))
    # Consecutive days lie equally far from their place in the site's list.
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    runs = missing.withColumn("_run", F.date_sub("date", place)).groupBy("site_id", "_run").agg(
        F.min("date").cast("string").alias("start_date"),
        F.max("date").cast("string").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.sum(24 - F.coalesce("hours", F.lit(0))).alias("missing_hours"),
    )
    url = _request_url(base_url, F.col("start_date"), F.col("end_date"))
    requests = runs.join(sites.select("site_id", "latitude", "longitude", "timezone"), "site_id")
    return requests.crossJoin(F.broadcast(variable_lists(variables))).select(
        "site_id", "start_date", "end_date", "days", "missing_hours", url.alias("url")
    )
