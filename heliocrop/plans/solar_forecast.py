"""Next-day forecasts of a site's total solar radiation from the days before.

The model is a linear regression on recent days, the same for all sites.  Spark
sums up the products that least squares needs, one row whatever the number of
days, and the few weights that follow from it are saved as a table.  A later run
forecasts from that table without learning again.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("always", "yesterday", "last_week", "last_month")


def with_features(days: DataFrame) -> DataFrame:
    """Each day with the day before it: site, date, ``actual`` and what was known the evening before.

    ``days`` has one row per ``site_id`` and ``date``.  Features are means over calendar days, so missing
    days shift nothing.
    """
    known = days.filter("date is not null and total_solar_radiation is not null")
    known = known.select("site_id", "date", F.col("total_solar_radiation").alias("actual"), F.unix_date("date").alias("day"))

    def before(count: int):
        return F.avg("actual").over(Window.partitionBy("site_id").orderBy("day").rangeBetween(-count, -1))

    features = {"always": F.lit(1.0), "yesterday": before(1), "last_week": before(7), "last_month": before(30)}
    return known.withColumns(features).filter("yesterday is not null").drop("day")


def first_forecast_date(days: DataFrame, count: int = 90) -> date | None:
    """The first of the last ``count`` calendar dates up to the latest day of all sites; None without any day."""
    latest = days.filter("total_solar_radiation is not null").agg(F.max("date")).first()[0]
    return latest and latest - timedelta(days=count - 1)


def train(days: DataFrame, path: str) -> DataFrame:
    """Learns the weights of the features from ``days``, saves them at ``path`` and returns them.

    Without enough days, the forecast is the day before.
    """
    rows = with_features(days)
    names = [*FEATURES, "actual"]
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = np.zeros((len(names), len(names)))
    sums[np.triu_indices(len(names))] = [x or 0.0 for x in rows.agg(*products).first()]
    sums += np.triu(sums, 1).T
    weights = np.array([float(f == "yesterday") for f in FEATURES])
    if np.linalg.matrix_rank(sums[:-1, :-1]) == len(FEATURES):
        weights = np.linalg.solve(sums[:-1, :-1], sums[:-1, -1])
    spark = days.sparkSession
    model = spark.createDataFrame(list(zip(FEATURES, weights.tolist(), strict=True)), "feature string, weight double")
    model.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast(days: DataFrame, model: DataFrame, first: date | None) -> DataFrame:
    """Per site and date from ``first`` on that has the day before: the ``actual`` value and its ``forecast``."""
    weights = {r["feature"]: r["weight"] for r in model.collect()}
    value = sum((F.col(f) * weights[f] for f in FEATURES), F.lit(0.0))
    rows = with_features(days).filter(F.col("date") >= F.lit(first).cast("date"))
    return rows.select("site_id", "date", "actual", F.greatest(value, F.lit(0.0)).alias("forecast"))
