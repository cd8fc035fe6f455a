"""Estimates of missing hours from the sites around.

Near sites are found on a grid of cubes around points of the unit sphere: two
sites at most a cube's side apart lie in the same cube or in adjacent ones.  The
search starts with small cubes and goes on with larger ones only for sites that
still lack neighbours, so dense regions are not compared whole.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sin

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.operators.series import SERIES_MEASURES
from heliocrop.session import stored

EARTH_RADIUS_KM = 6371.0
#: Each search looks this many times as far as the one before.
_WIDER = 4
_SEARCHES = 3


def _positions(sites: DataFrame) -> DataFrame:
    """Site ids with their coordinates in radians and as a point of the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = sites.filter("latitude is not null and longitude is not null")
    return placed.select("site_id", lat.alias("lat"), lon.alias("lon"), *(c.alias(n) for n, c in point.items()))


def _within(sites: DataFrame, others: DataFrame, km: float, most: int) -> DataFrame:
    """The nearest ``most`` of ``others`` at most ``km`` from each of ``sites``."""
    side = 2 * sin(km / EARTH_RADIUS_KM / 2)
    cube = [F.floor(F.col(c) / side) for c in "xyz"]
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cube, step, "abc")]) for step in product((-1, 0, 1), repeat=3)])
    here = sites.select("site_id", "lat", "lon", F.explode(around).alias("cube"))
    there = others.select(
        F.col("site_id").alias("near_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.struct(*[c.alias(n) for c, n in zip(cube, "abc")]).alias("cube"),
    )
    haversine = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lon2") - F.col("lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    pairs = here.join(there, "cube").filter("site_id != near_id").select("site_id", "near_id", distance.alias("km"))
    nearest = Window.partitionBy("site_id").orderBy("km", "near_id")
    return pairs.filter(F.col("km") <= km).withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= most)


def nearest_sites(sites: DataFrame, most: int = 8, max_km: float = 1000.0) -> DataFrame:
    """Per ``site_id`` its nearest other sites ``near_id`` with their great-circle distance in ``km``.

    Of equally distant ones, those with smaller ids come first.  Of sites at one
    position, only the first few can be among anyone's nearest, so no more are compared.
    """
    left = _positions(sites)
    position = Window.partitionBy("lat", "lon").orderBy("site_id")
    others = left.withColumn("place", F.row_number().over(position)).filter(F.col("place") <= most + 1).drop("place")
    found = []
    for search in reversed(range(_SEARCHES)):
        near = stored(_within(left, others, max_km / _WIDER**search, most), "near-sites")
        if search:
            complete = near.filter(F.col("place") == most).select("site_id")
            near = near.join(complete, "site_id", "left_semi")
            left = left.join(complete, "site_id", "left_anti")
        found.append(near)
    return reduce(DataFrame.union, found).select("site_id", "near_id", "km")


def estimate_missing(series: DataFrame, sites: DataFrame, most: int = 8, max_km: float = 1000.0) -> DataFrame:
    """One row per site, hour and measure that ``series`` lacks, estimated from the near sites' values.

    ``estimate`` is their mean at the same wall-clock hour, weighted by the inverse
    square of the distance (of 1 km at least), and ``near_values`` their number.
    Estimates are null where no near site has a value, and never feed each other.
    """
    series = stored(series.select("site_id", "observed_at", *SERIES_MEASURES), "hourly-series")
    present = series.select("site_id").distinct()
    near = nearest_sites(sites.join(present, "site_id", "left_semi"), most, max_km)
    near = near.select("site_id", "near_id", (1 / F.pow(F.greatest("km", F.lit(1.0)), 2)).alias("weight"))

    lacking = F.filter(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in SERIES_MEASURES]), lambda m: m.isNotNull())
    holes = series.select("site_id", "observed_at", lacking.alias("lacking")).filter(F.size("lacking") > 0)
    values = series.withColumnRenamed("site_id", "near_id")
    pairs = holes.join(near, "site_id", "left").join(values, ["near_id", "observed_at"], "left")
    totals = []
    for m in SERIES_MEASURES:
        weight = F.when(F.col(m).isNotNull(), F.col("weight"))
        mean = F.sum(weight * F.col(m)) / F.sum(weight)
        totals.append(F.struct(F.lit(m).alias("measure"), mean.alias("estimate"), F.count(m).cast("int").alias("near_values")).alias(m))
    found = pairs.groupBy("site_id", "observed_at", "lacking").agg(*totals)
    wanted = F.filter(F.array(*SERIES_MEASURES), lambda t: F.array_contains("lacking", t["measure"]))
    return found.select("site_id", "observed_at", F.inline(wanted))
