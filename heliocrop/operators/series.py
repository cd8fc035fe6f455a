"""Complete hourly series per site: no repeats, no holes, short gaps interpolated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.functions import parse_hour, wall_clock_epoch_micros

#: Measures that change steadily, so that a short gap lies on a straight line.
INTERPOLATED = (
    "temperature_2m", "relative_humidity_2m", "soil_temperature_6cm", "wind_speed_10m", "direct_radiation", "diffuse_radiation",
)
#: Amounts per hour, which a neighbouring hour says nothing about.
NEVER_FILLED = ("precipitation", "sunshine_duration")
SERIES_MEASURES = INTERPOLATED + NEVER_FILLED

_MICROS_PER_HOUR = 3_600_000_000


def latest_full_hours(staged: DataFrame) -> DataFrame:
    """One row per site and full hour from the rows loaded last, with the hour's number since 1970 as ``hour``.

    If several were loaded at the same instant, each measure is the largest of them.
    Rows with an invalid time or one within an hour are left out.
    """
    micros = wall_clock_epoch_micros(parse_hour("time"))
    rows = staged.select(
        "site_id", micros.alias("micros"), "loaded_at", *(F.col(m).cast("double").alias(m) for m in SERIES_MEASURES)
    ).filter(F.col("micros") % _MICROS_PER_HOUR == 0)
    hour = F.floor(F.col("micros") / _MICROS_PER_HOUR)
    last = Window.partitionBy("site_id", "hour").orderBy(F.col("loaded_at").desc())
    rows = rows.withColumn("hour", hour).withColumn("place", F.rank().over(last)).filter("place = 1")
    return rows.groupBy("site_id", "hour").agg(*(F.max(m).alias(m) for m in SERIES_MEASURES))


def wall_clock(hour: Column) -> Column:
    """The wall-clock time of an hour's number since 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))


def filled_series(staged: DataFrame, max_gap: int = 6) -> DataFrame:
    """Every hour of each site from its first to its last, with ``filled``, the number of interpolated measures.

    A missing value lies on the line between the nearest earlier and later values,
    if these are at most ``max_gap`` hours apart.  Both are found on the rows that
    exist; each row then stands for itself and for the absent hours after it, so no
    table of all hours is joined.  What one task sorts is one site's hours.
    """
    by_hour = Window.partitionBy("site_id").orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, 0)
    # The rows after this one, as those before it in reverse order: Spark then keeps a running value.
    later = Window.partitionBy("site_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    known = {m: F.when(F.col(m).isNotNull(), F.struct("hour", F.col(m).alias("value"))) for m in INTERPOLATED}
    rows = latest_full_hours(staged).select(
        "site_id",
        "hour",
        *NEVER_FILLED,
        F.lead("hour").over(by_hour).alias("next_hour"),
        *(F.last(known[m], ignorenulls=True).over(so_far).alias(f"{m}_before") for m in INTERPOLATED),
        *(F.last(known[m], ignorenulls=True).over(later).alias(f"{m}_after") for m in INTERPOLATED),
    )
    at = F.col("at")
    rows = rows.withColumn("at", F.explode(F.sequence("hour", F.coalesce(F.col("next_hour") - 1, "hour"))))

    def interpolated(m: str) -> Column:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        gap = after["hour"] - before["hour"]
        line = before["value"] + (after["value"] - before["value"]) * (at - before["hour"]) / gap
        return F.when(before["hour"] == at, before["value"]).when(gap <= max_gap, line)

    was_filled = [
        F.when((F.col(f"{m}_before")["hour"] < at) & F.col(m).isNotNull(), 1).otherwise(0) for m in INTERPOLATED
    ]
    return rows.withColumns({m: interpolated(m) for m in INTERPOLATED}).select(
        "site_id",
        wall_clock(at).alias("observed_at"),
        *INTERPOLATED,
        *(F.when(at == F.col("hour"), F.col(m)).alias(m) for m in NEVER_FILLED),
        sum(was_filled, F.lit(0)).alias("filled"),
    )
