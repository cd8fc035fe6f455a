"""What is usual for a site and calendar month, and staged values far outside it.

A profile is one quantile sketch per site, calendar month and measure.  Sketches
merge, so a lasting profile takes up later rows without reading earlier ones.
With ``SKETCH_SIZE``, quartiles are off by less than 0.3 % of a group's rows in 99
of 100 cases, and exact in small groups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.functions import parse_hour
from heliocrop.session import stored

PROFILED = ("temperature_2m", "relative_humidity_2m", "soil_temperature_6cm", "wind_speed_10m")
SKETCH_SIZE = 1000
#: Quartile distances beyond the quartiles from which a value is unusual.
FENCE = 1.5


def _by_month(staged: DataFrame) -> DataFrame:
    rows = staged.select("site_id", "time", *(F.col(m).cast("double").alias(m) for m in PROFILED))
    return rows.withColumn("month", F.month(parse_hour("time"))).filter("month is not null")


def update_profiles(staged: DataFrame, path: str) -> DataFrame:
    """Adds staged rows to the profiles at ``path`` and returns them; every row counts, repeated ones too."""
    spark = staged.sparkSession
    new = _by_month(staged).groupBy("site_id", "month").agg(
        *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in PROFILED)
    )
    try:
        old = spark.read.schema(new.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        both = old.unionByName(new).groupBy("site_id", "month")
        new = both.agg(*(F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in PROFILED))
    # Stored first, as the table is read while its next version is made.
    stored(new, "profiles").write.mode("overwrite").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def quartiles(profiles: DataFrame) -> DataFrame:
    """Per site and month, a struct ``p25`` and ``p75`` for each measure; null without any value."""

    def pair(m: str):
        at = lambda share: F.kll_sketch_get_quantile_double(m, F.lit(share))
        return F.when(F.kll_sketch_get_n_double(m) > 0, F.struct(at(0.25).alias("p25"), at(0.75).alias("p75")))

    return profiles.select("site_id", "month", *(pair(m).alias(f"{m}_usual") for m in PROFILED))


def unusual_values(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct staged values more than ``FENCE`` quartile distances outside the quartiles of their group."""

    def flagged(m: str):
        usual = F.col(f"{m}_usual")
        reach = FENCE * (usual["p75"] - usual["p25"])
        outside = (F.col(m) < usual["p25"] - reach) | (F.col(m) > usual["p75"] + reach)
        return F.when(outside, F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), usual["p25"].alias("p25"), usual["p75"].alias("p75")))

    rows = _by_month(staged).join(quartiles(profiles), ["site_id", "month"])
    found = F.filter(F.array(*map(flagged, PROFILED)), lambda f: f.isNotNull())
    found = rows.select("site_id", "time", "month", F.inline(found)).distinct()
    return found.select("site_id", "time", "measure", "value", "month", "p25", "p75")
