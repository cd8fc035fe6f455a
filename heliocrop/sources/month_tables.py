"""Lasting tables that merge new rows by precedence, one calendar month at a time.

A table is Parquet partitioned by ``month`` (the ``yyyy-MM`` of its rows' local
time).  ``merge_rows`` reads and replaces only the months that the new rows touch,
so a daily run over recent dates costs the same however long the archive grows.

For each key the row with the largest ``order`` stays, whichever of the rows came
first.  So new rows may be merged in any order, in any portions, and repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from heliocrop.session import stored

MONTH = "month_folder"


def read_rows(spark: SparkSession, path: str, schema: StructType, months: Sequence[str] | None = None) -> DataFrame:
    """The table's rows, or those of some months; none if nothing has been written yet."""
    full = StructType([f for f in schema.fields if f.name != MONTH] + [StructField(MONTH, StringType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], full)
    return rows if months is None else rows.filter(F.col(MONTH).isin(list(months)))


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key, the one with the largest values of ``order``."""
    largest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_place", F.row_number().over(largest)).filter("_place = 1").drop("_place")


def replace_months(rows: DataFrame, path: str) -> None:
    """Replaces the months present in ``rows``; each is written in files of a sensible size."""
    laid = rows.hint("rebalance", MONTH)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def merge_rows(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], time: str = "time") -> list[str]:
    """Merges ``rows`` into the table and returns the months it touched.

    ``time`` starts with the year and month and is not null.  The merged months are
    stored in the work folder before they replace the old ones, so an interrupted
    replacement can be repeated from there.  Months that the table doesn't have yet need
    no merging: the new rows are already one per key.
    """
    new = stored(first_rows(rows.withColumn(MONTH, F.substring(time, 1, 7)), keys, order), "new-rows")
    months = sorted(r[MONTH] for r in new.select(MONTH).distinct().collect())
    if months:
        old = read_rows(rows.sparkSession, path, new.schema, months)
        merged = new if old.isEmpty() else stored(first_rows(old.unionByName(new), keys, order), "merged-months")
        replace_months(merged, path)
    return months
