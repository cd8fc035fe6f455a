"""Merging the append-only staging tables into one current row per key.

Batch merges use a ``row_number() = 1`` window over rows that were dealt out by
key first, so that no task sorts all the wide rows of its part of the input.
Streaming aggregations, where windows are not available, use ``min`` over a row
struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocrop.functions import parse_day, parse_hour

#: Parts that staged rows are dealt out to.  Up to 200, Spark writes rows straight to one file per part;
#: beyond that (``spark.shuffle.sort.bypassMergeThreshold``) each task first gathers its rows in memory.
MERGE_PARTS = 200


def _one_by_key(df: DataFrame, keys: Sequence[str], order: str, best: Column, keep: Sequence[str] | None) -> DataFrame:
    """One row per key, the first by ``best``.

    Rows that tie on ``order`` are ordered by their other columns, so reruns pick
    the same row; those comparisons only run on ties.
    """
    cols = [c for c in (keep or df.columns) if c not in keys]
    rest = [F.col(c).asc_nulls_first() for c in cols if c != order]
    w = Window.partitionBy(*keys).orderBy(best, *rest)
    return (
        df.select(*keys, *cols)
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: str = "loaded_at", keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the one with the largest ``order``.

    Every version is sent to its key's part unsorted, and only there are rows
    sorted: a task's memory follows the size of one part, not that of an input split.
    """
    dealt = df.repartition(MERGE_PARTS, *keys)
    return _one_by_key(dealt, keys, order, F.col(order).desc_nulls_last(), keep)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: str = "loaded_at", keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the one with the smallest ``order``, the row that ``earliest_by_key`` picks.

    For newly arrived rows, which seldom repeat a key: they are dealt out first, so
    that they are sorted once.
    """
    return _one_by_key(df.repartition(*keys), keys, order, F.col(order).asc_nulls_first(), keep)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order: str = "loaded_at", keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the one with the smallest ``order``, as one aggregate.

    ``min(struct(order, row))`` is usable in a streaming aggregation, where
    windows are not, and keeps each key's row once in the state; ties resolve
    on the row's own values (ascending, nulls first).
    """
    cols = [c for c in (keep or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(F.col(order).alias("_order"), packed.alias("_row"))).alias("_first"))
        .select(*keys, *[F.col(f"_first._row.{c}").alias(c) for c in cols])
    )


def upsert_staged_hours(staged: DataFrame) -> DataFrame:
    """One current row per site and valid hour, the latest ``loaded_at`` winning.

    Rows with a null or invalid time are left out; columns are copied as they
    are, in the staging table's order.
    """
    valid = staged.filter(parse_hour("time").isNotNull())
    merged = latest_by_key(valid, ["site_id", "time"])
    return merged.select(*staged.columns)


def current_daily_sun(staged_sun: DataFrame) -> DataFrame:
    """Typed daily sun rows: one per site and valid date, the latest ``loaded_at`` winning.

    ``date`` is the ``yyyy-MM-dd`` time as a date; sunrise and sunset become
    wall-clock ``timestamp_ntz`` values (null when not a valid date-time).
    """
    dated = staged_sun.select(
        "site_id",
        parse_day("time").alias("date"),
        "sunrise",
        "sunset",
        "daylight_duration",
        "loaded_at",
    ).filter(F.col("date").isNotNull())
    latest = latest_by_key(dated, ["site_id", "date"])
    return latest.select(
        "site_id",
        "date",
        parse_hour("sunrise").alias("sunrise"),
        parse_hour("sunset").alias("sunset"),
        "daylight_duration",
        "loaded_at",
    )
