"""Data-quality audits of the append-only hourly staging table.

The staging table is re-appended by every load run, so hours repeat, some
are revised, some arrive late and some times are junk.  Each audit is an
aggregation written so that Spark can combine rows map-side: no distinct
counts over raw rows, no collected lists of rows.  Where a distinct count
is needed it is a two-level ``groupBy`` (key, then site), or a bitmask.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocrop.functions import observation_date, parse_hour, wall_clock_epoch_micros
from heliocrop.operators.merge import MERGE_PARTS
from heliocrop.schemas import HOURLY_MEASURES, HOURLY_UNIT_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000


def _valid(staged: DataFrame, *cols: str, by: Sequence[str] = ("site_id",)) -> DataFrame:
    observed = parse_hour("time")
    return staged.select(*by, *cols, observed.alias("observed_at")).filter(
        F.col("observed_at").isNotNull()
    )


def time_parse_quality(staged: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Rows per site whose time is valid, null, or non-null junk."""
    t = F.col("time")
    valid = parse_hour(t).isNotNull()
    return staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(t.isNull()).alias("null_rows"),
        F.count_if(t.isNotNull() & ~valid).alias("junk_rows"),
    )


def staging_duplicates(
    staged: DataFrame, measures: Sequence[str] = HOURLY_MEASURES, by: Sequence[str] = ("site_id",)
) -> DataFrame:
    """How often valid hours repeat per site, and how many repeats disagree.

    Three plain aggregations: rows per distinct version (site, hour and all
    measures, nulls grouping together, so two nulls are equal and a null
    differs from a value), versions per hour, hours per site.  The first one
    collapses exact copies map-side, which is most of a re-ingested site's
    rows.  Rows with an invalid time form one group per site that only keeps
    the site present.
    """
    valid_time = F.when(parse_hour("time").isNotNull(), F.col("time"))
    versions = (
        staged.select(*by, valid_time.alias("_time"), *measures)
        .groupBy(*by, "_time", *measures)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_hour = versions.groupBy(*by, "_time").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions")
    )
    n = F.col("_n")
    is_hour = F.col("_time").isNotNull()
    return per_hour.groupBy(*by).agg(
        F.count_if(is_hour).alias("hours"),
        F.count_if(is_hour & (n >= 2)).alias("duplicated_hours"),
        F.coalesce(F.sum(F.when(is_hour, n - 1)), F.lit(0)).cast("long").alias("extra_rows"),
        F.count_if(is_hour & (F.col("_versions") > 1)).alias("conflicting_hours"),
    )


def day_completeness(staged: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Rows and distinct hours per site and valid date; complete when all 24 hours exist.

    Distinct hours are counted with a 24-bit mask (``bit_or`` of ``1 << hour``),
    which is combined map-side like any sum.
    """
    rows = _valid(staged, by=by)
    mask = F.call_function("shiftleft", F.lit(1), F.hour("observed_at"))
    return (
        rows.groupBy(*by, observation_date("observed_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.bit_or(mask).alias("_mask"))
        .select(
            *by,
            "date",
            "rows",
            F.bit_count("_mask").cast("int").alias("hours"),
            (F.bit_count("_mask") == 24).alias("complete"),
        )
    )


def site_coverage(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered site: staged rows of any time, span and count of valid dates.

    Two-level aggregation (site and date, then site) counts distinct dates
    without a distinct aggregate; the site table is joined last, on one row
    per site.
    """
    per_day = staged.groupBy("site_id", observation_date(parse_hour("time")).alias("date")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_site = per_day.groupBy("site_id").agg(
        F.sum("_n").alias("_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("_days"),
    )
    return sites.select("site_id", "site_code").join(per_site, "site_id", "left").select(
        "site_id",
        "site_code",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
        "first_date",
        "last_date",
        F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("days"),
    )


def unit_label_audit(staged: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Distinct unit labels (sorted) and null-label counts per site and variable.

    Aggregates the 20 label columns per site first (small sets, combined
    map-side), then unpivots the aggregated row, never the raw rows.
    """
    variables = ["time"] + list(HOURLY_MEASURES)
    aggs = []
    for i, col in enumerate(HOURLY_UNIT_COLUMNS):
        aggs += [
            F.array_sort(F.collect_set(col)).alias(f"_l{i}"),
            F.count_if(F.col(col).isNull()).alias(f"_n{i}"),
        ]
    per_site = staged.groupBy(*by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(f"_l{i}").alias("labels"),
                F.col(f"_n{i}").alias("null_rows"),
            )
            for i, v in enumerate(variables)
        ]
    )
    return per_site.select(*by, F.inline(entries))


def late_arrivals(staged: DataFrame, late_hours: float = 72.0, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Rows per site loaded more than ``late_hours`` after their hour, and the worst delay.

    The delay is ``loaded_at`` minus the wall-clock time taken as UTC; rows
    with an invalid time have no delay and are not counted.  Every site of
    the staging table gets a row.
    """
    observed = parse_hour("time")
    delay = (F.unix_micros("loaded_at") - wall_clock_epoch_micros(observed)) / F.lit(
        float(_MICROS_PER_HOUR)
    )
    return staged.select(*by, delay.alias("_delay")).groupBy(*by).agg(
        F.count("_delay").alias("rows"),
        F.count_if(F.col("_delay") > late_hours).alias("late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )


def approx_distinct_hours(staged: DataFrame, rsd: float = 0.01, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct valid hours per site.

    The sketch is a fixed-size buffer per site, so heavy duplication costs no
    shuffle of distinct keys.
    """
    valid_time = F.when(parse_hour("time").isNotNull(), F.col("time"))
    return staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(valid_time, rsd).alias("approx_hours"),
    )


def site_year_completeness(staged: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Per site and calendar year: distinct valid hours against the hours of that year.

    Hours are counted per day with a 24-bit mask, then summed per year, so no
    distinct count over raw rows is needed; duplicates do not inflate the count.
    """
    observed = parse_hour("time")
    rows = staged.select(*by, observed.alias("observed_at")).filter(F.col("observed_at").isNotNull())
    mask = F.call_function("shiftleft", F.lit(1), F.hour("observed_at"))
    per_day = rows.groupBy(*by, observation_date("observed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(mask).alias("_mask")
    )
    per_year = per_day.groupBy(*by, F.year("date").alias("year")).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.bit_count("_mask")).cast("long").alias("hours"),
    )
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    calendar_hours = F.datediff(F.add_months(first, 12), first) * 24
    return per_year.select(
        *by,
        F.col("year").cast("int").alias("year"),
        "rows",
        "hours",
        calendar_hours.cast("long").alias("calendar_hours"),
        (calendar_hours - F.col("hours")).cast("long").alias("missing_hours"),
        (F.col("hours") == calendar_hours).alias("complete"),
    )


def archive_staging_reconciliation(
    archived: DataFrame, current: DataFrame, measures: Sequence[str] = HOURLY_MEASURES
) -> DataFrame:
    """Per site and year: hours archived, staged, in both, and in both but different.

    ``archived`` holds the archive's hourly rows, ``current`` one staged row
    per site and hour (the latest version).  An hour that occurs twice in the
    archive, as when clocks go back, counts once, with its largest values.  One
    full outer join on site and hour then compares both; rows whose time is not
    a valid hour are left out on both sides.  Two nulls are equal; a null and
    a value differ.
    """
    keys = ["site_id", "time"]
    # Dealt out first: the aggregate sorts its rows, and would sort whole input splits before the shuffle.
    hours = archived.filter(parse_hour("time").isNotNull()).select(*keys, *measures).repartition(MERGE_PARTS, *keys)
    once = hours.groupBy(*keys).agg(F.max(F.struct(*measures)).alias("_row"))
    a = once.select(*keys, *[F.col(f"_row.{m}").alias(f"_a_{m}") for m in measures], F.lit(True).alias("_in_a"))
    s = current.filter(parse_hour("time").isNotNull()).select(
        *keys, *[F.col(m).alias(f"_s_{m}") for m in measures], F.lit(True).alias("_in_s")
    )
    joined = a.join(s, keys, "full_outer")
    both = F.col("_in_a").isNotNull() & F.col("_in_s").isNotNull()
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(f"_a_{m}").eqNullSafe(F.col(f"_s_{m}"))
    return joined.groupBy("site_id", F.substring("time", 1, 4).alias("year")).agg(
        F.count_if(F.col("_in_a").isNotNull()).alias("archived_hours"),
        F.count_if(F.col("_in_s").isNotNull()).alias("staged_hours"),
        F.count_if(both).alias("both_hours"),
        F.count_if(both & differs).alias("differing_hours"),
    )
