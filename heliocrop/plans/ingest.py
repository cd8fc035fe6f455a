"""The extract and the refresh: logged bodies → archive, staging and published tables.

``extract_job`` is the whole extract as one Spark job: judge every logged
response, quarantine bad bodies with their reason, archive the accepted hourly
and daily rows by site-year (replacing earlier copies of that site-year), and
append them to the staging tables, duplicates kept.  Sink errors raise.

``refresh`` is the rerunnable whole job: the same ingest and archive, then the
daily, monthly and seasonal tables recomputed from the *archive* (one body per
site-year, the latest fetched), so running it twice gives the same tables.

Bodies are decoded once per job: ``judge_once`` stores the verdicts and decoded
arrays as columns in the shared work folder, and every branch (quarantine,
outcomes, archive, staging) reads the columns it needs there.  Within the archive step, the latest accepted
body of each site-year is chosen on response-level metadata (one small row per
response) and only those bodies are flattened.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocrop.operators import fetchlog, payloads
from heliocrop.plans import weather_tables as wt
from heliocrop.schemas import INGESTED_DAILY, INGESTED_HOURLY
from heliocrop.session import stored
from heliocrop.sources import archive, staging

#: Bodies whose rows one task sorts and writes: a year of hours takes about 5 MB of memory.
BODIES_PER_TASK = 16


class NoAcceptedBodyError(RuntimeError):
    """A refresh found no accepted body, so there is nothing to publish."""


def ingest_hourly(responses: DataFrame) -> DataFrame:
    """Flat typed hourly rows of every accepted body (one parse per body)."""
    return payloads.flatten_hourly(payloads.accepted_only(responses))


def ingest_daily_sun(responses: DataFrame) -> DataFrame:
    """Flat daily sun rows of every accepted body."""
    return payloads.flatten_daily(payloads.accepted_only(responses))


def rejected_payloads(responses: DataFrame) -> DataFrame:
    """Quarantine list: rejected status-200 responses with their first failing check."""
    return payloads.rejected_payloads(payloads.accepted_only(responses))


def judge_once(responses: DataFrame) -> DataFrame:
    """Judged responses with row counts, their decoded bodies stored as columns.

    Bodies compress well, so one task's share of a log can hold gigabytes of text;
    they are dealt out evenly before they are decoded.  The number of tasks is given,
    as adaptive execution would merge them again by their compressed size.
    """
    tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = responses.repartition(tasks, "response_id")
    judged = payloads.with_row_counts(payloads.judge(dealt)).drop("body")
    # For bodies that did not fit the layout, this field repeats the whole text.
    return stored(judged.withColumn("payload", F.col("payload").dropFields("_corrupt_record")), "judged-bodies")


def latest_accepted(judged: DataFrame) -> DataFrame:
    """Per site and payload year, the accepted response fetched last (ties: larger id).

    A conditional aggregate rather than a filter: a filter on ``accepted``
    would be pushed below the decoding projection and parse every body again.
    """
    accepted = F.col("accepted")
    order = F.when(accepted, F.struct(F.col("fetched_at"), F.col("response_id")))
    meta = judged.select(
        "site_id",
        payloads.payload_year(F.col("payload")).alias("year"),
        "response_id",
        "fetched_at",
        "accepted",
    )
    return (
        meta.groupBy("site_id", "year")
        .agg(F.max(order).alias("latest"))
        .filter(F.col("latest").isNotNull())
        .select("site_id", "year", "latest.*")
    )


def upserted_rows(
    judged: DataFrame, section: str, archived: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Rows of the latest accepted body of each site-year, for ``hourly`` or ``daily``.

    Site-years of which ``archived`` has a later ``archived_at`` are left out.

    Stored bodies compress so well that one split of them may hold thousands.  They are
    dealt out by their number, so that what a task holds doesn't grow with the log.
    """
    winners = latest_accepted(judged)
    if archived is not None:
        known = archived.select(*(F.col(c).alias(f"archived_{c}") for c in archive.SITE_YEAR), "archived_at")
        same = [F.col(c).eqNullSafe(F.col(f"archived_{c}")) for c in archive.SITE_YEAR]
        winners = winners.join(known, same, "left")
        winners = winners.filter("archived_at is null or fetched_at >= archived_at")
    chosen = judged.join(winners.select("response_id"), "response_id", "left_semi")
    tasks = max(1, math.ceil(judged.filter("accepted").count() / BODIES_PER_TASK))
    if section == "hourly":
        return payloads.flatten_hourly(chosen.repartition(tasks, "response_id"), carry=tuple(carry))
    return payloads.flatten_daily(chosen, carry=tuple(carry)).repartition(tasks, "response_id")


def update_archive(judged: DataFrame, section: str, path: str) -> str:
    """Archives each site-year's latest accepted body, unless the archive has a later one.

    Every archived row keeps its body's ``fetched_at``, so logs may be taken in
    in any order.
    """
    archived = archive.archived_at(judged.sparkSession, path)
    rows = upserted_rows(judged, section, archived, carry=("fetched_at",))
    return archive.write_archive(rows, path)


@dataclass(frozen=True)
class ExtractPaths:
    """Where one extract writes; every path is supplied by the caller."""

    quarantine: str
    hourly_archive: str
    daily_archive: str
    hourly_staging: str
    daily_staging: str


def extract_job(responses: DataFrame, paths: ExtractPaths) -> DataFrame:
    """Runs the whole extract over the logged responses; returns per-request outcomes.

    Writes, in order: the quarantine (overwritten), the two archives (dynamic
    overwrite of the site-years written) and the two staging tables (append).
    """
    judged = judge_once(responses)
    payloads.rejected_payloads(judged).write.mode("overwrite").parquet(paths.quarantine)
    update_archive(judged, "hourly", paths.hourly_archive)
    update_archive(judged, "daily", paths.daily_archive)
    hourly = payloads.flatten_hourly(judged, carry=("fetched_at",))
    daily = payloads.flatten_daily(judged, carry=("fetched_at",))
    staging.append_parquet(staging.staging_hourly_rows(hourly), paths.hourly_staging)
    staging.append_parquet(staging.staging_daily_rows(daily), paths.daily_staging)
    return fetchlog.request_outcomes(judged)


def append_accepted_hourly(responses: DataFrame, hourly_staging: str) -> str:
    """Appends the accepted hourly rows of logged responses to a staging table.

    Rows are matched to the staging layout by column name, ``loaded_at`` is
    the response's ``fetched_at``; nothing already staged is read, merged or
    rewritten, so the cost is that of the new rows only.
    """
    judged = payloads.accepted_only(responses)
    rows = payloads.flatten_hourly(judged, carry=("fetched_at",))
    return staging.append_parquet(staging.staging_hourly_rows(rows), hourly_staging)


def read_hourly_archive(spark: SparkSession, path: str) -> DataFrame:
    return archive.read_archive(spark, path, INGESTED_HOURLY)


def read_daily_archive(spark: SparkSession, path: str) -> DataFrame:
    return archive.read_archive(spark, path, INGESTED_DAILY)


@dataclass(frozen=True)
class RefreshPaths:
    """Where one refresh writes; every path is supplied by the caller."""

    quarantine: str
    hourly_archive: str
    daily_archive: str
    published: str


def refresh(
    responses: DataFrame,
    paths: RefreshPaths,
    by: Sequence[str] = ("site_id",),
    fmt: str = "parquet",
) -> dict[str, str]:
    """Ingest, archive by site-year, then recompute and republish the three tables.

    Raises ``NoAcceptedBodyError`` (before writing anything) when no body is
    accepted.  The indices use minimum and maximum over each site's archived
    days, recomputed on every run.
    """
    spark = responses.sparkSession
    judged = judge_once(responses)
    if judged.filter(F.col("accepted")).limit(1).count() == 0:
        raise NoAcceptedBodyError("no accepted archive body; nothing to publish")
    payloads.rejected_payloads(judged).write.mode("overwrite").parquet(paths.quarantine)
    update_archive(judged, "hourly", paths.hourly_archive)
    update_archive(judged, "daily", paths.daily_archive)
    hourly = read_hourly_archive(spark, paths.hourly_archive)
    return wt.publish_daily(wt.daily_indicator_table(hourly, by), paths.published, by, fmt)
