"""Replaying the fetch log: per-request outcomes, retry waits, and what is left to fetch.

Pacing rules of the fetcher: up to five attempts per request; before retry
``k + 1`` it waits the backoff ``20 * 2^(k-1)`` seconds, or for a 429 answer
with a whole-number ``Retry-After`` the larger of that and the backoff.  No
wait follows the last attempt.  A 200 ends the request with a body; any other
status except 429 and a timeout (null status) gives up at once.

Every per-request figure is an ordinary aggregate over the request's attempts
(``max_by`` picks the last attempt), so one ``groupBy(request_id)`` with
map-side combining computes them; attempts are never collected into lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 5
BASE_BACKOFF_SECONDS = 20


def backoff_seconds(attempt: Column) -> Column:
    """Wait before the attempt after ``attempt``: 20, 40, 80, 160 … seconds."""
    return F.call_function(
        "shiftleft", F.lit(BASE_BACKOFF_SECONDS).cast("long"), (attempt - 1).cast("int")
    )


def retry_wait_seconds(status: Column, retry_after: Column, attempt: Column) -> Column:
    """Backoff, or for a 429 with a whole-number Retry-After the larger of the two."""
    backoff = backoff_seconds(attempt)
    header = F.when(retry_after.rlike(r"^[0-9]+$"), retry_after.try_cast("long"))
    return F.when((status == 429) & header.isNotNull(), F.greatest(header, backoff)).otherwise(backoff)


def _gave_up(last_attempt: Column, last_status: Column) -> Column:
    return (last_attempt >= MAX_ATTEMPTS) | (
        last_status.isNotNull() & (last_status != 429)
    )


def fetch_outcome(responses: DataFrame) -> DataFrame:
    """Per request: attempts, final status, result (body / gave_up / stopped), waits."""
    wait = retry_wait_seconds(F.col("status"), F.col("retry_after"), F.col("attempt"))
    per_request = responses.groupBy("request_id").agg(
        F.min("site_id").alias("site_id"),
        F.min("year").alias("year"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("attempt").alias("_last"),
        F.max_by("status", "attempt").alias("final_status"),
        F.max(F.col("status") == 200).alias("_any_body"),
        F.sum(wait).alias("_waits"),
        F.max_by(wait, "attempt").alias("_last_wait"),
    )
    result = (
        F.when(F.col("_any_body"), F.lit("body"))
        .when(_gave_up(F.col("_last"), F.col("final_status")), F.lit("gave_up"))
        .otherwise(F.lit("stopped"))
    )
    return per_request.select(
        "request_id",
        "site_id",
        "year",
        "attempts",
        "final_status",
        result.alias("result"),
        (F.col("_waits") - F.col("_last_wait")).cast("long").alias("wait_seconds"),
    )


def request_outcomes(counted: DataFrame) -> DataFrame:
    """Per request: accepted / rejected / failed / stopped, with reason and row counts.

    ``counted`` is the fetch log judged (``reason``, ``accepted``) and with
    ``hourly_rows`` and ``daily_rows`` per response; one ``groupBy`` over it
    gives every figure, with no join.
    """
    is_200 = F.col("status") == 200
    rejected = is_200 & F.col("reason").isNotNull()
    per_request = counted.groupBy("request_id").agg(
        F.min("site_id").alias("site_id"),
        F.min("year").alias("year"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("attempt").alias("_last"),
        F.max_by("status", "attempt").alias("_last_status"),
        F.max("accepted").alias("_accepted"),
        F.max(is_200).alias("_any_200"),
        F.min_by(F.col("reason"), F.when(rejected, F.col("attempt"))).alias("_reason"),
        F.sum(F.when(F.col("accepted"), F.col("hourly_rows"))).alias("_hourly"),
        F.sum(F.when(F.col("accepted"), F.col("daily_rows"))).alias("_daily"),
    )
    outcome = (
        F.when(F.col("_accepted"), F.lit("accepted"))
        .when(F.col("_any_200"), F.lit("rejected"))
        .when(_gave_up(F.col("_last"), F.col("_last_status")), F.lit("failed"))
        .otherwise(F.lit("stopped"))
    )
    return per_request.select(
        "request_id",
        "site_id",
        "year",
        "attempts",
        outcome.alias("outcome"),
        F.when(outcome == "rejected", F.col("_reason")).alias("reason"),
        F.coalesce(F.col("_hourly"), F.lit(0)).cast("long").alias("hourly_rows"),
        F.coalesce(F.col("_daily"), F.lit(0)).cast("long").alias("daily_rows"),
    )


def resume_requests(plan: DataFrame, judged: DataFrame) -> DataFrame:
    """Planned site-years still lacking an accepted body, with what was tried so far.

    ``plan`` holds ``site_id`` and ``year``; ``judged`` is the fetch log with
    ``accepted``.  Tries are aggregated per site-year first, so the join with
    the plan is one row per planned site-year on each side.
    """
    latest = F.struct(F.col("fetched_at"), F.col("response_id"))
    per_site_year = judged.groupBy("site_id", "year").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("accepted").alias("_done"),
        F.max_by("status", latest).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        plan.select("site_id", "year")
        .join(per_site_year, ["site_id", "year"], "left")
        .filter(F.col("_done").isNull() | ~F.col("_done"))
        .select(
            "site_id",
            "year",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            "last_status",
            "last_fetched_at",
        )
    )
