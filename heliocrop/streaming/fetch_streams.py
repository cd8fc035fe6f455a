"""Streams over the fetch log as responses are logged.

* ``start_payload_ingest``: each micro-batch judges its bodies once (the
  batch is persisted while it is split), writes the flattened hourly rows of
  accepted bodies and diverts rejected bodies, with their reason, to a
  quarantine output.  Both outputs are written per batch id, so a restarted
  query rewrites, never duplicates, the batch it replays.
* ``start_status_monitor``: responses per status code in one-hour tumbling
  windows of ``fetched_at`` (UTC hours), kept current in update mode.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from heliocrop.operators import payloads
from heliocrop.schemas import INGESTED_HOURLY
from heliocrop.streaming import changelog

QUARANTINE = StructType(
    [
        StructField("response_id", LongType()),
        StructField("request_id", LongType()),
        StructField("site_id", LongType()),
        StructField("year", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)
STATUS_COUNTS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("status", IntegerType()),
        StructField("responses", LongType()),
    ]
)


def start_payload_ingest(
    responses: DataFrame,
    hourly_output: str,
    quarantine_output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams accepted bodies as flat hourly rows; rejected ones go to quarantine."""

    def split(batch: DataFrame, batch_id: int) -> None:
        judged = payloads.accepted_only(batch).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changelog.write_batch(payloads.flatten_hourly(judged), hourly_output, batch_id)
            changelog.write_batch(payloads.rejected_payloads(judged), quarantine_output, batch_id)
        finally:
            judged.unpersist()

    return (
        responses.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(split)
        .trigger(**changelog.trigger_options(trigger))
        .start()
    )


def read_ingested(spark: SparkSession, hourly_output: str) -> DataFrame:
    rows = changelog.read_changelog(spark, hourly_output, INGESTED_HOURLY)
    return rows.drop(changelog.BATCH_COLUMN)


def read_quarantine(spark: SparkSession, quarantine_output: str) -> DataFrame:
    rows = changelog.read_changelog(spark, quarantine_output, QUARANTINE)
    return rows.drop(changelog.BATCH_COLUMN)


def start_status_monitor(
    responses: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streams response counts per one-hour window of fetch time and status."""
    counts = responses.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("responses")
    )
    return changelog.start_update_stream(counts, output, checkpoint, trigger)


def read_status_monitor(spark: SparkSession, output: str) -> DataFrame:
    rows = changelog.read_changelog(spark, output, STATUS_COUNTS)
    return changelog.current_rows(rows, ["window_start", "status"])
