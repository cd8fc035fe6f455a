"""Session settings and the shared work folder.

Jobs that must write intermediate tables (archives, staging tables, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only when that
setting is absent and the master is local is a fresh local folder created
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (per-key aggregates, first arrivals) lives in RocksDB, off
    # the JVM heap, with changelog checkpointing so each commit writes only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: Session setting that names the folder for lasting results.
TARGET_SETTING = "spark.heliocrop.target"


def build_session(
    master: str | None = None,
    app_name: str = "heliocrop",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the UTC session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; creates and registers a local one if none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="heliocrop-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def target_path(spark: SparkSession, name: str) -> str:
    """Where a job leaves lasting results: under ``spark.heliocrop.target`` if that is set.

    Runs with one target continue from and replace each other's results; without
    it, every run has a new folder.
    """
    target = spark.conf.get(TARGET_SETTING, None)
    return f"{target.rstrip('/')}/{name}" if target else work_path(spark, name)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder of the shared work folder and reads it back.

    What follows reads only the columns it needs, and restarts from there if executors are lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
