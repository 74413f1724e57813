"""Spark session settings the jobs are written for.

The jobs do not depend on the session time zone (days are computed from
epoch numbers), but UTC keeps displayed timestamps aligned with the data.
Adaptive execution is relied on for runtime broadcast of small dimension
sides, partition coalescing and splitting of skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Stream state (fact ids, per-device buffers, open windows) lives in RocksDB
    # on local disk, checkpointed with the query, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "learnflow", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming jobs keep their offsets and state below it. Raises when the
    session names none: a machine-local fallback would not survive the loss
    of an executor or the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for stream checkpoints")
    return root.rstrip("/")
