"""Session settings and shared storage locations.

Jobs read the storage root for checkpoints, stream state and exported text
from the session's ``spark.checkpoint.dir``: on a cluster that names a shared
folder every executor can reach. Nothing here falls back to a machine-local
folder; callers that run without the setting (tests, a laptop) set it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC rendering of wall times,
# adaptive execution for partition coalescing and skewed joins, and Arrow
# for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not invent a local folder
    that executors on other machines could not see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def shuffle_width(spark: SparkSession) -> int:
    """Parallelism hint: the larger of shuffle partitions and default parallelism."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        par = spark.sparkContext.defaultParallelism
    except Exception:
        par = 1
    return max(parts, par, 1)
