"""Session construction and shared output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "spindle",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock.

    On a cluster leave ``master`` as None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach; that setting is
    used as is. Only a local session without the setting gets its own
    fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="spindle-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, kept in the shared checkpoint folder, so that a job
    can both write and return them without computing them twice."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint location.

    Jobs that must write files (sinks, snapshots, saved models) put them
    here when the caller gives no explicit path; every call gets a new
    folder, so nothing is ever overwritten or cleaned up behind a user.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/spindle-out/{name}-{uuid.uuid4().hex[:12]}"
