"""Spark session defaults and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

# Session settings the jobs rely on: UTC clock, adaptive execution with skew-join splitting and
# partition coalescing, and string partition values kept as written ('03' stays '03').
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    # Call-site capture for error messages costs a JVM round trip per DataFrame call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "saleslake", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key in ("spark.ui.enabled", "spark.python.sql.dataFrameDebugging.enabled"):
            continue
        spark.conf.set(key, value)


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime SQL settings for the duration of one step, then restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def in_utc(job):
    """Run a job ``(spark, ...)`` with a UTC clock, whatever the session's time zone.

    Spark settles the time zone of an expression when a DataFrame is built, so results that are computed later follow it too."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with scoped_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
            return job(spark, *args, **kwargs)

    return run


# Partitioned writes: adaptive execution coalesces toward the cluster's parallelism without a
# size floor, so a small table with many date folders is still written by every core (file
# count, not bytes, is its cost); large inputs are sized by the advisory partition size as usual.
WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory or ``spark.checkpoint.dir``. Only a local-mode
    session without either gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors and is lost with them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for lineage cuts")
        configured = tempfile.mkdtemp(prefix="saleslake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
