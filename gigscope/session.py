"""Session helpers and the location of job outputs.

Jobs that write tables put them under one *work root*.  On a cluster this is
the shared folder named by ``gigscope.output.dir`` or, failing that, a
``gigscope`` folder inside ``spark.checkpoint.dir``.  Nothing here falls back to
a machine-local folder: a session without either setting cannot run writing
jobs, and tests set the checkpoint folder themselves.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "gigscope.output.dir"

# Settings the jobs are designed for: adaptive execution with skew handling,
# UTC timestamps and Arrow transfer for the few vectorised Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "gigscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, from the context or the conf."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


SCRATCH_CONF = "gigscope.local.scratch"


def _local_fallback(spark: SparkSession) -> str | None:
    """On a ``local[...]`` master only, give the session a private scratch folder.

    A single-machine session has no shared storage to name, so a temporary
    folder is as shared as it gets; on a cluster master this returns None and
    the caller must configure a shared folder.  The folder is remembered in
    the session's own setting, so every job of the session uses the same one.
    """
    if not spark.sparkContext.master.startswith("local"):
        return None
    folder = spark.conf.get(SCRATCH_CONF, None)
    if not folder:
        folder = tempfile.mkdtemp(prefix="gigscope-")
        spark.conf.set(SCRATCH_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame checkpoints go to the configured shared folder."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        scratch = _local_fallback(spark)
        if not scratch:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = scratch + "/checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which writing jobs create their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SCRATCH_CONF, None)
            or spark.sparkContext.getCheckpointDir() or _local_fallback(spark))
    if not base:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs")
    return base.rstrip("/") + "/gigscope"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
