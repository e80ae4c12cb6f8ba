"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "spark.scorelake.localRoot"


def build_session(app_name: str = "scorelake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with partition coalescing and
    skew-join splitting, Arrow for pandas exchange, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (at launch) to storage every executor can
    reach.  A local-mode session without the setting gets a fresh folder
    under the system temporary directory, remembered for the session under
    ``LOCAL_ROOT_CONF``; that is only valid because driver and executors
    share one machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root:
        master = (context.master if context is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="scorelake-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the shared root for one job run."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
