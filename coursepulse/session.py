"""Session helpers: a tuned session for local runs and the shared work folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "coursepulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting and partition coalescing, Arrow
    transfer for the few pandas steps, clean-up of unreferenced checkpoint files, and no web UI. ``master=None`` and
    ``shuffle_partitions=None`` leave those to the launcher (``spark-submit`` on a cluster).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # checkpoint files of numbered rows are removed once no DataFrame refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write tables and stream state under it.

    On a cluster the setting is required, since every executor must reach the folder. A local
    session without it gets a fresh folder of its own, recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="coursepulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
