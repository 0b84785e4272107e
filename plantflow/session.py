"""Session and storage-location helpers.

Jobs write their tables below a *work root*: the folder named by the
``plantflow.warehouse.dir`` setting, else the session's
``spark.checkpoint.dir``. On a cluster both must name shared storage
(HDFS, S3, ...). Only a local-mode session without either setting gets a
fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "plantflow.warehouse.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "plantflow") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # no SparkContext on this client (Spark Connect)
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to; see the module docstring."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        root = tempfile.mkdtemp(prefix="plantflow-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder before running jobs"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder for one job run."""
    return f"{work_root(spark)}/plantflow-runs/{label}-{uuid.uuid4().hex[:12]}"
