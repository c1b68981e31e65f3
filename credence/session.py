"""Session construction and the shared working folder.

Jobs that write tables (splits, models, result tables, stream checkpoints) put them under a
*workspace*: the folder named by ``credence.workspace`` if set, else a ``credence`` folder inside
the cluster's ``spark.checkpoint.dir``. Both are shared storage on a cluster. Only a local-mode
session with neither setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "credence.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "credence",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    ``master`` is left to ``spark-submit`` unless given (``local[*]`` for one machine).
    ``shuffle_partitions`` is the starting shuffle width; adaptive execution coalesces small
    partitions and splits skewed join partitions at run time. Time stamps are read and shown
    in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` with the context.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a local session
    without one gets a temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="credence-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for tables, models and stream checkpoints written by the jobs."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    if checkpoint:
        root = checkpoint.rstrip("/") + "/credence"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="credence-workspace-")
    else:
        raise RuntimeError(f"set {WORKSPACE_CONF} or {CHECKPOINT_CONF} to a shared folder")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
