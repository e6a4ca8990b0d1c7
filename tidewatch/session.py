"""Session settings and the shared work folder.

All jobs reason in UTC: days are UTC dates and timestamps print in UTC, so the
session time zone is pinned to UTC whenever tables are loaded.

Lineage cuts and job outputs go to the cluster's shared checkpoint folder,
taken from the running session (``spark.checkpoint.dir`` or the context's
checkpoint directory).  Only a local-mode session without that setting gets a
fresh folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SCRATCH_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "tidewatch", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  partition_bytes: str = "128m") -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UTC, no UI).

    Scan splits and AQE's target shuffle partition size are both
    ``partition_bytes``, so a task's input fits comfortably in executor
    memory whatever the data size; ``shuffle_partitions`` is the starting
    count AQE coalesces from (set it to a few times the cluster's cores for
    large inputs).  Skewed join partitions are split by AQE.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark deletes the shuffle files of each query as soon as the query ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written outputs.

    Reads the session's checkpoint setting.  A local-mode session without
    one gets a new folder under the temp directory, set as the checkpoint dir.
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_SCRATCH_CONF, None) or sc.getConf().get(_SCRATCH_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_SCRATCH_CONF} to a shared folder; jobs checkpoint lineage there")
        configured = tempfile.mkdtemp(prefix="tidewatch-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) on whatever file system holds ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job's outputs."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/out/{label}-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path
