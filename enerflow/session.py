"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, strict (ANSI) casts so that
# malformed raw text fails a job instead of vanishing, and adaptive execution so
# that joins against small derived tables become broadcasts once their real size
# is known and skewed shuffle partitions are split.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition sizing for a run reading about ``input_bytes`` of raw Parquet.

    Scan splits and shuffle partitions are sized to about
    ``target_partition_bytes`` so a task's data fits in executor memory
    without spilling. The initial shuffle partition count is generous (the
    de-duplicating aggregates shuffle nearly the whole raw volume) and
    adaptive execution coalesces small ones, splits skewed ones and turns
    joins against small results into broadcasts. For 100 TB this gives
    about 800,000 initial shuffle partitions.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "enerflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``REQUIRED_CONF``.

    On a cluster leave ``master`` unset; ``shuffle_partitions`` should then be
    sized so that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on in an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context). Only a local-mode session without either, as in a test
    run, gets a fresh folder under the system temporary directory; on a
    cluster a machine-local folder would not survive a lost executor, so the
    setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
            base = os.environ.get("TMPDIR", "/tmp")
            configured = os.path.join(base, f"enerflow-ckpt-{uuid.uuid4().hex[:12]}")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir() or configured
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, unique to this call."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex[:12]])


def table_root(spark: SparkSession, folder: str, name: str) -> str:
    """Where job ``name`` keeps its tables for the raw tables of ``folder``.

    The path is the same in every run, also of another application, as long as
    the cluster's ``spark.checkpoint.dir`` is: a restarted job finds its progress.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([shared.rstrip("/"), "tables", source, name])


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote under a fresh ``scratch_path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
