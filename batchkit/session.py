"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (e.g. running word counts) lives in RocksDB off the JVM
    # heap and is snapshotted to the checkpoint folder, so large key sets do
    # not press on executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Checkpoint files of datasets that are no longer referenced are removed
    # by Spark, so repeated lineage cuts do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Sizing for a cluster reading tens of terabytes, used only where the
# deployment has not set the key itself. Adaptive execution merges small
# shuffle partitions toward the advisory size but cannot split large ones
# (outside skewed joins), so the initial count is set high: a 10 TB shuffle
# then gives partitions of about 300 MB before merging. Larger scan splits
# keep the number of map tasks, and so of shuffle blocks, manageable.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32768",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
}


def cluster_defaults(already_set: Callable[[str], bool]) -> dict[str, str]:
    """The entries of :data:`CLUSTER_CONF` whose keys are not already set."""
    return {key: value for key, value in CLUSTER_CONF.items() if not already_set(key)}


def build_session(app_name: str = "batchkit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    On a cluster leave ``master`` unset so spark-submit decides; the
    :data:`CLUSTER_CONF` sizes then apply to every key the deployment left
    unset. Locally pass ``local[N]`` and a shuffle partition count close to N.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        for key, value in cluster_defaults(spark.sparkContext.getConf().contains).items():
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach).
    Only a local-mode session without the setting gets a fresh local folder,
    which is then also registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="batchkit-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/batchkit-scratch/{name}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    """A fresh identifier for one run of a job, used to tag its outputs."""
    return uuid.uuid4().hex
