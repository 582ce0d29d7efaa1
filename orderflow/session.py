"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster deployment sizes the shuffle
# partitions and file split size for its data volume.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for the long-running streaming application: join and window state
# lives in RocksDB (off-heap, spills to local disk, incremental checkpoints)
# instead of executor heap.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_unset(spark: SparkSession, settings: dict) -> None:
    """Apply settings the session does not set yet; never override the deployment."""
    for key, value in settings.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def local_session(app: str = "orderflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development, tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set to a folder every executor can reach. In
    local mode, when it is unset, a fresh folder is created and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="orderflow-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "orderflow", job, uuid.uuid4().hex)
