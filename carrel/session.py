"""Session settings and shared folders.

The library never hard-codes a scratch location.  Lineage cuts, streaming
checkpoints and job outputs go under the folder the cluster names in
``spark.checkpoint.dir``; only when the session leaves it unset (a laptop or a
test) is a private folder created for the run.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import warnings

from pyspark.sql import SparkSession

#: Settings a production session should carry; callers pass them to the builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # lets joins reuse a partitioning on a subset of their keys (the grid star
    # join then shuffles its fact table once for all dimensions)
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # AQE sizes post-shuffle partitions from the data; set spark.sql.shuffle.partitions
    # high enough for the largest shuffle and let coalescing shrink the small ones
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # streaming state that grows with the key space (words) lives off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "carrel.output.dir"


def build_session(master: str | None = None, app_name: str = "carrel",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.  Without a ``master``,
    the one given to ``spark-submit`` holds."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sibling_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session on the same cluster with the caller's SQL settings, changed by ``settings``."""
    sibling = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            sibling.conf.set(key, value)
    return sibling


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext).  If neither is set, a local session gets a private
    folder; on a cluster, whose machines would not share it, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warnings.warn("spark.checkpoint.dir is not set; using a private local folder, "
                      "which only suits single-machine runs", stacklevel=2)
        root = tempfile.mkdtemp(prefix="carrel-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their run folders: ``carrel.output.dir`` or a sub-folder
    of the checkpoint root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/carrel-runs"


def new_run_id() -> str:
    """A run identifier that sorts by start time and never repeats."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', keeping URI schemes such as ``hdfs://`` intact."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)
