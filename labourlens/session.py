"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "labourlens.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_CONF = "labourlens.local.checkpoint.dir"


def build_session(app_name: str = "labourlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution, a RocksDB
    streaming state store and no web UI.

    Adaptive query execution re-plans joins from runtime sizes, coalesces
    small shuffle partitions and splits skewed ones, which is what keeps a
    state holding a large share of the rows from stalling one task.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (one entry per person-month) lives on local disk
        # in RocksDB, not on the executor heap; checkpoints upload changes.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required.  In local mode, where the one
    machine is all the storage there is, an unset folder falls back to a
    new temporary folder for this session.
    """
    sc = spark.sparkContext
    value = (spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
             or spark.conf.get(LOCAL_CHECKPOINT_CONF, None))
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="labourlens-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, value)
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their tables to.

    ``labourlens.output.dir`` wins; otherwise a folder beside the session's
    checkpoints, which is shared storage on a cluster.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    root = checkpoint_root(spark)
    # setCheckpointDir adds a per-application folder; write beside the checkpoints.
    return root + "/labourlens-output"


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs on ``data_dir`` keep their tables: the same folder on
    every run, and another one for other data."""
    return f"{output_root(spark)}/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def fresh_folder(root: str, prefix: str) -> str:
    """A new, unique folder name under ``root`` for one run."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
