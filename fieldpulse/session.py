"""Session helpers: a configured local session and shared output folders.

Jobs that write (reports, count tables, quarantines, schedules, stream
sinks and checkpoints) put their output under the cluster's shared
checkpoint folder, named by the session setting ``spark.checkpoint.dir``.
A folder is only created here when that setting is absent and the session
runs in local mode (tests, trials); a cluster session without it is refused,
because a machine-local folder is not shared between executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    # Adaptive execution re-plans joins from runtime sizes, splits skewed
    # join partitions and coalesces small shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (every record id seen, running sums per key) lives in
    # RocksDB on local disk rather than on the executor heap, and only
    # changes are uploaded to the checkpoint at each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "fieldpulse") -> SparkSession:
    """A local session with the settings the jobs assume (for tests and trials)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if absent."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            # A machine-local folder is not shared: a lost executor's output
            # could not be read back from another machine.
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or an object store) "
                "before running jobs that write or checkpoint"
            )
        root = tempfile.mkdtemp(prefix="fieldpulse-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    elif _checkpoint_dir_unset(spark):
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _checkpoint_dir_unset(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.getCheckpointDir() is None
    except Exception:
        return False


def checkpointed(df):
    """``df`` computed once and stored in the shared checkpoint folder, with
    its lineage cut: for a result that a job both inspects (a value range, a
    last week) and then reads again, so the upstream work runs once and a
    lost executor costs a re-read, not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's output under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fieldpulse/{label}-{uuid.uuid4().hex[:12]}"
