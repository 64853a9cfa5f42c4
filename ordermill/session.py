"""Session helpers and the shared work folder jobs write to.

Jobs that land data (sinks, run logs, stream checkpoints) write below one work
folder.  On a cluster that folder is the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never invented.
Only a local session with no such setting gets a fresh temporary folder, as in
tests and laptop runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "ordermill", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings these jobs expect.

    Adaptive execution stays on so shuffle partitions coalesce, skewed join
    partitions split and small sides become broadcasts only after their
    runtime size is measured.  The session zone is UTC; results do not depend
    on it, because wall-clock columns are ``TIMESTAMP_NTZ``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the running context or ``spark.checkpoint.dir``.  When neither
    is set and the session is local, a fresh temporary folder is made and set;
    a cluster session without the setting is an error, because executors on
    other machines could not see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ordermill-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder for warehouse tables, run logs and stream checkpoints.

    A sibling of Spark's own checkpoint files, inside the shared folder.
    """
    return checkpoint_root(spark) + "/ordermill"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, for one job's sinks and state."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
