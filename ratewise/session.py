"""Session helpers: building a session for local runs and finding shared folders.

On a cluster the session is built by whoever submits the job; the library only
reads settings from it.  The one setting it relies on is the checkpoint folder
(``spark.checkpoint.dir``), which must be on storage every executor can reach.
It is used both to cut long lineages with ``DataFrame.checkpoint()`` and as the
root for job outputs that a call creates for itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ratewise", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library is tested with."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named by the cluster (``spark.checkpoint.dir``) always wins.  Only a
    local-mode session without one gets a fresh folder of its own, so that tests and
    laptop runs work; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it.  Each call gets a new path, so a
    job that returns a lazy DataFrame over its output never sees another run's files.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/ratewise/{name}-{uuid.uuid4().hex[:12]}"
