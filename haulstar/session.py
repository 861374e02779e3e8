"""Spark session settings and the shared work folder.

Jobs that must survive a lost executor cut their lineage into the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), and jobs that keep state
between runs (streams, incremental merges, stored warehouses) keep it below
that folder too. The folder is read from the session; only a local session
without one gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

# Settings every session of the warehouse should carry.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "haulstar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


_LOCAL_ROOTS: dict[int, str] = {}
_ROOT_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state.

    Uses ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local session without one gets a new private folder; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of that machine.
    """
    with _ROOT_LOCK:
        return _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(sc))
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds a random subfolder; its parent is the chosen folder.
            root = current.rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="haulstar-checkpoints-")
        _LOCAL_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder below the checkpoint root for one job over given inputs.

    The same job over the same inputs gets the same folder, so a rerun
    resumes from recorded progress instead of starting over.
    """
    digest = hashlib.sha1("\x00".join(os.path.abspath(i) if i and ":" not in i else i
                                      for i in inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/haulstar/{job}/{digest}"
