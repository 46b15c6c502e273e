"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (loads, exports, checkpoints) place their output under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at storage every executor can reach; only a local session
with no setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cdmlake", **conf: str) -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join handling, RocksDB stream state, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (per-id versions) kept on local disk, not executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder. A local session with neither gets a fresh scratch folder as its
    checkpoint folder; a cluster session with neither is an error, since a
    machine-local folder would lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cdmlake-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/cdmlake/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a glob pattern."""
    p, fs = _hadoop_path(spark, pattern)
    return bool(fs.globStatus(p))


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions run inside tasks (``mapInPandas``, ``applyInPandas``) then work
    even where the package is not installed on the executors. On a cluster,
    shipping the package with ``--py-files`` does the same for every module.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
