"""Session helpers: building a session and locating the shared scratch folder.

Intermediate results that must survive the loss of an executor (checkpoints,
saved model bundles, streaming progress) live under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting is required; in
local mode, when it is unset, a private temporary folder is used instead.
"""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

VALUES_PER_PART = 3_000_000     # most values of a part that a task holds in memory
VALUES_PER_TASK = 100_000       # fewer values are not worth a task of their own

_LOCAL_FALLBACK: dict[str, str] = {}
_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def build_session(master: str = "local[*]", app_name: str = "riskloom",
                  shuffle_partitions: int | None = None, driver_memory: str | None = "8g",
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to this workload.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the Spark UI stays off because batch jobs do not need it.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, configuring it if needed.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a private temporary folder is created once per process; on a
    cluster an unset value is an error, because a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = _LOCAL_FALLBACK.get(sc.applicationId)
        if configured is None:
            configured = tempfile.mkdtemp(prefix="riskloom-ckpt-")
            _LOCAL_FALLBACK[sc.applicationId] = configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The folder for what later sessions use again, such as trained models.

    This is the folder that ``spark.checkpoint.dir`` names, not the session's
    own part of it. Where it is unset (local mode only), nothing outlasts the
    session.
    """
    own = checkpoint_root(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or own


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, for artefacts this library writes."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "riskloom", *parts])


def fresh_scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused scratch path (a unique last component) for one run."""
    return scratch_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, as the path's own file system sees it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result must be computed exactly once, for example a range
    partitioning whose sampled bounds must not change between two readers.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parts_for(df: DataFrame, rows: int | None = None) -> int:
    """Into how many parts to deal a table so that the largest does not grow with it.

    Rows are counted if not given; for stored Parquet that reads only the file footers.
    """
    values = (df.count() if rows is None else rows) * len(df.columns)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, math.ceil(values / VALUES_PER_TASK)), math.ceil(values / VALUES_PER_PART), 1)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Make this package importable by Python workers before Pandas functions run.

    Functions handed to ``mapInPandas`` refer to this package's modules, so
    the workers must import it. A cluster deployment ships it with the job
    (``spark-submit --py-files``) or installs it; in local mode the package is
    zipped once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    # Models are fitted in parallel threads, and a session takes a file of one name only once.
    with _SHIPPING:
        if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(package_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="riskloom-package-"), "riskloom.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
