"""Stored intermediate results of a table folder, kept under the shared checkpoint folder.

Jobs that read the Gold layer several times (percentiles, drift, model
preparation, training) read it from a stored copy, built once per table
folder in one pass for training and test applicants, instead of recomputing
the whole feature pipeline from the raw tables for every pass. The same goes
for training runs and their explanations.

Every build writes into a new attempt folder and marks it complete last, so
a half-written attempt (say, after a lost driver) is never reused and nothing
that exists is ever overwritten; the next call simply builds a new attempt.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.etl import read_stored_layer, write_layers
from riskloom.session import scratch_path
from riskloom.sources.schemas import RAW_TABLES

RUN_LOCK = threading.RLock()


def fingerprint(spark: SparkSession, data_dir: str, *settings: object) -> str:
    """A short key for the present contents of a table folder, and for settings if given.

    Contents are told apart by the path, size and time of every file, as the
    folder's own file system lists them.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parts = [repr(s) for s in settings]
    for name in RAW_TABLES:
        path = hadoop.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                file = files.next()
                parts.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def run_path(spark: SparkSession, data_dir: str) -> str:
    """Where this session keeps the stored results of a table folder."""
    return scratch_path(spark, "runs", fingerprint(spark, data_dir))


def write_marker(spark: SparkSession, path: str) -> None:
    """Mark a finished build (written last, into the build's own folder)."""
    spark.createDataFrame([("done",)], "status string").coalesce(1).write.json(path)


def complete_attempt(spark: SparkSession, root: str) -> str | None:
    """The newest attempt folder under ``root`` that carries a completion marker, if any."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return None
    done = [(st.getModificationTime(), st.getPath().toString()) for st in fs.listStatus(hroot)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_complete"))]
    return max(done)[1] if done else None


def ensure_built(spark: SparkSession, root: str, build: Callable[[str], None]) -> str:
    """Path of a complete build under ``root``, running ``build(new_attempt_path)`` if there is none."""
    with RUN_LOCK:
        found = complete_attempt(spark, root)
        if found:
            return found
        attempt = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        build(attempt)
        write_marker(spark, f"{attempt}/_complete")
        return attempt


def ensure_each_built(spark: SparkSession, builds: dict[str, Callable[[str], None]]) -> dict[str, str]:
    """Paths of complete builds by their root; those that are missing are built side by side.

    Each is marked complete as soon as it is done. The builds run in threads of
    their own, so they must not ask for other stored results.
    """
    with RUN_LOCK:
        found = {root: complete_attempt(spark, root) for root in builds}
        missing = {root: f"{root.rstrip('/')}/{uuid.uuid4().hex}" for root, path in found.items() if path is None}

        def run(root: str) -> None:
            builds[root](missing[root])
            write_marker(spark, f"{missing[root]}/_complete")

        if missing:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(run, missing))
        return found | missing


def stored_layers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Paths of the stored Silver and Gold layers of a table folder, building them if needed."""
    base = ensure_built(spark, f"{run_path(spark, data_dir)}/layers",
                        lambda attempt: write_layers(spark, data_dir, attempt))
    return {"silver": f"{base}/silver", "gold": f"{base}/gold"}


def stored_gold(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training, test) Gold rows read from the stored layer."""
    path = stored_layers(spark, data_dir)["gold"]
    return read_stored_layer(spark, path, "train"), read_stored_layer(spark, path, "test")
