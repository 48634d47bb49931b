"""Where jobs keep what they write between steps.

Jobs that persist intermediate tables, checkpoints or scratch output put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at storage every executor can reach. Only a local-mode session without the setting
gets a fresh folder of its own, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made and registered for local sessions only."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return as_local(path).rstrip("/") if master.startswith("local") else path.rstrip("/")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder on shared storage for this cluster"
        )
    path = tempfile.mkdtemp(prefix="tally-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def as_local(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster's Hadoop config resolves."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``, none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return [status.getPath().getName() for status in files.listStatus(path)]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Functions that run Python on the executors (pandas UDFs, per-partition sinks) are pickled
    by reference to their module, so the workers need the package. It is zipped once and
    distributed with ``addPyFile``, Spark's own mechanism for shipping Python code.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tally-py-"), "tally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("tally", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
