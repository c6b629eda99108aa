"""Where jobs write tables, checkpoints and stream state.

Everything a job persists goes under one shared folder: the one the cluster
names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so runs
never overwrite each other and nothing outside the run is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, read from the session.

    On a local master with no folder configured (tests, a laptop) a private
    folder is created and registered as the checkpoint folder. On a cluster
    the setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job called ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def newest_complete(spark: SparkSession, root: str, prefix: str,
                    before: str | None = None) -> str | None:
    """The sub-folder ``<prefix><tag>`` of ``root`` with the highest tag and a _SUCCESS mark.

    With ``before``, only tags sorting strictly below it count.
    """
    best = None
    for name in list_dirs(spark, root):
        tag = name[len(prefix):]
        if (name.startswith(prefix) and (before is None or tag < before)
                and path_exists(spark, f"{root}/{name}/_SUCCESS")):
            if best is None or name > best:
                best = name
    return f"{root}/{best}" if best else None
