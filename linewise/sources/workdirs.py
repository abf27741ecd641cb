"""Where jobs put their outputs and checkpoints when the caller names no path.

Output roots live under the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Only for a local run without one is a
fresh local folder created and set; on a cluster its absence is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None  # Spark Connect sessions expose no SparkContext


def checkpoint_root(spark: SparkSession) -> str:
    sc = _context(spark)
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="linewise-")
        if sc is not None:
            sc.setCheckpointDir(root)
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as tasks need it to find the same place."""
    sc = _context(spark)
    if sc is None:
        return path
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    sc = _context(spark)
    if sc is None:
        return os.path.exists(path)
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
