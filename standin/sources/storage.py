"""File-system helpers that work on any Hadoop-compatible store.

Paths go through the cluster's Hadoop ``FileSystem`` so the same code runs on
a local disk, HDFS or an object store. Jobs that need scratch space take it
from ``spark.checkpoint.dir``, the shared folder the cluster names for
recoverable state, never from a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers only pass folders they created themselves."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def mark(spark: SparkSession, folder: str, step: str) -> None:
    """Record a step as an empty file in a table's folder; readers of the table pass over it."""
    fs, jpath = _fs_and_path(spark, f"{folder}/_{step}")
    fs.create(jpath, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder, sorted."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: scratch data must live where every
    executor, and a replacement for a lost one, can read it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch tables")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
