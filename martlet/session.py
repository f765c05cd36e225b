"""Session-level helpers: the shared scratch folder and cleanup of what a run made.

Intermediate tables that cut lineage, or stage a result before it is
published, live under the folder the cluster names in ``spark.checkpoint.dir``
so that they survive the loss of an executor. Nothing here falls back to a
machine-local temporary folder: a session without a checkpoint folder is an
error the caller must fix.
"""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured by the cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current if current else None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are already checkpointed.

    Spark removes them when the driver's garbage collector finds the finished
    plans; a long job on busy disks should not wait for that to happen by chance.
    Objects dropped in Python reach the driver's JVM with up to a second's delay.
    """
    gc.collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()


@contextmanager
def rows_stay_grouped(spark: SparkSession) -> Iterator[None]:
    """Let joins take rows that lie together by some of the join's keys as they are.

    Spark would otherwise move them once more, by all keys, and their grouping would be lost.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martlet/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never one given by a caller)."""
    jpath, fs = _hadoop_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (used for partition folder listings)."""
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    jpath, fs = _hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def add_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Add a small file that readers see whole or not at all; an existing one is an error."""
    part, fs = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    jpath, _ = _hadoop_path(spark, path)
    if fs.exists(jpath) or not fs.rename(part, jpath):
        fs.delete(part, False)
        raise FileExistsError(path)
