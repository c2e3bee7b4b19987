"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date/hour formatting, adaptive
# query execution for runtime coalescing and skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (message keys, first-seen devices, room visits) can grow
    # large: keep it in RocksDB on local disk, checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "clickflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate and output tables of one run.

    It lives under the shared folder named by ``spark.checkpoint.dir`` so every
    executor can reach it.  A local session without that setting gets a private
    temporary folder; on a cluster, where executors could not see it, a missing
    setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="clickflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def folders_with(spark: SparkSession, folders: str, file: str) -> set[str]:
    """The folders matching a pattern that hold a file matching another, in any store that Spark reaches."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folders.rstrip('/')}/{file}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return {status.getPath().getParent().toString() for status in found or ()}


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a table has been stored under ``path``."""
    return bool(folders_with(spark, path, "[!_.]*"))


def move_in_order(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of a folder to another, with modification times in the order of their names."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    pattern, folder = Path(f"{source.rstrip('/')}/part-*"), Path(target)
    store = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    files = sorted((status.getPath() for status in store.globStatus(pattern)), key=lambda file: file.getName())
    newest = int(time.time() * 1000)
    for age, file in zip(range(len(files) - 1, -1, -1), files):
        store.setTimes(file, newest - age, -1)
        if not store.rename(file, Path(folder, file.getName())):
            raise OSError(f"cannot move {file} to {target}")
