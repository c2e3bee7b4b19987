"""Loading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SPREAD = "spark.clickflow.spreadSmallScans"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are CPU-heavy to process (e.g. JSON messages).

    A file with a single row group is read by one task however large it is.
    When the scan yields fewer partitions than the cluster has cores, rows are
    dealt round-robin over ``defaultParallelism`` partitions before decoding;
    with many files or row groups (the normal case at scale) the scan is used
    as it is and no extra exchange is added.  The session setting ``SPREAD``
    turns this off where moving the messages costs more than it saves.
    """
    df = load(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SPREAD, "true") == "true" and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
