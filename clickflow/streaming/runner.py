"""Running streaming jobs: triggers, checkpoints and replay of landed records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickflow.session import build_session, work_dir
from clickflow.sources.topics import kafka_stream, land_in_arrival_order, record_file_stream
from clickflow.tables import load

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS, DEFAULT_PARTITIONS = "spark.sql.shuffle.partitions", "200"
PARTITIONS_PER_CORE = 2


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``trigger`` defaults to draining what is there.

    State goes to RocksDB unless the session chose a provider other than
    Spark's in-memory default (the provider is fixed when a checkpoint is
    first used).  So is the number of state partitions.  Every batch opens each of them, used or not,
    so a session that leaves it at Spark's default gets a few per core instead.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark is not None and "HDFSBackedStateStoreProvider" in (spark.conf.get(key) or ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if spark is None or spark.conf.get(PARTITIONS) != DEFAULT_PARTITIONS:
        return writer.start()
    # A query keeps the settings it was started with.
    spark.conf.set(PARTITIONS, min(int(DEFAULT_PARTITIONS), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, DEFAULT_PARTITIONS)


def drain(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; with ``timeout_s``, stop it after that long."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def replay_source(spark: SparkSession, data_dir: str, folder: str, batches: int = 5) -> DataFrame:
    """Land the message table in arrival order and open it as a file stream, one set of files per batch."""
    landing = os.path.join(folder, "landing")
    files = spark.sparkContext.defaultParallelism
    land_in_arrival_order(load(spark, data_dir, "app_records"), landing, batches, files)
    return record_file_stream(spark, landing, max_files_per_trigger=files)


def message_stream(spark: SparkSession, settings: dict) -> DataFrame:
    """The live source named by settings: Kafka servers, or a folder of record files."""
    if settings.get("kafka"):
        return kafka_stream(spark, settings["kafka"], settings.get("topics", ("app_log", "app_log_retry")))
    return record_file_stream(spark, settings["records"], settings.get("max_files_per_trigger"))


def run_stream(settings: dict) -> None:
    """Stand-alone streaming job from a settings file (see ``clickflow.jobs``)."""
    from clickflow.streaming import jobs

    spark = build_session(settings.get("app_name", settings["job"]), settings.get("master"),
                          settings.get("spark"))
    folder = settings.get("state") or work_dir(spark, settings["job"])
    trigger = {"processingTime": settings["trigger"]} if settings.get("trigger") else None
    queries = jobs.STREAMS[settings["job"]](spark, message_stream(spark, settings), folder, settings, trigger)
    for q in queries:
        q.awaitTermination()
