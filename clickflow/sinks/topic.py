"""Publishing rows as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` strings, unkeyed, acknowledged by all replicas."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", "all")
     .option("topic", topic).save())


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Publish ``value`` strings to a folder-backed topic (one line per message)."""
    messages.select("value").write.mode("append").text(path)


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
