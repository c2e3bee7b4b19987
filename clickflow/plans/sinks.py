"""Jobs that publish results: key-value snapshots, leaderboard messages, text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import audience as au
from clickflow.plans.inputs import rooms
from clickflow.plans.products import leaderboard_messages, top_product_lists
from clickflow.session import work_dir
from clickflow.sinks.keyvalue import TableHash
from clickflow.sinks.topic import read_topic_files, write_topic_files
from clickflow.sources.delimited import load_delimited as split_lines
from clickflow.tables import load

AUDIENCE_HASH = "audience-count"

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("top", T.ArrayType(T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("n", T.LongType()),
    ]))),
])


def load_delimited(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Split the key/value feed's lines and append them to a three-column table."""
    table = table or work_dir(spark, "delimited")
    split_lines(load(spark, data_dir, "socket_lines")).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def write_key_value(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every snapshot's key-value pair in tick order; return the final hash."""
    store = TableHash(spark, path or work_dir(spark, "kv"), AUDIENCE_HASH)
    snaps = au.audience_snapshots(rooms(spark, data_dir))
    pairs = au.snapshot_key_values(snaps.withColumn("tick", F.unix_millis("tick")), keep=["tick"])
    store.write_versioned(pairs, "tick")
    return store.content()


def write_topic(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish leaderboard lists as JSON messages, then read them back parsed."""
    path = path or os.path.join(work_dir(spark, "topic"), "hot_products")
    write_topic_files(leaderboard_messages(top_product_lists(spark, data_dir)), path)
    parsed = read_topic_files(spark, path).select(F.from_json("value", LEADERBOARD_SCHEMA).alias("m"))
    return parsed.select("m.*")
