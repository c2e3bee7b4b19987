"""Loading and decoding the inputs the jobs share.

Each job reads the message table, decodes it, filters the family it needs,
projects its few columns and only then drops repeated messages, so the
de-duplication shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.properties import int_property, text_property
from clickflow.operators.area import read_area_dictionary, with_geocoded_area
from clickflow.operators.audience import room_rows
from clickflow.operators.decode import decode_all, distinct_messages
from clickflow.operators.products import product_rows
from clickflow.operators.select import REWARD, ROOM_ENTER, ROOM_LEAVE
from clickflow.operators.users import launch_rows
from clickflow.session import work_dir
from clickflow.tables import load, load_spread

KEY = ["topic", "partition", "seq"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_spread(spark, data_dir, "app_records")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events, copies of a message not yet dropped."""
    return decode_all(records(spark, data_dir))


def once(df: DataFrame) -> DataFrame:
    return distinct_messages(df)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return once(product_rows(decoded(spark, data_dir)))


def rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return once(room_rows(decoded(spark, data_dir)))


def reward_rows(events: DataFrame) -> DataFrame:
    """Rewards naming an anchor and an integer gift (copies not dropped)."""
    ev = events.where(F.col("event_type") == REWARD).select(
        *KEY, "id", "ts_ms", "device_id", text_property("anchor_id").alias("anchor_id"),
        int_property("gift_id").alias("gift_id"))
    return ev.where(F.col("anchor_id").isNotNull() & F.col("gift_id").isNotNull())


def rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards naming an anchor and an integer gift, each message once."""
    return once(reward_rows(decoded(spark, data_dir)))


def room_and_reward_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room and reward events, each message once, decoded in one pass and staged."""
    ev = decoded(spark, data_dir).where(F.col("event_type").isin(ROOM_ENTER, ROOM_LEAVE, REWARD)).select(
        *KEY, "id", "ts_ms", "append_time", "event_type", "device_id", "properties")
    return stage(spark, once(ev), "live-events")


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches naming a device, with the fields area enrichment needs."""
    ev = launch_rows(decoded(spark, data_dir)).select(
        *KEY, "id", "ts_ms", "device_id", "is_new", "latitude", "longitude",
        "province", "city", "region")
    return once(ev)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_area_dictionary(load(spark, data_dir, "area_dict"))


def geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_geocoded_area(load(spark, data_dir, "geocoder_responses"))


def gift_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gift_changes")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate that a job reads more than once, and read it back.

    Without this, every use re-runs the scan and JSON decode behind it.  The
    table goes to a fresh folder under the session's shared checkpoint
    location, so it also cuts the lineage: a lost executor re-reads it instead
    of re-decoding the messages.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
