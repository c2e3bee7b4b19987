"""Event-family filters and the projections the jobs and warehouse use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.columns import day_of_ms, hour_of_ms, ms_to_timestamp, process_time_now
from clickflow.functions.properties import int_property, text_property

# Event types the jobs read, matched exactly and case-sensitively.
LAUNCH = "appLaunch"
REWARD = "liveReward"
ROOM_ENTER = "liveEnter"
ROOM_LEAVE = "liveLeave"
PRODUCT_PREFIX = "product"

DETAIL_COLUMNS = ["id", "device_id", "event_type", "is_new", "os", "province", "channel",
                  "device_type", "event_ms", "date", "hour", "process_time"]
AUDIENCE_DETAIL_COLUMNS = ["id", "anchor_id", "device_id", "event_type", "os", "province",
                           "channel", "device_type", "event_time", "date", "hour", "process_time"]


def family():
    """Event family column: launch, reward, room, product, or null."""
    et = F.col("event_type")
    return (F.when(et == LAUNCH, F.lit("launch"))
            .when(et == REWARD, F.lit("reward"))
            .when(et.isin(ROOM_ENTER, ROOM_LEAVE), F.lit("room"))
            .when(et.startswith(PRODUCT_PREFIX), F.lit("product")))


def filter_event_types(events: DataFrame) -> DataFrame:
    """Keep the families the jobs use and tag each row with its family."""
    return events.withColumn("family", family()).where(F.col("family").isNotNull())


def launches(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == LAUNCH)


def rewards(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == REWARD)


def room_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isin(ROOM_ENTER, ROOM_LEAVE))


def product_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").startswith(PRODUCT_PREFIX))


def with_properties(events: DataFrame) -> DataFrame:
    """Lift anchor, category and product (as text) and gift (as int) into columns."""
    return events.select(
        "*",
        text_property("anchor_id").alias("anchor_id"),
        text_property("category_id").alias("category_id"),
        text_property("product_id").alias("product_id"),
        int_property("gift_id").alias("gift_id"),
    )


def with_date_hour(events: DataFrame, ms: str = "ts_ms") -> DataFrame:
    return events.withColumn("date", day_of_ms(ms)).withColumn("hour", hour_of_ms(ms))


def with_process_time(df: DataFrame) -> DataFrame:
    return df.withColumn("process_time", process_time_now())


def event_detail(events: DataFrame, *more: Column | str) -> DataFrame:
    """The twelve-column warehouse row of each event (province as sent), and ``more`` columns."""
    return events.select(
        "id", "device_id", "event_type", "is_new", "os", "province", "channel", "device_type",
        F.col("ts_ms").alias("event_ms"),
        day_of_ms("ts_ms").alias("date"), hour_of_ms("ts_ms").alias("hour"),
        process_time_now().alias("process_time"), *more,
    )


def audience_detail(events: DataFrame, *more: Column | str) -> DataFrame:
    """One detail row per room enter or leave that names an anchor, and ``more`` columns."""
    rooms = room_events(events).withColumn("anchor_id", text_property("anchor_id"))
    return rooms.where(F.col("anchor_id").isNotNull()).select(
        "id", "anchor_id", "device_id", "event_type", "os", "province", "channel", "device_type",
        ms_to_timestamp("ts_ms").alias("event_time"),
        day_of_ms("ts_ms").alias("date"), hour_of_ms("ts_ms").alias("hour"),
        process_time_now().alias("process_time"), *more,
    )


DETAIL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("is_new", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("process_time", T.TimestampType()),
])
