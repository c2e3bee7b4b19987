"""Jobs on what devices do next: funnel, retention, product suggestions, and what rooms lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.properties import text_property
from clickflow.operators import journeys as jo
from clickflow.operators import stays as st
from clickflow.operators.audience import room_rows
from clickflow.plans.inputs import KEY, decoded, once, rooms, stage
from clickflow.tables import load


def launch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and release channel, devices that launch, enter a room, and then browse or give."""
    events = decoded(spark, data_dir).select("device_id", "event_type", "ts_ms", "channel")
    return jo.launch_funnel(stage(spark, events.where("device_id is not null"), "device-events"))


def launch_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning devices by first day and channel, over landed rows and new messages.

    Each id counts once: a new message before a landed row, then the newest landed row.
    """
    row = ["device_id", "event_type", "event_ms", "channel"]
    landed = load(spark, data_dir, "detail_landed").select("id", *row, F.lit(False).alias("new"), "process_time")
    fresh = decoded(spark, data_dir).withColumn("event_ms", F.col("ts_ms")).select(
        "id", *row, F.lit(True).alias("new"), F.lit(None).cast("timestamp").alias("process_time"))
    newest = F.max_by(F.struct(*row), F.struct("new", "process_time", "event_ms", *row)).alias("row")
    return jo.launch_retention(landed.union(fresh).groupBy("id").agg(newest).select("row.*"))


def _product_events(events: DataFrame) -> DataFrame:
    """Product events that name a product (copies not dropped)."""
    return events.where(F.col("event_type").startswith("product")).select(
        *KEY, "id", "ts_ms", "device_id", "event_type", text_property("product_id").alias("product_id")) \
        .where("product_id is not null")


def next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the three that most devices turn to right after it."""
    return jo.next_products(once(_product_events(decoded(spark, data_dir)).where("device_id is not null")))


def peak_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor and day, the most devices watching at one moment, when, and the time watched."""
    return st.peak_viewers(st.room_stays(rooms(spark, data_dir)))


def room_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product events credited to the room that the device was watching."""
    events = decoded(spark, data_dir).where(F.col("event_type").startswith("product") | F.col("event_type").startswith("live"))
    events = stage(spark, once(events.select(*KEY, "id", "ts_ms", "append_time", "event_type", "device_id", "properties")), "watching")
    return st.room_products(_product_events(events), st.room_stays(room_rows(events)))
