"""Live-room audience jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import audience as au
from clickflow.operators.audience import room_rows
from clickflow.plans.inputs import decoded, rooms, stage


def live_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers, entries and online balance per anchor and UTC day."""
    return au.audience_counters(rooms(spark, data_dir)).select("anchor_id", "date", "uv", "pv", "online")


def audience_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counters as of each 10-second tick in which the room had events."""
    return au.audience_snapshots(rooms(spark, data_dir))


def snapshot_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily room counters as key-value pairs ``anchor-date`` -> ``uv,pv,online``."""
    return au.snapshot_key_values(au.audience_counters(rooms(spark, data_dir)))


def expire_idle_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time room counters per anchor that restart after 24 hours without events."""
    return au.expire_idle_rooms(stage(spark, rooms(spark, data_dir), "rooms")).select(
        "anchor_id", "spell", "start_ms", "end_ms", "uv", "pv", "online")


def audience_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counters with distinct viewers estimated by HyperLogLog++ sketches."""
    return au.audience_uv_approx(rooms(spark, data_dir))


def viewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different viewers of each anchor in the last 7 and 28 days, within 5%, from stored hourly sketches."""
    summaries = stage(spark, au.viewer_summaries(room_rows(decoded(spark, data_dir))), "viewer-summaries")
    return au.viewer_reach(summaries)
