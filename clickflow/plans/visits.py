"""Room visit and popularity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import visits as vi
from clickflow.plans.inputs import rooms


def pair_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room visits per device and anchor: enter, next leave and previous leave."""
    return vi.pair_visits(rooms(spark, data_dir))


def qualify_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that lasted at least 60 seconds or are still open."""
    return vi.qualify_dwell(vi.pair_visits(rooms(spark, data_dir)))


def apply_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that are the pair's first or follow more than 30 minutes away."""
    return vi.apply_cooldown(vi.pair_visits(rooms(spark, data_dir)))


def live_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity points per anchor: visits that last and follow a long absence."""
    scoring = vi.scoring_visits(vi.pair_visits(rooms(spark, data_dir)))
    return vi.popularity_points(scoring, "anchor_id")


def popularity_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity points per viewing device."""
    scoring = vi.scoring_visits(vi.pair_visits(rooms(spark, data_dir)))
    return vi.popularity_points(scoring, "device_id")
