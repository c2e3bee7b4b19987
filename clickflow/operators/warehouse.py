"""Event-detail warehouse: replay-collapsed reads, merges, compaction, reports.

Detail rows are stored by (date, hour).  Replays store an id again with a
later ``process_time``; readers keep, per (date, hour, id), the newest version
(ties broken by the greater ``event_ms``).  All of this is one aggregation
keyed by (date, hour, id): partial aggregation on the map side collapses
replays that share a file before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import day_of_ms, epoch_ms, hour_of_ms
from clickflow.operators.select import DETAIL_COLUMNS

PARTITION_KEYS = ["date", "hour"]


def latest_detail(detail: DataFrame) -> DataFrame:
    """Newest version per (date, hour, id); the result is idempotent."""
    others = [c for c in DETAIL_COLUMNS if c not in ("date", "hour", "id")]
    latest = detail.groupBy("date", "hour", "id").agg(
        F.max_by(F.struct(*others), F.struct("process_time", "event_ms", *others)).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) if c in others else F.col(c) for c in DETAIL_COLUMNS])


def merge_detail(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing detail upserted with a new load, newest version per (date, hour, id)."""
    return latest_detail(existing.select(*DETAIL_COLUMNS).unionByName(new_rows.select(*DETAIL_COLUMNS)))


def partition_report(detail: DataFrame) -> DataFrame:
    """Per (date, hour): rows before compaction, rows after, distinct ids."""
    per_id = detail.groupBy("date", "hour", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("date", "hour").agg(
        F.sum("_copies").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count(F.lit(1)).alias("ids"))


def hourly_event_counts(latest: DataFrame) -> DataFrame:
    """Events, devices and client-flagged new events per (date, hour, event_type)."""
    return latest.groupBy("date", "hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(F.col("is_new") == 1).alias("flagged_new"))


def arrival_lag_report(events: DataFrame) -> DataFrame:
    """How late events reach the broker, per UTC (date, hour) of their event time."""
    lag = epoch_ms("append_time") - F.col("ts_ms")
    rows = events.select(day_of_ms("ts_ms").alias("date"), hour_of_ms("ts_ms").alias("hour"),
                         lag.alias("lag_ms"))
    return rows.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_ms") > 5000).alias("late_5s"),
        F.count_if(F.col("lag_ms") > 3_600_000).alias("late_1h"),
        F.count_if(F.col("lag_ms") < 0).alias("ahead"),
        F.max("lag_ms").alias("max_lag_ms"))
