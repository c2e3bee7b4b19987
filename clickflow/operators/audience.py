"""Live-room audience counters: distinct viewers, entries and online balance.

All counters are computed in two levels.  The first groups by
(anchor, scope, device) so a popular room is spread over its viewers'
devices; partial aggregation on the map side folds repeated events of one
device before the shuffle.  The second level sums the per-device rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import day_of_ms, ms_to_timestamp
from clickflow.functions.properties import text_property
from clickflow.operators.select import ROOM_ENTER, ROOM_LEAVE

TICK_MS = 10_000
IDLE_MS = 86_400_000
HOUR_MS = 3_600_000
#: Viewer sketches have two to this power registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def room_rows(events: DataFrame) -> DataFrame:
    """Room enters and leaves that name an anchor and a device, with their day."""
    rows = events.where(F.col("event_type").isin(ROOM_ENTER, ROOM_LEAVE)).select(
        "topic", "partition", "seq", "id", "ts_ms", "append_time", "device_id",
        text_property("anchor_id").alias("anchor_id"),
        (F.col("event_type") == ROOM_ENTER).alias("is_enter"))
    rows = rows.where(F.col("anchor_id").isNotNull() & F.col("device_id").isNotNull())
    return rows.withColumn("date", day_of_ms("ts_ms"))


def _per_device(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "device_id").agg(
        F.count_if(F.col("is_enter")).alias("enters"),
        F.count_if(~F.col("is_enter")).alias("leaves"))


def _roll_up(per_device: DataFrame, keys: list[str]) -> DataFrame:
    return per_device.groupBy(*keys).agg(
        F.count_if(F.col("enters") > 0).alias("uv"),
        F.sum("enters").alias("pv"),
        (F.sum("enters") - F.sum("leaves")).alias("online"))


def audience_counters(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """uv, pv and online per (anchor_id, date), or per ``keys``; ``rows`` hold each message once."""
    keys = keys or ["anchor_id", "date"]
    return _roll_up(_per_device(rows, keys), keys)


def audience_uv_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`audience_counters` with uv estimated by HyperLogLog++ sketches.

    The sketch is a fixed-size aggregation buffer, so memory per room stays
    bounded however many viewers it has.
    """
    return rows.groupBy("anchor_id", "date").agg(
        F.approx_count_distinct(F.when(F.col("is_enter"), F.col("device_id")), rsd).alias("uv_approx"),
        F.count_if(F.col("is_enter")).alias("pv"),
        (F.count_if(F.col("is_enter")) - F.count_if(~F.col("is_enter"))).alias("online"))


def viewer_summaries(rows: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the viewers that entered, per anchor and hour; copies of a message change nothing."""
    return rows.where("is_enter").groupBy("anchor_id", F.floor(F.col("ts_ms") / F.lit(HOUR_MS)).alias("hour")).agg(
        F.hll_sketch_agg("device_id", F.lit(SKETCH_BITS)).alias("viewers"))


def viewer_reach(summaries: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Different viewers of each anchor on each day with an enter and the days before it, for spans of days.

    Hourly sketches are joined into daily ones first, so that each anchor's window has one row per day.
    """
    daily = summaries.groupBy("anchor_id", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.hll_union_agg("viewers").alias("viewers"))
    days = Window.partitionBy("anchor_id").orderBy("day")
    return daily.select("anchor_id", day_of_ms(F.col("day") * 24 * HOUR_MS).alias("date"), *[
        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(days.rangeBetween(1 - span, 0))).alias(f"reach_{span}d")
        for span in spans])


def audience_snapshots(rows: DataFrame, tick_ms: int = TICK_MS) -> DataFrame:
    """Counters as of the end of each tick interval in which the room was active.

    Per (anchor, date, tick): new viewers (devices whose first enter of the day
    falls in the tick), enters and leaves; then running sums over the ticks of
    each (anchor, date).  A day has at most 8640 ticks, so each running-sum
    window is bounded whatever the room's traffic.
    """
    keys = ["anchor_id", "date"]
    tick = (F.floor(F.col("ts_ms") / F.lit(tick_ms)) + 1) * F.lit(tick_ms)
    ticked = rows.withColumn("_tick", tick)
    per_device_tick = ticked.groupBy(*keys, "device_id", "_tick").agg(
        F.count_if(F.col("is_enter")).alias("enters"),
        F.count_if(~F.col("is_enter")).alias("leaves"))
    first_enter = Window.partitionBy(*keys, "device_id").orderBy("_tick")
    marked = per_device_tick.withColumn(
        "_new", ((F.col("enters") > 0) & (F.sum(F.when(F.col("enters") > 0, 1).otherwise(0))
                                           .over(first_enter.rowsBetween(Window.unboundedPreceding, Window.currentRow)) == 1))
        .cast("int"))
    per_tick = marked.groupBy(*keys, "_tick").agg(
        F.sum("_new").alias("d_uv"), F.sum("enters").alias("d_pv"),
        (F.sum("enters") - F.sum("leaves")).alias("d_online"))
    running = Window.partitionBy(*keys).orderBy("_tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tick.select(
        *keys, ms_to_timestamp("_tick").alias("tick"),
        F.sum("d_uv").over(running).alias("uv"),
        F.sum("d_pv").over(running).alias("pv"),
        F.sum("d_online").over(running).alias("online"))


def snapshot_key_values(counters: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key ``anchor_id-date`` and value ``uv,pv,online`` for the key-value store."""
    return counters.select(*(keep or []),
        F.concat_ws("-", "anchor_id", "date").alias("field"),
        F.concat_ws(",", F.col("uv").cast("string"), F.col("pv").cast("string"),
                    F.col("online").cast("string")).alias("value"))


def room_parts(rows: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Enters, leaves, first and last time per anchor, time bucket and device."""
    return rows.groupBy("anchor_id", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("bucket"), "device_id").agg(
        F.count_if(F.col("is_enter")).alias("enters"), F.count_if(~F.col("is_enter")).alias("leaves"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))


def idle_spells(parts: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Counters per anchor and spell from ``room_parts``, of which a device may have several in a bucket.

    Gaps of ``idle_ms`` or more can only open between time buckets shorter than
    ``idle_ms``, so spells are found on per-(anchor, bucket) summaries: their
    count per anchor is bounded by the time span, not by the room's traffic.
    """
    buckets = parts.groupBy("anchor_id", "bucket").agg(F.min("first_ms").alias("_first"), F.max("last_ms").alias("_last"))
    order = Window.partitionBy("anchor_id").orderBy("bucket")
    gap = F.col("_first") - F.lag("_last").over(order)
    starts = buckets.withColumn("_starts", F.when(gap.isNull() | (gap >= idle_ms), 1).otherwise(0))
    spells = starts.select("anchor_id", "bucket", F.sum("_starts").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int").alias("spell"))
    per_device = parts.join(spells, ["anchor_id", "bucket"]).groupBy("anchor_id", "spell", "device_id").agg(
        F.sum("enters").alias("enters"), F.sum("leaves").alias("leaves"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    return per_device.groupBy("anchor_id", "spell").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"),
        F.count_if(F.col("enters") > 0).alias("uv"), F.sum("enters").alias("pv"),
        (F.sum("enters") - F.sum("leaves")).alias("online"))


def expire_idle_rooms(rows: DataFrame, idle_ms: int = IDLE_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """All-time counters per anchor that restart after ``idle_ms`` without events."""
    if bucket_ms >= idle_ms:
        raise ValueError("bucket_ms must be shorter than idle_ms")
    return idle_spells(room_parts(rows, bucket_ms), idle_ms)
