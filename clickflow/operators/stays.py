"""Stays of devices in live rooms: who watches which room at a moment.

A stay starts at an enter and ends at the device's next enter into any room, its next leave from
this room, or after 24 hours, whichever comes first; the end no longer belongs to it.  So the stays
of a device never overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import MS_PER_DAY, day_of_ms
from clickflow.operators.users import running_totals

HOUR_MS = 3_600_000
ORDER = ["ts_ms", "seq", "id"]


def _with_next_time(rows: DataFrame, keys: list[str], follows: Column, name: str, bucket_ms: int) -> DataFrame:
    """Add the time of the next row of the same ``keys`` for which ``follows`` holds.

    The rows of a group are read in time buckets, so a busy group is spread over tasks; the first
    such time of each bucket then serves the buckets before it.
    """
    rows = rows.withColumn("_time", F.when(follows, F.col("ts_ms"))) \
        .withColumn("_b", F.floor(F.col("ts_ms") / F.lit(bucket_ms)))
    # Read backwards, the next row is the last one seen.
    later = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c).desc() for c in ORDER]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    later_bucket = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = rows.groupBy(*keys, "_b").agg(F.min("_time").alias("_first")) \
        .select(*keys, "_b", F.last("_first", ignorenulls=True).over(later_bucket).alias("_beyond"))
    return (rows.withColumn("_within", F.last("_time", ignorenulls=True).over(later)).join(beyond, [*keys, "_b"])
            .withColumn(name, F.coalesce("_within", "_beyond")).drop("_time", "_b", "_within", "_beyond"))


def room_stays(rows: DataFrame, longest_ms: int = MS_PER_DAY, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Stays of at least 1 ms: ``device_id``, ``anchor_id``, ``start_ms``, ``end_ms``.

    ``rows`` come from ``audience.room_rows``, each message once.
    """
    rows = rows.select(*ORDER, "device_id", "anchor_id", "is_enter")
    left = _with_next_time(rows, ["device_id", "anchor_id"], ~F.col("is_enter"), "_leave", bucket_ms)
    enters = _with_next_time(left.where("is_enter"), ["device_id"], F.col("is_enter"), "_enter", bucket_ms)
    end = F.least("_leave", "_enter", F.try_add("ts_ms", F.lit(longest_ms)))
    return enters.select("device_id", "anchor_id", F.col("ts_ms").alias("start_ms"), end.alias("end_ms")) \
        .where("end_ms > start_ms")


def _parts(stays: DataFrame, size_ms: int, name: str) -> DataFrame:
    """Stays cut at every multiple of ``size_ms``, whose number goes to column ``name``."""
    number = lambda ms: F.floor(ms / F.lit(size_ms)).cast("long")
    cut = stays.withColumn(name, F.explode(F.sequence(number(F.col("start_ms")), number(F.col("end_ms") - 1))))
    return cut.withColumns({"start_ms": F.greatest("start_ms", F.col(name) * size_ms),
                            "end_ms": F.least("end_ms", (F.col(name) + 1) * size_ms)})


def peak_viewers(stays: DataFrame) -> DataFrame:
    """Most devices at one moment, the first such moment and the time watched, per anchor and day.

    Every stay adds one viewer at its start and takes one away at its end; running sums over these
    changes give the viewers of each moment.
    """
    keys = ["anchor_id", "_day"]
    parts = _parts(stays, MS_PER_DAY, "_day")
    change = F.explode(F.array(F.struct(F.col("start_ms").alias("ts_ms"), F.lit(1).alias("by"), (F.col("end_ms") - F.col("start_ms")).alias("ms")),
                               F.struct(F.col("end_ms").alias("ts_ms"), F.lit(-1).alias("by"), F.lit(0).cast("long").alias("ms"))))
    moments = (parts.select(*keys, change.alias("c")).groupBy(*keys, "c.ts_ms")
               .agg(F.sum("c.by").alias("by"), F.sum("c.ms").alias("ms"))
               .withColumns({"seq": F.lit(0), "id": F.lit("")}))
    viewers = running_totals(moments, keys, {"viewers": F.col("by")})
    best = F.max(F.struct("viewers", (-F.col("ts_ms")).alias("before"))).alias("best")
    return viewers.groupBy(*keys).agg(best, F.sum("ms").alias("watch_ms")).select(
        "anchor_id", day_of_ms(F.col("_day") * MS_PER_DAY).alias("date"), F.col("best.viewers").alias("peak"),
        (-F.col("best.before")).alias("peak_ms"), "watch_ms")


def room_products(products: DataFrame, stays: DataFrame) -> DataFrame:
    """Product events and their devices per room watched at that moment, product and event type.

    ``products`` has ``ts_ms``, ``device_id``, ``product_id`` and ``event_type``.  Stays and events of
    a device meet hour by hour: the latest stay that began holds the event, unless it has ended.
    Events outside every stay go to a null room.
    """
    keys = ["anchor_id", "product_id", "event_type"]
    stay = F.struct("anchor_id", "end_ms")
    watching = _parts(stays, HOUR_MS, "_hour").select(
        "device_id", "_hour", F.col("start_ms").alias("ts_ms"), F.lit(0).alias("_kind"), stay.alias("_stay"))
    events = products.select("device_id", F.floor(F.col("ts_ms") / F.lit(HOUR_MS)).cast("long").alias("_hour"), "ts_ms",
                             F.lit(1).alias("_kind"), "product_id", "event_type")
    before = Window.partitionBy("device_id", "_hour").orderBy("ts_ms", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (events.where("device_id is not null").unionByName(watching, allowMissingColumns=True)
             .withColumn("_last", F.last("_stay", ignorenulls=True).over(before)).where("_kind = 1")
             .select(F.when(F.col("_last.end_ms") > F.col("ts_ms"), F.col("_last.anchor_id")).alias("anchor_id"),
                     "product_id", "event_type", "device_id"))
    unknown = events.where("device_id is null").select(
        F.lit(None).cast("string").alias("anchor_id"), "product_id", "event_type", "device_id")
    return known.union(unknown).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"))
