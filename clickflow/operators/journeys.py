"""What devices do after a launch or a product: funnels, retention and suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import MS_PER_DAY, day_of_ms
from clickflow.operators.select import LAUNCH, REWARD, ROOM_ENTER

NEXT_WITHIN_MS = 30 * 60_000
HOUR_MS = 3_600_000


def _day(ms: str) -> Column:
    return F.floor(F.col(ms) / F.lit(MS_PER_DAY)).cast("long")


def _first_launch(ms: str, condition: Column | None = None) -> Column:
    """Time and channel of the earliest launch; of several at that time, the least channel that is not null."""
    launch = F.struct(F.col(ms).alias("ms"), F.col("channel").isNull().alias("unknown"), "channel")
    return F.min(launch if condition is None else F.when(condition, launch))


def launch_funnel(events: DataFrame) -> DataFrame:
    """Devices per day and release channel that launch, then enter a room, then browse products or give.

    ``events`` has ``device_id``, ``event_type``, ``ts_ms`` and ``channel``; copies do no harm.  Later steps
    need only the last such event of the day; the first enter after the launch takes a join.
    """
    rows = events.where("device_id is not null").withColumn("_day", _day("ts_ms"))
    kind, keys = F.col("event_type"), ["device_id", "_day"]
    last = lambda condition: F.max(F.when(condition, F.col("ts_ms")))
    days = rows.groupBy(*keys).agg(
        _first_launch("ts_ms", kind == LAUNCH).alias("launch"), last(kind.startswith("product")).alias("browsed"),
        last(kind == REWARD).alias("rewarded")).where("launch is not null")
    enters = rows.where(kind == ROOM_ENTER).select(*keys, "ts_ms").distinct()
    entered = (enters.join(days.select(*keys, "launch"), keys).where("ts_ms >= launch.ms")
               .groupBy(*keys).agg(F.min("ts_ms").alias("entered")))
    steps = days.join(entered, keys, "left")
    return steps.groupBy(day_of_ms(F.col("_day") * MS_PER_DAY).alias("date"), F.col("launch.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("launched"), F.count("entered").alias("entered"),
        F.count_if(F.col("browsed") >= F.col("entered")).alias("browsed"),
        F.count_if(F.col("rewarded") >= F.col("entered")).alias("rewarded"))


def launch_retention(details: DataFrame) -> DataFrame:
    """New devices per first day and channel that launch again, by days since the first one.

    ``details`` has each message once: ``device_id``, ``event_type``, ``event_ms`` and ``channel``.
    """
    launches = details.where((F.col("event_type") == LAUNCH) & F.col("device_id").isNotNull())
    days = launches.groupBy("device_id", _day("event_ms").alias("_day")).agg(_first_launch("event_ms").alias("launch"))
    first = F.min("launch").over(Window.partitionBy("device_id"))
    return (days.withColumn("first", first)
            .groupBy(day_of_ms("first.ms").alias("first_date"), F.col("first.channel").alias("channel"),
                     (F.col("_day") - F.floor(F.col("first.ms") / F.lit(MS_PER_DAY))).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("devices")))


def next_products(events: DataFrame, n: int = 3, within_ms: int = NEXT_WITHIN_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """The ``n`` products that most devices turn to directly after each product.

    ``events`` has ``device_id``, ``product_id``, ``ts_ms``, ``seq`` and ``id``, each message once.  A device's
    events are read hour by hour; the first event of each hour also ends the hour before it, which is
    far enough because a step takes at most ``within_ms``.
    """
    if within_ms > bucket_ms:
        raise ValueError("bucket_ms must not be shorter than within_ms")
    event = ["ts_ms", "seq", "id", "product_id"]
    rows = events.select("device_id", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("_b"), *event)
    firsts = rows.groupBy("device_id", "_b").agg(F.min(F.struct(*event)).alias("e")) \
        .select("device_id", (F.col("_b") - 1).alias("_b"), "e.*")
    order = Window.partitionBy("device_id", "_b").orderBy("ts_ms", "seq", "id")
    steps = (rows.union(firsts).select(
        "device_id", "product_id", F.lead("product_id").over(order).alias("next_product_id"),
        (F.lead("ts_ms").over(order) - F.col("ts_ms")).alias("_gap"))
        .where((F.col("next_product_id") != F.col("product_id")) & (F.col("_gap") <= within_ms)))
    pairs = steps.groupBy("product_id", "next_product_id").agg(F.count_distinct("device_id").alias("devices"))
    best = Window.partitionBy("product_id").orderBy(F.col("devices").desc(), "next_product_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "product_id", "rank", "next_product_id", "devices")
