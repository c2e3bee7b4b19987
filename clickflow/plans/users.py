"""New and returning users by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import area as ar
from clickflow.operators import bloom
from clickflow.operators import users as us
from clickflow.plans.inputs import KEY, areas, geocoded, launches, stage

DAY_MS = 86_400_000


def located_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches with their area: dictionary, else payload, else geocoder answer.

    Staged once, because first-seen flagging reads the launches twice.
    """
    left = ar.enrich_area_left(launches(spark, data_dir), areas(spark, data_dir))
    located = ar.fill_missing_area(left, geocoded(spark, data_dir), listed_cells=False).select(
        *KEY, "id", "ts_ms", "device_id", "is_new", "province", "city", "region")
    return stage(spark, located, "located-launches")


def flag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's earliest launch flagged 1, its later launches 0."""
    return us.flag_first_seen(stage(spark, launches(spark, data_dir), "launches")).select(
        "id", "device_id", "ts_ms", "is_new", "is_first_seen")


def new_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches from new and returning devices per province."""
    return us.launches_by_province(us.flag_first_seen(located_launches(spark, data_dir)))


def new_users_dictionary_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning launches per province, keeping only launches in listed cells."""
    kept = ar.enrich_area_inner(launches(spark, data_dir), areas(spark, data_dir))
    kept = stage(spark, kept.select(*KEY, "id", "ts_ms", "device_id", "province"), "listed-launches")
    return us.launches_by_province(us.flag_first_seen(kept))


def running_launch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The launch count of each province and first-seen group after every launch."""
    flagged = us.flag_first_seen(located_launches(spark, data_dir))
    return us.running_counts(flagged, ["province", "is_first_seen"]).select(
        "id", "province", "is_first_seen", "running_n")


def new_users_approx(spark: SparkSession, data_dir: str, bits: int | None = None,
                     hashes: int = bloom.DEFAULT_HASHES) -> DataFrame:
    """New and returning launches per province, devices remembered in a Bloom filter.

    The earliest launch of each device and day is found exactly; it counts as new
    unless the filter of all earlier days says the device may have been seen (a
    false positive makes a new device look returning, never the reverse).  All
    days are judged in one pass.  By default the filter has ten to twenty bits
    for each device, so its error does not grow with their number.
    """
    located = located_launches(spark, data_dir)
    bits = bits or bloom.bits_for(located.agg(F.approx_count_distinct("device_id")).first()[0])
    daily = located.groupBy("device_id", F.floor(F.col("ts_ms") / F.lit(DAY_MS)).alias("day")).agg(
        F.min(F.struct("ts_ms", "seq", "id")).alias("_first")).select("device_id", "day", F.col("_first.id").alias("id"))
    daily = stage(spark, daily, "daily-devices")
    filters = bloom.daily_filter(daily, "device_id", "day", bits, hashes)
    new = bloom.seen_before(daily, "device_id", "day", "id", filters, bits, hashes).where("not maybe_seen")
    flagged = located.join(new.select("id", F.lit(1).alias("is_first_seen")), "id", "left") \
        .withColumn("is_first_seen", F.coalesce(F.col("is_first_seen"), F.lit(0)))
    return us.launches_by_province(flagged)
