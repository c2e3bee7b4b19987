"""Gift catalogue versions and reward pricing.

The catalogue arrives as change rows (one per version, soft deletes included,
overlapping polls repeating rows).  A version is valid on
``[update_time, next update_time)``; the earliest version of a gift also covers
all time before it, so replayed rewards older than the first poll still price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Exact decimal type for summing points, so totals do not depend on the order
# in which partitions are combined.
POINTS_DECIMAL = "decimal(38,10)"


def gift_versions(changes: DataFrame) -> DataFrame:
    """One row per (id, update_time); rows sharing both are the same version."""
    return changes.dropDuplicates(["id", "update_time"])


def current_gifts(changes: DataFrame) -> DataFrame:
    """Latest version per gift, kept only if that version is not deleted."""
    latest = gift_versions(changes).groupBy("id").agg(
        F.max_by(F.struct("name", "points", "update_time", "deleted"), "update_time").alias("g"))
    return latest.where(F.col("g.deleted") == 0).select(
        "id", "g.name", "g.points", "g.update_time")


def gift_validity_ranges(changes: DataFrame) -> DataFrame:
    """Versions with their validity range and a flag for each gift's first one.

    The window is per gift id over that gift's versions only, which stay few
    however many rewards there are.
    """
    w = Window.partitionBy("id").orderBy("update_time")
    return gift_versions(changes).select(
        "id", "name", "points", "deleted",
        F.col("update_time").alias("valid_from"),
        F.lead("update_time").over(w).alias("valid_to"),
        (F.row_number().over(w) == 1).alias("first"),
    )


def enrich_gifts(reward_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Price rewards with the current catalogue; only gifts it does not list get their id as name."""
    catalogue = current.select(F.col("id").alias("gift_id"), F.col("name").alias("c_name"),
                               F.col("points").alias("c_points"), F.lit(True).alias("c_listed"))
    joined = reward_rows.join(catalogue, "gift_id", "left")
    return (joined.withColumn("name", F.when(F.col("c_listed"), F.col("c_name")).otherwise(F.col("gift_id").cast("string")))
            .withColumn("points", F.col("c_points")).drop("c_name", "c_points", "c_listed"))


def enrich_gifts_as_of(reward_rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Price each reward with the version valid at its event time.

    An equi-join on gift id with a range condition; Spark broadcasts the versions
    when their size in bytes allows.  Adds version_time, name, points and ``priced``.
    """
    # The first whole millisecond that is not before a version's exact time.
    ms = lambda column: F.ceil(F.unix_micros(column) / F.lit(1000).cast("decimal(4,0)")).cast("long")
    versions = ranges.select(
        F.col("id").alias("v_id"), F.col("name").alias("v_name"), F.col("points").alias("v_points"),
        F.col("deleted").alias("v_deleted"), F.col("first").alias("v_first"),
        ms("valid_from").alias("v_from"), ms("valid_to").alias("v_to"),
        F.col("valid_from").alias("version_time"))
    ts = F.col("ts_ms")
    in_range = (((ts >= F.col("v_from")) | F.col("v_first"))
                & (F.col("v_to").isNull() | (ts < F.col("v_to"))))
    joined = reward_rows.join(versions, (F.col("gift_id") == F.col("v_id")) & in_range, "left")
    priced = (F.col("v_deleted") == 0) & F.col("v_points").isNotNull()
    return (joined.withColumn("priced", F.coalesce(priced, F.lit(False)))
            .withColumn("name", F.when(F.col("priced"), F.col("v_name"))
                        .otherwise(F.col("gift_id").cast("string")))
            .withColumn("points", F.when(F.col("priced"), F.col("v_points")))
            .drop("v_id", "v_name", "v_points", "v_deleted", "v_first", "v_from", "v_to"))


def exact_points(col: str = "points"):
    return F.coalesce(F.col(col), F.lit(0)).cast(POINTS_DECIMAL)


def top_supporters(priced: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` devices whose gifts earned each anchor the most points; ties go to the smaller id."""
    totals = priced.where("device_id is not null").groupBy("anchor_id", "device_id").agg(
        F.sum(exact_points()).alias("_points"), F.count(F.lit(1)).alias("rewards"))
    best = Window.partitionBy("anchor_id").orderBy(F.col("_points").desc(), "device_id")
    return totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "anchor_id", "rank", "device_id", F.col("_points").cast("double").alias("points"), "rewards")


def gift_catalogue_changes(changes: DataFrame) -> DataFrame:
    """Each gift version next to the one before it, with what changed.

    change: ``first`` (earliest version), ``deleted`` / ``restored`` (soft
    delete switched on / off), ``repriced`` (points differ), ``renamed`` (name
    differs), else ``unchanged``; the first that applies.
    """
    w = Window.partitionBy("id").orderBy("update_time")
    prev = gift_versions(changes).select(
        "id", "update_time", "name", "points", "deleted",
        F.lag("name").over(w).alias("prev_name"), F.lag("points").over(w).alias("points_before"),
        F.lag("deleted").over(w).alias("prev_deleted"), F.row_number().over(w).alias("_n"))
    change = (F.when(F.col("_n") == 1, F.lit("first"))
              .when((F.col("deleted") == 1) & (F.col("prev_deleted") == 0), F.lit("deleted"))
              .when((F.col("deleted") == 0) & (F.col("prev_deleted") == 1), F.lit("restored"))
              .when(~F.col("points").eqNullSafe(F.col("points_before")), F.lit("repriced"))
              .when(~F.col("name").eqNullSafe(F.col("prev_name")), F.lit("renamed"))
              .otherwise(F.lit("unchanged")))
    return prev.select("id", F.col("update_time").alias("changed_at"), change.alias("change"), "name",
                       "points_before", F.col("points").alias("points_after"), "deleted")
