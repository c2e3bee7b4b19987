"""Gift jobs: catalogue snapshots, validity ranges, pricing and anchor earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import gifts as gi
from clickflow.operators.users import running_totals
from clickflow.plans.inputs import gift_changes, rewards, stage
from clickflow.sources.dimensions import read_dimension_changes as poll_changes

MINUTE_MS = 60_000
# Poll cursor the registered job uses for its second (incremental) poll.
DEFAULT_SINCE = "2026-05-10T00:00:00Z"


def current_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue: each gift's latest version unless it is a soft delete."""
    return gi.current_gifts(gift_changes(spark, data_dir))


def gift_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift versions with the range of event time each one prices."""
    return gi.gift_validity_ranges(gift_changes(spark, data_dir))


def enrich_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards priced with the current catalogue."""
    out = gi.enrich_gifts(rewards(spark, data_dir), gi.current_gifts(gift_changes(spark, data_dir)))
    return out.select("id", "anchor_id", "gift_id", "name", "points")


def priced_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards priced with the gift version valid at their event time."""
    ranges = gi.gift_validity_ranges(gift_changes(spark, data_dir))
    return gi.enrich_gifts_as_of(rewards(spark, data_dir), ranges)


def enrich_gifts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewards priced with the gift version valid at their event time (projected)."""
    return priced_rewards(spark, data_dir).select(
        "id", "anchor_id", "gift_id", "ts_ms", "version_time", "name", "points")


def anchor_totals(priced: DataFrame) -> DataFrame:
    """Exact points, reward count and unknown rewards per anchor."""
    return priced.groupBy("anchor_id").agg(
        F.sum(gi.exact_points()).alias("points"),
        F.count(F.lit(1)).alias("rewards"),
        F.count_if(~F.col("priced")).alias("unknown"))


def anchor_earnings(priced: DataFrame, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Trail, exact points, rewards and unknown rewards per anchor in one pass.

    The trail is the gift names in event order joined by '_', repeats kept.

    Level one groups by (anchor, minute): an ordered partial trail and partial
    sums.  Level two joins the pieces in time order and adds the sums.  So the
    rewards of an anchor's busy hour are put in order by many tasks, and level
    two has one row for each minute of activity.
    """
    pieces = priced.groupBy("anchor_id", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("_bucket")).agg(
        F.expr("listagg(name, '_') WITHIN GROUP (ORDER BY ts_ms, seq, id)").alias("_piece"),
        F.sum(gi.exact_points()).alias("_points"),
        F.count(F.lit(1)).alias("_rewards"),
        F.count_if(~F.col("priced")).alias("_unknown"))
    return pieces.groupBy("anchor_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_bucket", "_piece"))),
                                 lambda p: p["_piece"]), "_").alias("trail"),
        F.sum("_points").cast("double").alias("points"),
        F.sum("_rewards").alias("rewards"),
        F.sum("_unknown").alias("unknown"))


def anchor_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchor_earnings(priced_rewards(spark, data_dir)).select(
        "anchor_id", "trail", "points", "rewards", "unknown")


def top_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three devices whose gifts earned each anchor the most points."""
    return gi.top_supporters(priced_rewards(spark, data_dir))


def running_gift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anchor's gift total after every reward, in event order."""
    priced = stage(spark, priced_rewards(spark, data_dir), "priced-rewards").withColumn("_p", gi.exact_points())
    counted = running_totals(priced, ["anchor_id"],
                             {"_total": F.col("_p"), "total_rewards": F.lit(1).cast("long")})
    return counted.select("id", "anchor_id", "ts_ms", F.col("_p").cast("double").alias("points"),
                          F.col("_total").cast("double").alias("total_points"), "total_rewards")


def gift_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gift version with what changed since the previous one, for catalogue audits."""
    return gi.gift_catalogue_changes(gift_changes(spark, data_dir))


def read_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental poll of the gift table after a fixed cursor."""
    return poll_changes(gift_changes(spark, data_dir), DEFAULT_SINCE)


