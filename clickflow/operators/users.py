"""First-seen devices and launch counts by province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.select import LAUNCH

MINUTE_MS = 60_000


def launch_rows(events: DataFrame) -> DataFrame:
    """Launch events that name a device."""
    return events.where((F.col("event_type") == LAUNCH) & F.col("device_id").isNotNull())


def flag_first_seen(launches: DataFrame) -> DataFrame:
    """Add ``is_first_seen``: 1 for each device's earliest launch by (ts_ms, seq, id).

    The earliest launch is found with a plain aggregation (partial on the map
    side, so a device with very many launches folds before the shuffle); the
    flag is joined back on the message id, which is unique and spreads evenly.
    """
    firsts = launches.groupBy("device_id").agg(
        F.min(F.struct("ts_ms", "seq", "id")).alias("_first")
    ).select(F.col("_first.id").alias("_first_id"))
    flagged = launches.join(firsts, launches["id"] == firsts["_first_id"], "left")
    return flagged.withColumn("is_first_seen", F.col("_first_id").isNotNull().cast("int")).drop("_first_id")


def launches_by_province(flagged: DataFrame) -> DataFrame:
    """Launch count per (province, is_first_seen); null province is its own group."""
    return flagged.groupBy("province", "is_first_seen").agg(F.count(F.lit(1)).alias("n"))


def running_totals(rows: DataFrame, keys: list[str], totals: dict[str, Column],
                   bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Running sums per ``keys`` group, in (ts_ms, seq, id) order, inclusive.

    ``totals`` maps each output column to the value it sums (``F.lit(1)`` for a
    count).  Instead of one window over a whole group (a single task for a big
    group), values are summed per time bucket, bucket sums become offsets
    through a running sum over the group's buckets (bounded by the time span),
    and a running window within each (group, bucket) adds the rest.  Group keys
    may be null; nulls form a group of their own and are matched null-safely.
    """
    names = list(totals)
    bucketed = rows.withColumn("_bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms)))
    bucketed = bucketed.withColumns({f"_v_{n}": c for n, c in totals.items()})
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_bucket").alias("_o_bucket"),
        *[F.coalesce(F.sum(f"_c_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names])
    within = Window.partitionBy(*keys, "_bucket").orderBy("ts_ms", "seq", "id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed.withColumns({f"_w_{n}": F.sum(f"_v_{n}").over(within) for n in names})
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col("_bucket") == F.col("_o_bucket")]
    joined = numbered.join(offsets, cond, "inner")
    joined = joined.withColumns({n: F.col(f"_off_{n}") + F.col(f"_w_{n}") for n in names})
    helpers = ["_bucket", "_o_bucket", *[f"_o_{k}" for k in keys]]
    for n in names:
        helpers += [f"_v_{n}", f"_w_{n}", f"_off_{n}"]
    return joined.drop(*helpers)


def running_counts(rows: DataFrame, keys: list[str], name: str = "running_n",
                   bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Number of rows in each ``keys`` group up to and including each row."""
    return running_totals(rows, keys, {name: F.lit(1).cast("long")}, bucket_ms)
