"""A Bloom filter of keys, built and queried with Spark SQL.

The filter is ``bits`` bits with ``hashes`` hash functions (xxhash64 of the
key with a per-function salt).  It is stored as rows of words: word ``w``
holds bits ``64w .. 64w+63`` and the days on which they were first set, so one
table answers for every day.  It has at most ``bits / 64`` rows and answers
"maybe seen" with false positives but never a false negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_BITS = 1 << 20
DEFAULT_BITS = LEAST_BITS
DEFAULT_HASHES = 5


def bits_for(keys: int) -> int:
    """A power of two with ten bits a key or more: at most 1% false positives with five hashes."""
    return max(LEAST_BITS, 1 << (10 * keys).bit_length())


def _positions(key: Column, bits: int, hashes: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(hashes)])


def _bit(position: str) -> Column:
    """The bit of ``position`` within its 64-bit word, as a long mask."""
    return F.expr(f"shiftleft(1L, CAST(pmod({position}, 64) AS INT))")


def daily_filter(keys: DataFrame, key: str, day: str, bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES) -> DataFrame:
    """The filter of every day at once: each ``word`` with the days that set more of its bits.

    ``history`` holds (day, bits first set on that day).  As bits are only ever added, it has at most
    64 entries however many days there are.
    """
    set_bits = keys.select(F.col(day).alias("day"), F.explode(_positions(F.col(key), bits, hashes)).alias("_p"))
    daily = set_bits.groupBy("day", F.shiftright("_p", 6).alias("word")).agg(F.bit_or(_bit("_p")).alias("mask"))
    earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.bit_or("mask").over(earlier), F.lit(0).cast("long"))
    fresh = daily.withColumn("mask", F.col("mask").bitwiseAND(F.bitwise_not(known))).where("mask != 0")
    return fresh.groupBy("word").agg(F.collect_list(F.struct("day", "mask")).alias("history"))


def seen_before(rows: DataFrame, key: str, day: str, row_id: str, filters: DataFrame,
                bits: int = DEFAULT_BITS, hashes: int = DEFAULT_HASHES) -> DataFrame:
    """``rows`` with ``maybe_seen``: true when days before the row's own set every hashed bit of its key.

    Each row's positions are looked up by a join, which Spark turns into a broadcast when the
    filter is small, and counted back per ``row_id``.
    """
    probes = rows.select(row_id, F.col(day).alias("_day"), F.explode(_positions(F.col(key), bits, hashes)).alias("_p"))
    probes = probes.select(row_id, "_day", F.shiftright("_p", 6).alias("word"), _bit("_p").alias("_bit"))
    is_set = F.exists("history", lambda h: (h["day"] < F.col("_day")) & (h["mask"].bitwiseAND(F.col("_bit")) != 0))
    hits = probes.join(filters, "word").groupBy(row_id).agg(F.count_if(is_set).alias("_hits"))
    return rows.join(hits, row_id, "left").withColumn(
        "maybe_seen", F.coalesce(F.col("_hits"), F.lit(0)) == hashes).drop("_hits")
