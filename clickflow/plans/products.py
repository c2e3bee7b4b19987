"""Product leaderboard jobs over sliding and tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import products as pr
from clickflow.plans.inputs import products

TEN_MINUTES_MS = 10 * 60_000
ONE_MINUTE_MS = 60_000
TEN_SECONDS_MS = 10_000
TOP_N = 3


def time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product event with every 10-minute window (sliding by 1 minute) holding it."""
    return pr.time_windows(products(spark, data_dir), TEN_MINUTES_MS, ONE_MINUTE_MS) \
        .select("id", "ts_ms", "window_start", "window_end")


def product_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product events per sliding window, event type, category and product."""
    return pr.product_window_counts(products(spark, data_dir), TEN_MINUTES_MS, ONE_MINUTE_MS)


def hot_products(spark: SparkSession, data_dir: str, size_ms: int = TEN_MINUTES_MS,
                 slide_ms: int = ONE_MINUTE_MS, n: int = TOP_N) -> DataFrame:
    """Top ``n`` products per window, event type and category."""
    counts = pr.product_window_counts(products(spark, data_dir), size_ms, slide_ms)
    return pr.top_products(counts, n)


def hot_products_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard over 10-second tumbling windows."""
    return hot_products(spark, data_dir, TEN_SECONDS_MS, TEN_SECONDS_MS)


def top_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's leaders as one ordered list per window, event type and category."""
    return pr.top_product_lists_from_ranks(hot_products(spark, data_dir))


def leaderboard_messages(lists: DataFrame) -> DataFrame:
    """Leaderboard lists as JSON message values (window bounds in epoch ms)."""
    return lists.select(F.to_json(F.struct(
        F.unix_millis("window_start").alias("window_start"),
        F.unix_millis("window_end").alias("window_end"),
        "event_type", "category_id", "top")).alias("value"))
