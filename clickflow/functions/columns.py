"""Scalar column helpers: message ids, epoch-millisecond time, load time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Epoch milliseconds of 0001-01-01 and 10000-01-01: outside this range a
# timestamp cannot be formatted, so such times give null instead of failing.
MIN_FORMATTABLE_MS = -62_135_596_800_000
MAX_FORMATTABLE_MS = 253_402_300_800_000


def record_id(topic: str | Column = "topic", partition: str | Column = "partition",
              offset: str | Column = "offset") -> Column:
    """Replay-stable message id ``topic-partition-offset`` (decimal, unpadded)."""
    return F.concat_ws("-", F.col(topic) if isinstance(topic, str) else topic,
                       (F.col(partition) if isinstance(partition, str) else partition).cast("string"),
                       (F.col(offset) if isinstance(offset, str) else offset).cast("string"))


def _in_range(ms: Column) -> Column:
    return (ms >= F.lit(MIN_FORMATTABLE_MS)) & (ms < F.lit(MAX_FORMATTABLE_MS))


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; null when not representable."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def epoch_ms(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def day_of_ms(ms: str | Column) -> Column:
    """UTC calendar day of epoch milliseconds as ``yyyyMMdd``.

    Computed from whole days since the epoch, so it does not depend on the
    session time zone.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.when(_in_range(ms), F.date_format(F.date_from_unix_date(days), "yyyyMMdd"))


def hour_of_ms(ms: str | Column) -> Column:
    """UTC hour of epoch milliseconds as two digits ``00``-``23``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    hour = F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24))
    return F.when(_in_range(ms), F.lpad(hour.cast("string"), 2, "0"))


def date_hour_columns(ms: str | Column) -> dict[str, Column]:
    return {"date": day_of_ms(ms), "hour": hour_of_ms(ms)}


def process_time_now() -> Column:
    """Load time truncated to whole seconds.

    ``current_timestamp()`` is fixed once per query, so every row written by one
    run or micro-batch carries the same value.
    """
    return F.date_trunc("second", F.current_timestamp())
