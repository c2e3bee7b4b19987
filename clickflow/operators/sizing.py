"""Keys for joins whose sides may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F


def null_safe_key(key, salt) -> "F.Column":
    """Join key that spreads rows whose key is null.

    In a shuffled equi-join every null key hashes to the same partition, so a
    table with many null keys (events without coordinates, say) piles them on
    one task.  Such rows never match; giving each a distinct key that no real
    key can equal (a NUL-prefixed row id) spreads them evenly.  Pair it with a
    ``key IS NOT NULL`` condition so they still never match.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))
