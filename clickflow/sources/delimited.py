"""Delimited key/value text lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_delimited(lines: DataFrame, column: str = "line", sep: str = ",") -> DataFrame:
    """First three fields of each non-empty line, split at every ``sep``.

    No quoting or escaping; a missing field is null, extra fields are ignored.
    """
    parts = F.split(F.col(column), re.escape(sep), -1)
    rows = lines.where(F.length(F.col(column)) > 0)
    return rows.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(f"c{i + 1}") for i in range(3)])


def delimited_stream(spark, path: str, sep: str = ","):
    """New text files under ``path`` as a stream of three-column rows."""
    lines = spark.readStream.text(path).withColumnRenamed("value", "line")
    return load_delimited(lines, "line", sep)
