"""Small tables for tests of whole jobs."""

from __future__ import annotations

import os


def write_tables(spark, folder, **tables) -> str:
    """Write each ``name=(rows, schema)`` as a Parquet table and return the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)
