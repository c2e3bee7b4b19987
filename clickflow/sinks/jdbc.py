"""Appending rows to a database table over JDBC in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str],
               batch_size: int = 5) -> None:
    """Append ``rows`` to ``table``; credentials come from ``properties``.

    Each task inserts its rows in JDBC batches of ``batch_size``.  Re-running a
    batch after a failure may insert copies of the same ids; readers collapse
    them by id and latest ``process_time``.
    """
    (rows.write.mode("append")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str], batch_size: int = 5):
    """A ``foreachBatch`` function appending each micro-batch over JDBC.

    Paired with a 5-second processing-time trigger this flushes at most every
    5 s, in JDBC batches of ``batch_size`` rows.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        write_jdbc(batch, url, table, properties, batch_size)

    return write
