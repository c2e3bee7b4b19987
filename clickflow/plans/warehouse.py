"""Event warehouse jobs: replay-safe loads, merges, compaction and reports.

Every job that stores rows writes under a folder it is given (or a fresh
folder in the session's shared checkpoint location) and reads its result back
from storage, so what it returns is what a later reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import decode as dec
from clickflow.operators import select as sel
from clickflow.operators import warehouse as wh
from clickflow.plans.inputs import KEY, decoded, once, records, stage
from clickflow.session import work_dir
from clickflow.sinks.partitioned import PARTITION_KEYS, overwrite_partitions, read_partitioned, write_partitioned
from clickflow.tables import load

REJECT_COLUMNS = ["id", "topic", "partition", "seq", "append_time", "value", "reason"]
WAREHOUSE_SCHEMA = T.StructType([
    *sel.DETAIL_SCHEMA,
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("append_time", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def _detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = once(decoded(spark, data_dir).select(
        *KEY, "id", "device_id", "event_type", "is_new", "os", "province", "channel",
        "device_type", "ts_ms"))
    return sel.event_detail(ev)


def load_messages(messages: DataFrame, table: str) -> None:
    """Append messages to the warehouse in one pass: event detail, and rejects with their reason.

    Rows are stored by outcome, date and hour.  Appending is replay-safe because both
    readers count a message once (see :func:`read_detail` and :func:`read_rejects`).
    """
    rejected = F.col("reason").isNotNull()
    parsed = dec.event_columns(dec.parse_messages(messages), "reason", F.when(rejected, F.col("text")).alias("value"))
    rows = dec.distinct_messages(parsed.drop("latitude", "longitude", "city", "region", "properties"))
    stored = sel.event_detail(rows, *REJECT_COLUMNS[1:], F.when(rejected, "rejected").otherwise("accepted").alias("outcome"))
    write_partitioned(stored, table, keys=["outcome", *PARTITION_KEYS])


def _outcome(spark: SparkSession, table: str, outcome: str) -> DataFrame:
    """The stored rows of one outcome; the scan skips the folders of the other."""
    return read_partitioned(spark, table, WAREHOUSE_SCHEMA).where(F.col("outcome") == outcome)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined messages, each once however often it was loaded."""
    return _outcome(spark, table, "rejected").select(*REJECT_COLUMNS).dropDuplicates(["id"])


def read_detail(spark: SparkSession, table: str) -> DataFrame:
    """The stored detail with replays collapsed."""
    return wh.latest_detail(_outcome(spark, table, "accepted").select(*sel.DETAIL_COLUMNS))


def event_warehouse(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load every event into a date/hour partitioned table and read it back with replays collapsed."""
    table = table or work_dir(spark, "event-warehouse")
    load_messages(records(spark, data_dir), table)
    return read_detail(spark, table)


def write_partitioned_detail(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store event detail by date and hour; report the rows of each stored partition."""
    path = path or work_dir(spark, "event-detail")
    write_partitioned(_detail_rows(spark, data_dir), path)
    stored = read_partitioned(spark, path, sel.DETAIL_SCHEMA)
    return stored.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))


def latest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed detail with replays collapsed: newest version per (date, hour, id)."""
    return wh.latest_detail(load(spark, data_dir, "detail_landed"))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly warehouse report per event type over the replay-collapsed detail."""
    return wh.hourly_event_counts(wh.latest_detail(load(spark, data_dir, "detail_landed")))


def _landed_copy(spark: SparkSession, data_dir: str, path: str) -> None:
    landed = load(spark, data_dir, "detail_landed").select(*sel.DETAIL_COLUMNS)
    write_partitioned(landed, path, mode="overwrite")


def in_partitions_of(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored detail in the hours that ``rows`` have; the scan skips all other partitions."""
    partition = F.concat_ws("-", "date", "hour")
    hours = [r[0] for r in rows.select(partition).distinct().collect()]  # one per hour of the load
    return stored.where(partition.isin(hours))


def merge_into(spark: SparkSession, table: str, new_rows: DataFrame, staging: str) -> None:
    """Upsert ``new_rows`` into the partitioned ``table``.

    Only partitions that receive rows are read, merged and rewritten; the
    merged partitions are staged first, because a table cannot be overwritten
    while the same job reads it.
    """
    new_rows = stage(spark, new_rows, "new-detail")
    affected = in_partitions_of(read_partitioned(spark, table, sel.DETAIL_SCHEMA), new_rows)
    merged = wh.merge_detail(affected, new_rows)
    write_partitioned(merged, staging, mode="overwrite")
    overwrite_partitions(read_partitioned(spark, staging, sel.DETAIL_SCHEMA), table)


def merge_detail(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert this run's event detail into a copy of the landed table; return the merged table."""
    table = table or work_dir(spark, "detail-merge")
    _landed_copy(spark, data_dir, table)
    merge_into(spark, table, _detail_rows(spark, data_dir), table.rstrip("/") + "-staging")
    # Partitions the load did not touch are stored as they were (replays
    # included); readers see them through the replay-collapsing view.
    return wh.latest_detail(read_partitioned(spark, table, sel.DETAIL_SCHEMA))


def compact(spark: SparkSession, table: str, staging: str) -> DataFrame:
    """Compact ``table`` in place; returns the per-partition report.

    Partitions without replays (rows == ids) are left untouched; the others
    are rewritten with their newest versions only.
    """
    stored = read_partitioned(spark, table, sel.DETAIL_SCHEMA)
    report = wh.partition_report(stored)
    report.write.mode("overwrite").parquet(staging + "-report")
    report = spark.read.parquet(staging + "-report")
    dirty = report.where(F.col("rows_before") > F.col("ids")).select("date", "hour")
    rows = wh.latest_detail(stored.join(dirty, ["date", "hour"], "left_semi"))
    write_partitioned(rows, staging, mode="overwrite")
    overwrite_partitions(read_partitioned(spark, staging, sel.DETAIL_SCHEMA), table)
    return report


def compact_detail_partitions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Compact a copy of the landed table in place; report what each partition lost."""
    table = table or work_dir(spark, "detail-compact")
    _landed_copy(spark, data_dir, table)
    return compact(spark, table, table.rstrip("/") + "-staging")
