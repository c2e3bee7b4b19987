"""Streaming jobs.

``late_event_counts`` and ``hot_products`` are native streaming aggregations
with an event-time watermark.  The other jobs land each micro-batch's facts
(decoded rows, each message once) in fact tables and, in the same batch,
refresh the results for the keys the batch touched: room counters into a
key-value hash, first-seen flags and launch counts, visits and points, gift
totals.  Every step is a Spark job over the batch and the fact tables; the
checkpoint holds the source positions, the fact tables hold the state.
"""

from __future__ import annotations

import os
from pydoc import locate

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import area as ar
from clickflow.operators import audience as au
from clickflow.operators import gifts as gi
from clickflow.operators import lookups
from clickflow.operators import select as sel
from clickflow.operators import users as us
from clickflow.operators.visits import MIN_STAY_MS
from clickflow.functions.properties import int_property, text_property
from clickflow.operators.decode import decode_all, may_hold_event
from clickflow.plans.gifts import anchor_earnings, anchor_totals
from clickflow.plans.warehouse import load_messages
from clickflow.sinks.console import print_rows
from clickflow.sinks.keyvalue import TableHash
from clickflow.sinks.partitioned import write_partitioned
from clickflow.sources.catalogue import gift_change_stream
from clickflow.sources.dimensions import GIFT_COLUMNS, poll_into_log
from clickflow.streaming import products as sp
from clickflow.streaming import state_functions
from clickflow.streaming.dedup import dealt_by_message, once_per_message
from clickflow.streaming.facts import FactTable
from clickflow.streaming.runner import start
from clickflow.tables import load

KEY = ["topic", "partition", "seq"]
AUDIENCE_HASH = "audience-count"
#: Groups that a room's viewers are spread over.
VIEWER_BLOCKS = 64
#: Groups that rooms are spread over, each divided by viewers.
ROOM_BLOCKS = 16
#: Groups that the rooms of a day are spread over for their counters.
COUNTER_BLOCKS = 256
#: Groups that devices, or pairs of a device and an anchor, are spread over.
DEVICE_BLOCKS = 1024
TOTALS = {"points": gi.POINTS_DECIMAL, "rewards": "long", "unknown": "long"}

# These functions run in Python workers; shipping their modules by value means
# executors need nothing but PySpark, pandas and numpy installed.
cloudpickle.register_pickle_by_value(state_functions)
cloudpickle.register_pickle_by_value(lookups)


def _p(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def _entering_devices(rooms: DataFrame, *columns: str) -> DataFrame:
    """The device of each enter, and ``columns``; unlike a filter, this stays behind the shuffle of ``rooms``."""
    return rooms.select(*columns, F.explode(F.when(F.col("is_enter"), F.array("device_id"))).alias("device_id"))


# Product leaderboard ---------------------------------------------------------

def start_window_counts(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    counts = sp.window_counts_stream(sp.product_stream(records))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", _p(folder, "counts"))
    return [start(writer, _p(folder, "checkpoint"), trigger)]


def start_hot_products(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    counts = sp.window_counts_stream(sp.product_stream(records))
    writer = counts.writeStream.outputMode("append").foreachBatch(sp.rank_batch(_p(folder, "leaders")))
    return [start(writer, _p(folder, "checkpoint"), trigger)]


def read_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_p(folder, "counts"))


def read_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_p(folder, "leaders")).drop("batch_id")


# Event warehouse -------------------------------------------------------------

def start_event_warehouse(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    """Each batch is one load of the warehouse under ``folder``/events, read as any other."""
    loads = records.writeStream.foreachBatch(lambda rows, _epoch: load_messages(rows, _p(folder, "events")))
    return [start(loads, _p(folder, "checkpoint"), trigger)]


# Live audience ---------------------------------------------------------------

def start_live_audience(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    """Room detail and room counters: two queries on one source, each with its checkpoint.

    Detail: room events (each message once) appended by date and hour.  Counters: each batch's
    changes are summed where messages are found to be new, and again per room and day in blocks of
    rooms, where the running counters are state; a batch neither reads nor writes earlier ones.  They are upserted into
    the key-value hash with every batch or, with ``settings["refresh_seconds"]``, by timers that far
    apart.  That choice is kept in the checkpoint, so a job cannot change it later.
    """
    store = TableHash(spark, _p(folder, "kv"), AUDIENCE_HASH)
    decoded = decode_all(may_hold_event(records, sel.ROOM_ENTER, sel.ROOM_LEAVE))
    detail = once_per_message(sel.audience_detail(decoded, "topic", "partition", "seq"))

    def detail_batch(rows: DataFrame, _epoch: int) -> None:
        write_partitioned(rows.drop(*KEY), _p(folder, "detail"))

    rooms = dealt_by_message(au.room_rows(decoded).select(*KEY, "anchor_id", "date", "device_id", "is_enter"))
    enter, none = F.col("is_enter").cast("long"), F.lit(0).cast("long")
    messages = once_per_message(
        rooms.select(*KEY, "anchor_id", "date", "device_id", none.alias("uv"), enter.alias("pv"), (2 * enter - 1).alias("online")),
        state_functions.sum_changes, state_functions.COUNTERS_SCHEMA)
    # Each viewer's first enter of a room and day.
    enters = _entering_devices(rooms, "anchor_id", "date")
    viewers = enters.dropDuplicates(["anchor_id", "date", "device_id"]).select(
        "anchor_id", "date", F.lit(1).cast("long").alias("uv"), none.alias("pv"), none.alias("online"))
    refresh = (settings or {}).get("refresh_seconds")
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(COUNTER_BLOCKS))
    counters = messages.unionByName(viewers).withColumn("block", block).groupBy("date", "block").transformWithStateInPandas(
        state_functions.RoomCounters(refresh and int(1000 * refresh)), state_functions.COUNTERS_SCHEMA, "append",
        "processingTime" if refresh else "none")

    def counter_batch(batch: DataFrame, epoch: int) -> None:
        store.write(au.snapshot_key_values(batch), epoch)

    return [start(detail.writeStream.foreachBatch(detail_batch), _p(folder, "checkpoint-detail"), trigger),
            start(counters.writeStream.outputMode("append").foreachBatch(counter_batch), _p(folder, "checkpoint-counters"), trigger)]


def read_audience(spark: SparkSession, folder: str) -> DataFrame:
    content = TableHash(spark, _p(folder, "kv"), AUDIENCE_HASH).content()
    parts = F.split("value", ",")
    return content.select(
        F.regexp_extract("field", r"^(.*)-([0-9]{8})$", 1).alias("anchor_id"),
        F.regexp_extract("field", r"^(.*)-([0-9]{8})$", 2).alias("date"),
        parts[0].cast("long").alias("uv"), parts[1].cast("long").alias("pv"),
        parts[2].cast("long").alias("online"))


# Idle rooms ------------------------------------------------------------------

def start_idle_rooms(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    """All-time room counters that restart after a day without events.

    The spells of each room are state, and every batch stores those that it changes, so its work does
    not grow with the history.  Events are summed by room and hour where messages are found to be new,
    and viewers by blocks of devices, so a popular room reaches its own state as a few sums.
    """
    rooms = au.room_rows(decode_all(may_hold_event(records, sel.ROOM_ENTER, sel.ROOM_LEAVE)))
    rooms = dealt_by_message(rooms.select(*KEY, "anchor_id", "device_id", "ts_ms", "is_enter"))
    events = once_per_message(rooms, state_functions.sum_room_hours, state_functions.ROOM_PART_SCHEMA)
    viewers = _entering_devices(rooms, "anchor_id", "ts_ms").select(
        "anchor_id", "device_id", "ts_ms", F.pmod(F.xxhash64("anchor_id"), F.lit(ROOM_BLOCKS)).alias("rooms"),
        F.pmod(F.xxhash64("device_id"), F.lit(VIEWER_BLOCKS)).alias("viewers")).groupBy("rooms", "viewers").transformWithStateInPandas(
        state_functions.ViewerHours(), state_functions.ROOM_PART_SCHEMA, "append", "none")
    spells = events.unionByName(viewers).groupBy("anchor_id").transformWithStateInPandas(
        state_functions.RoomSpells(au.IDLE_MS), state_functions.SPELL_SCHEMA, "append", "none")
    store = FactTable(spark, _p(folder, "spells"), ["anchor_id", "start_ms", "batch_id"])
    return [start(spells.writeStream.outputMode("append").foreachBatch(store.append), _p(folder, "checkpoint"), trigger)]


def read_idle_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """The latest counters of every spell, numbered in time order."""
    rows = FactTable(spark, _p(folder, "spells"), []).rows()
    latest = rows.groupBy("anchor_id", "start_ms").agg(
        F.max_by(F.struct("end_ms", "uv", "pv", "online", "gone"), "batch_id").alias("now")).where("not now.gone")
    order = Window.partitionBy("anchor_id").orderBy("start_ms")
    return latest.select("anchor_id", F.row_number().over(order).alias("spell"), "start_ms",
                         "now.end_ms", "now.uv", "now.pv", "now.online")


# Popularity ------------------------------------------------------------------

def start_live_popularity(spark: SparkSession, records: DataFrame, folder: str, settings=None, trigger=None):
    """Popularity from state per (device, anchor), many pairs to a group.

    Each batch hands a pair's new events to its state, which derives the visits
    of the hours they touch anew and emits only changes (+1 when a visit starts
    scoring, -1 when a late event stops it).  The deltas are appended per batch,
    with the event time reached; points are their sum per anchor, each from
    60 s after its enter on.
    """
    rooms = au.room_rows(decode_all(may_hold_event(records, sel.ROOM_ENTER, sel.ROOM_LEAVE))).select(
        *KEY, "append_time", "id", "ts_ms", "device_id", "anchor_id", "is_enter")
    # No event is newer than its arrival, so a device whose clock is ahead does not move event time.
    rooms = once_per_message(rooms.withColumn("clock_ms", F.least("ts_ms", F.unix_millis("append_time")))).drop("append_time")
    block = F.pmod(F.xxhash64("device_id", "anchor_id"), F.lit(DEVICE_BLOCKS))
    deltas = rooms.withColumn("block", block).groupBy("block").transformWithStateInPandas(
        state_functions.RoomVisits(), state_functions.VISIT_DELTA_SCHEMA, "append", "none")
    store = FactTable(spark, _p(folder, "deltas"), ["device_id", "anchor_id", "enter_id", "delta", "batch_id"])

    def batch(rows: DataFrame, epoch: int) -> None:
        store.append(rows.groupBy("device_id", "anchor_id", "enter_id", "delta").agg(F.max("enter_ms").alias("enter_ms")), epoch)

    return [start(deltas.writeStream.outputMode("append").foreachBatch(batch), _p(folder, "checkpoint"), trigger)]


def read_popularity(spark: SparkSession, folder: str, by: str = "anchor_id", finished: bool = False) -> DataFrame:
    """Points so far: of visits whose enter is 60 s old in event time, or of all once the input has ``finished``."""
    deltas = FactTable(spark, _p(folder, "deltas"), []).rows()
    visits = deltas.where("delta != 0").groupBy("device_id", "anchor_id", "enter_id").agg(
        F.sum("delta").alias("score"), F.max("enter_ms").alias("enter_ms")).where("score > 0")
    if not finished:
        reached = deltas.where("delta = 0").agg(F.max("enter_ms")).first()[0]
        visits = visits.where(F.col("enter_ms") + MIN_STAY_MS <= F.lit(reached))
    return visits.groupBy(by).agg(F.count(F.lit(1)).alias("points"))


# Gifts -----------------------------------------------------------------------

def start_anchor_gifts(spark: SparkSession, records: DataFrame, folder: str, settings: dict, trigger=None):
    """Gift earnings by anchor, corrected when the catalogue gets a version for earlier rewards.

    With ``settings["gift_reader"]``, a function (or its dotted name) that gives the catalogue rows changed
    after a moment, the catalogue is a stream too, and a change alone corrects the totals.  Otherwise it
    is read on every batch: ``settings["gift_changes"]`` is a table of all its versions;
    ``settings["gift_table"]`` instead is one that holds each gift's present row, and is polled into a
    log of versions.  With ``settings["console"]`` the totals that a batch changes are printed.
    """
    facts = FactTable(spark, _p(folder, "rewards"), KEY)
    versions = FactTable(spark, _p(folder, "gift-versions"), ["id", "update_time"])
    running = FactTable(spark, _p(folder, "running"), ["anchor_id", "batch_id"])
    catalogue = settings.get("gift_changes") or _p(folder, "gift-log")
    ev = sel.rewards(decode_all(may_hold_event(records, sel.REWARD)))
    rewards = ev.select(*KEY, "append_time", "id", "ts_ms", text_property("anchor_id").alias("anchor_id"),
                        int_property("gift_id").alias("gift_id"))
    rewards = rewards.where(F.col("anchor_id").isNotNull() & F.col("gift_id").isNotNull())
    rewards = once_per_message(rewards).drop("append_time")
    reader = settings.get("gift_reader")
    if reader:
        changes = gift_change_stream(spark, locate(reader) if isinstance(reader, str) else reader)
        rewards = rewards.unionByName(changes.select(F.struct(*GIFT_COLUMNS).alias("change")), allowMissingColumns=True)

    def totals(rows: DataFrame, catalogue_rows: DataFrame, sign: int = 1) -> DataFrame:
        priced = anchor_totals(gi.enrich_gifts_as_of(rows, gi.gift_validity_ranges(catalogue_rows)))
        return priced if sign > 0 else priced.select("anchor_id", *[(-F.col(c)).alias(c) for c in TOTALS])

    def batch(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        fresh = rows.where("change is null").drop("change") if reader else rows
        facts.append(fresh, epoch)
        if settings.get("gift_table"):
            poll_into_log(spark, spark.read.parquet(settings["gift_table"]), catalogue)
        known, earlier = versions.read(before=epoch), facts.read(before=epoch)
        arrived = rows.where("change is not null").select("change.*") if reader else spark.read.parquet(catalogue)
        changes = gi.gift_versions(arrived.select(*GIFT_COLUMNS))
        new = (changes if known is None else changes.join(known, ["id", "update_time"], "left_anti")).persist()
        if not new.isEmpty():
            versions.append(new, epoch)
        every = new if known is None else known.select(*GIFT_COLUMNS).union(new.select(*GIFT_COLUMNS))
        change = totals(fresh, every)
        if known is not None and earlier is not None and not new.isEmpty():
            # Earlier rewards of these gifts: add them at their new price, take them out at the old one.
            touched = earlier.join(new.select(F.col("id").alias("gift_id")).distinct(), "gift_id", "left_semi")
            change = change.union(totals(touched, every)).union(totals(touched, known, -1))
        # Totals are additive: each batch stores its own, and a running total is their sum.
        running.append(change.groupBy("anchor_id").agg(*[F.sum(c).cast(TOTALS[c]).alias(c) for c in TOTALS])
                       .where("points != 0 or rewards != 0 or unknown != 0"), epoch)
        if settings.get("console") and running.rows() is not None:
            now = read_running_gifts(spark, folder).where((F.col("batch_id") == epoch) & F.col("changed"))
            print_rows(now.select("anchor_id", "points", "rewards"), _p(folder, f"console/batch_id={epoch}"))
        new.unpersist()
        rows.unpersist()

    return [start(rewards.writeStream.foreachBatch(batch), _p(folder, "checkpoint"), trigger)]


def read_running_gifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each anchor's running total after every batch that touched it, and whether it ``changed`` points or rewards."""
    deltas = FactTable(spark, _p(folder, "running"), []).rows()
    upto = Window.partitionBy("anchor_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select("anchor_id", "batch_id",
                         F.sum("points").over(upto).cast("double").alias("points"),
                         F.sum("rewards").over(upto).alias("rewards"),
                         F.sum("unknown").over(upto).alias("unknown"),
                         F.expr("points != 0 or rewards != 0").alias("changed"))


def read_printed_gifts(spark: SparkSession, folder: str) -> DataFrame:
    """The last line printed for each anchor."""
    lines = spark.read.schema("value string, batch_id long").text(_p(folder, "console"))
    rows = lines.select("batch_id", F.from_json("value", "anchor_id string, points double, rewards long").alias("r"))
    last = rows.groupBy("r.anchor_id").agg(F.max_by("r", "batch_id").alias("r"))
    return last.select("anchor_id", "r.points", "r.rewards")


def read_anchor_gifts(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    facts = FactTable(spark, _p(folder, "rewards"), KEY)
    priced = gi.enrich_gifts_as_of(facts.read(), gi.gift_validity_ranges(changes))
    return anchor_earnings(priced).select("anchor_id", "trail", "points", "rewards", "unknown")


# New users -------------------------------------------------------------------

LAUNCH_COLUMNS = [*KEY, "id", "ts_ms", "device_id", "is_new", "latitude", "longitude", "province", "city", "region"]


def start_new_users(spark: SparkSession, records: DataFrame, folder: str, settings: dict, trigger=None):
    """Launches of new and returning devices by province.

    ``settings["dimensions"]`` is a folder with ``area_dict`` and ``geocoder_responses``.  With
    ``settings["resolver"]``, a function (latitude, longitude) -> (status, body) or its dotted name, each
    batch asks once for every point that nothing covers, and its answers serve later batches.
    """
    facts = FactTable(spark, _p(folder, "launches"), KEY)
    dims = settings["dimensions"]
    # The dictionary and geocoder answers are loaded once per run.
    areas = ar.read_area_dictionary(load(spark, dims, "area_dict")).persist()
    answers = ar.with_geocoded_area(load(spark, dims, "geocoder_responses")).persist()
    resolver = settings.get("resolver")
    resolver = locate(resolver) if isinstance(resolver, str) else resolver
    asked = FactTable(spark, _p(folder, "geocoder-answers"), ["latitude", "longitude"])
    rolling = FactTable(spark, _p(folder, "rolling"), ["province", "is_first_seen", "batch_id"])
    launches = us.launch_rows(decode_all(may_hold_event(records, sel.LAUNCH))).select(*LAUNCH_COLUMNS, "append_time")
    launches = once_per_message(launches).drop("append_time")
    block = F.pmod(F.xxhash64("device_id"), F.lit(DEVICE_BLOCKS))
    flagged = launches.withColumn("block", block).groupBy("block").transformWithStateInPandas(
        state_functions.FirstLaunches(), state_functions.FLAGGED_SCHEMA, "append", "none")

    def batch(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        located, known = ar.enrich_area_left(rows, areas), answers
        if resolver:
            earlier = asked.read(before=epoch)
            if earlier is not None:
                known = known.union(ar.with_geocoded_area(earlier))
            points = ar.points_to_geocode(located.where("not matched")).join(known, ["latitude", "longitude"], "left_anti")
            # A point without an answer in time is asked again with its next launch.
            asked.append(ar.geocode_points(points, resolver).where("status is not null"), epoch)
            if (every := asked.read()) is not None:
                known = answers.union(ar.with_geocoded_area(every))
        located = ar.fill_missing_area(located, known, listed_cells=False)
        facts.append(located.select(*KEY, "id", "ts_ms", "device_id", "province", "is_first_seen"), epoch)
        # Rolling counts of this batch, stored per batch.
        rolling.append(us.launches_by_province(located), epoch)
        rows.unpersist()

    return [start(flagged.writeStream.outputMode("append").foreachBatch(batch), _p(folder, "checkpoint"), trigger)]


def read_new_users(spark: SparkSession, folder: str) -> DataFrame:
    return us.launches_by_province(FactTable(spark, _p(folder, "launches"), KEY).read())


STREAMS = {
    "late_event_counts": start_window_counts,
    "hot_products_stream": start_hot_products,
    "event_warehouse_stream": start_event_warehouse,
    "live_audience_stream": start_live_audience,
    "idle_room_stream": start_idle_rooms,
    "live_popularity_stream": start_live_popularity,
    "anchor_gifts_stream": start_anchor_gifts,
    "write_console": lambda spark, records, folder, settings, trigger=None: start_anchor_gifts(
        spark, records, folder, {**settings, "console": True}, trigger),
    "new_users_stream": start_new_users,
}
