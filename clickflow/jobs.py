"""Stand-alone job runner: ``python -m clickflow.jobs settings.json``.

The settings file (JSON) names the job and its inputs and sinks, e.g.::

    {"job": "hot_products",
     "input": "/data/landing",            # folder holding the input tables
     "output": "/data/out/hot_products",   # where the result table goes
     "format": "parquet",                  # output format
     "mode": "overwrite",
     "spark": {"spark.sql.shuffle.partitions": "2000"}}

Streaming jobs take their stream settings (checkpoint, trigger, sinks) from
the same file; see ``clickflow.streaming.runner``.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickflow.plans import audience, geo, gifts, ingest, journeys, products, reports, sinks, users, visits, warehouse
from clickflow.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

# Every batch job by name.
JOBS: dict[str, Job] = {
    "decode_events": ingest.decode_events,
    "reject_malformed": ingest.reject_malformed,
    "reject_report": ingest.reject_report,
    "filter_event_types": ingest.filter_event_types,
    "with_record_id": ingest.with_record_id,
    "with_date_hour": ingest.with_date_hour,
    "with_properties": ingest.with_properties,
    "with_process_time": ingest.with_process_time,
    "with_geohash": ingest.with_geohash,
    "event_detail": ingest.event_detail,
    "audience_detail": ingest.audience_detail,
    "read_topic_values": ingest.read_topic_values,
    "read_topic_records": ingest.read_topic_records,
    "arrival_lag_report": ingest.arrival_lag_report,
    "read_area_dictionary": geo.read_area_dictionary,
    "with_geocoded_area": geo.with_geocoded_area,
    "enrich_area_inner": geo.enrich_area_inner,
    "enrich_area_left": geo.enrich_area_left,
    "fill_missing_area": geo.fill_missing_area,
    "points_to_geocode": geo.points_to_geocode,
    "unmatched_geohash_cells": geo.unmatched_geohash_cells,
    "current_gifts": gifts.current_gifts,
    "gift_validity_ranges": gifts.gift_validity_ranges,
    "enrich_gifts": gifts.enrich_gifts,
    "enrich_gifts_as_of": gifts.enrich_gifts_as_of,
    "anchor_gifts": gifts.anchor_gifts,
    "running_gift_points": gifts.running_gift_points,
    "read_dimension_changes": gifts.read_dimension_changes,
    "gift_catalogue_changes": gifts.gift_catalogue_changes,
    "time_windows": products.time_windows,
    "product_window_counts": products.product_window_counts,
    "hot_products": products.hot_products,
    "hot_products_tumbling": products.hot_products_tumbling,
    "top_product_lists": products.top_product_lists,
    "live_audience": audience.live_audience,
    "audience_snapshots": audience.audience_snapshots,
    "snapshot_key_values": audience.snapshot_key_values,
    "expire_idle_rooms": audience.expire_idle_rooms,
    "audience_uv_approx": audience.audience_uv_approx,
    "viewer_reach": audience.viewer_reach,
    "pair_visits": visits.pair_visits,
    "qualify_dwell": visits.qualify_dwell,
    "apply_cooldown": visits.apply_cooldown,
    "live_popularity": visits.live_popularity,
    "popularity_by_device": visits.popularity_by_device,
    "flag_first_seen": users.flag_first_seen,
    "new_users_by_province": users.new_users_by_province,
    "new_users_dictionary_only": users.new_users_dictionary_only,
    "running_launch_counts": users.running_launch_counts,
    "new_users_approx": users.new_users_approx,
    "latest_detail": warehouse.latest_detail,
    "hourly_event_counts": warehouse.hourly_event_counts,
    "event_warehouse": warehouse.event_warehouse,
    "write_partitioned_detail": warehouse.write_partitioned_detail,
    "merge_detail": warehouse.merge_detail,
    "compact_detail_partitions": warehouse.compact_detail_partitions,
    "launch_funnel": journeys.launch_funnel,
    "launch_retention": journeys.launch_retention,
    "next_products": journeys.next_products,
    "peak_viewers": journeys.peak_viewers,
    "room_products": journeys.room_products,
    "top_supporters": gifts.top_supporters,
    "daily_room_report": reports.daily_room_report,
    "hourly_room_report": reports.hourly_room_report,
    "load_delimited": sinks.load_delimited,
    "write_key_value": sinks.write_key_value,
    "write_topic": sinks.write_topic,
}

# Columns whose values depend on the run (load times), not on the input.
RUN_DEPENDENT = {
    "with_process_time": ("process_time",),
    "event_detail": ("process_time",),
    "audience_detail": ("process_time",),
    "event_warehouse": ("process_time",),
    "merge_detail": ("process_time",),
}

# Columns the expected-result SQL does not state: run-dependent ones, and the
# decoded properties map (checked key by key through with_properties).
UNSTATED_COLUMNS = {**RUN_DEPENDENT, "decode_events": ("properties",)}

# Jobs whose expected-result SQL returns nested lists.
NESTED_RESULTS = {"top_product_lists", "write_topic"}


def _audience_outputs(spark: SparkSession, data_dir: str, settings: dict) -> None:
    """Room detail rows to ``detail`` and key-value pairs to the ``kv`` hash."""
    from clickflow.operators import audience as au
    from clickflow.plans.inputs import rooms
    from clickflow.sinks.keyvalue import TableHash
    from clickflow.sinks.partitioned import write_partitioned

    if settings.get("detail"):
        write_partitioned(ingest.audience_detail(spark, data_dir), settings["detail"])
    if settings.get("kv"):
        store = TableHash(spark, settings["kv"], settings.get("hash", "audience-count"))
        store.write(au.snapshot_key_values(au.audience_counters(rooms(spark, data_dir))),
                    int(settings.get("version", time.time_ns() // 1000)))


def _leaderboard_outputs(spark: SparkSession, data_dir: str, settings: dict) -> None:
    """Leaderboard lists published to a Kafka topic or a topic folder."""
    from clickflow.sinks.topic import write_kafka, write_topic_files

    messages = products.leaderboard_messages(products.top_product_lists(spark, data_dir))
    if settings.get("kafka"):
        write_kafka(messages, settings["kafka"], settings.get("topic", "hot_products"))
    elif settings.get("topic_path"):
        write_topic_files(messages, settings["topic_path"])


# Side outputs a stand-alone run performs besides storing the job's result.
SIDE_OUTPUTS = {
    "live_audience": _audience_outputs,
    "hot_products": _leaderboard_outputs,
}

# Jobs that store a table of their own; the settings key ``table`` names it.
TABLE_JOBS = {"event_warehouse", "merge_detail", "compact_detail_partitions"}


def load_settings(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def run(settings: dict, spark: SparkSession | None = None) -> DataFrame:
    """Run the batch job named in ``settings`` and store its result."""
    spark = spark or build_session(settings.get("app_name", settings["job"]),
                                   settings.get("master"), settings.get("spark"))
    name = settings["job"]
    if name in TABLE_JOBS and settings.get("table"):
        result = JOBS[name](spark, settings["input"], settings["table"])
    else:
        result = JOBS[name](spark, settings["input"])
    if name in SIDE_OUTPUTS:
        SIDE_OUTPUTS[name](spark, settings["input"], settings)
    if settings.get("output"):
        (result.write.mode(settings.get("mode", "overwrite"))
         .format(settings.get("format", "parquet")).save(settings["output"]))
    return result


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        print("usage: python -m clickflow.jobs SETTINGS.json", file=sys.stderr)
        return 2
    settings = load_settings(argv[0])
    if settings.get("stream"):
        from clickflow.streaming.runner import run_stream
        run_stream(settings)
    else:
        run(settings)
    return 0


if __name__ == "__main__":
    sys.exit(main())
