"""Hand-built cases with expected values: messages, prices, areas and reruns."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickflow.operators import area, gifts
from clickflow.operators.decode import decode_events, reject_malformed

NOON = dt.datetime(2026, 5, 10, 12, tzinfo=dt.timezone.utc)
EVENT = '{"eventId": "liveReward", "timestamp": 1778414400000, "properties": {"gift_id": %s, "anchor_id": 5}}'


def changes(spark, rows):
    return spark.createDataFrame(rows, "id int, name string, points double, update_time timestamp, deleted int")


def test_a_listed_gift_keeps_its_missing_name(spark):
    current = gifts.current_gifts(changes(spark, [(1, None, 2.0, NOON, 0)]))
    got = gifts.enrich_gifts(spark.createDataFrame([(1,), (2,)], "gift_id int"), current).collect()
    assert {(r.gift_id, r.name, r.points) for r in got} == {(1, None, 2.0), (2, "2", None)}


def test_a_version_prices_no_reward_before_its_microsecond(spark):
    ms = int(NOON.timestamp() * 1000)
    versions = gifts.gift_validity_ranges(changes(spark, [
        (1, "old", 1.0, NOON - dt.timedelta(hours=1), 0), (1, "new", 2.0, NOON + dt.timedelta(microseconds=500), 0)]))
    rewards = spark.createDataFrame([(1, ms), (1, ms + 1)], "gift_id int, ts_ms long")
    got = gifts.enrich_gifts_as_of(rewards, versions).collect()
    assert {(r.ts_ms - ms, r.name) for r in got} == {(0, "old"), (1, "new")}


def test_listed_cells_without_an_area_are_looked_up(spark):
    events = spark.createDataFrame([("a", True, 1.0, 2.0), ("b", False, 1.0, 2.0), ("c", False, None, 2.0)],
                                   "id string, matched boolean, latitude double, longitude double")
    events = events.withColumns({c: F.lit(None).cast("string") for c in ("province", "city", "region")})
    answers = spark.createDataFrame([(1.0, 2.0, "P", None)], "latitude double, longitude double, province string, city string")
    found = lambda **kind: {(r.id, r.province, r.source) for r in area.fill_missing_area(events, answers, **kind).collect()}
    assert found() == {("a", "P", "geocoder"), ("b", "P", "geocoder"), ("c", None, "none")}
    assert found(listed_cells=False) == {("a", None, "dictionary"), ("b", "P", "geocoder"), ("c", None, "none")}
