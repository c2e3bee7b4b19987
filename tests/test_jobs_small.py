"""Hand-built cases for the room, gift, window and warehouse operators."""

import datetime as dt
from clickflow.operators import gifts as gi
from clickflow.operators import warehouse as wh
from clickflow.operators.decode import decode_events
from clickflow.operators.users import flag_first_seen, launches_by_province, running_counts


def test_first_seen_and_running_counts(spark):
    launches = spark.createDataFrame(
        [("l1", 0, 1, "d1", "P"), ("l2", 1, 2, "d1", "P"), ("l3", 2, 3, "d2", "P"), ("l4", 3, 4, "d3", None)],
        "id string, seq long, ts_ms long, device_id string, province string")
    flagged = flag_first_seen(launches)
    counts = {(r["province"], r["is_first_seen"]): r["n"] for r in launches_by_province(flagged).collect()}
    assert counts == {("P", 1): 2, ("P", 0): 1, (None, 1): 1}
    running = {r["id"]: r["running_n"] for r in running_counts(flagged, ["province", "is_first_seen"], bucket_ms=2).collect()}
    assert running == {"l1": 1, "l2": 1, "l3": 2, "l4": 1}


def test_latest_detail_rules(spark):
    def t(s):
        return dt.datetime.fromtimestamp(s, dt.timezone.utc)

    cols = ("id string, device_id string, event_type string, is_new int, os string, province string, "
            "channel string, device_type string, event_ms long, date string, hour string, process_time timestamp")
    rows = spark.createDataFrame([
        ("x", "d", "e", 1, "o", "p", "c", "t", 1, "20260510", "01", t(100)),
        ("x", "d", "e", 1, "o", "p", "c", "t", 2, "20260510", "01", t(200)),
        ("x", "d", "e", 1, "o", "p", "c", "t", 3, "20260510", "02", t(50)),
    ], cols)
    got = sorted((r["hour"], r["event_ms"]) for r in wh.latest_detail(rows).collect())
    assert got == [("01", 2), ("02", 3)]
    assert sorted(map(tuple, wh.latest_detail(wh.latest_detail(rows)).collect())) == \
        sorted(map(tuple, wh.latest_detail(rows).collect()))


def test_gift_catalogue_changes(spark):
    def t(s):
        return dt.datetime.fromtimestamp(s, dt.timezone.utc)

    changes = spark.createDataFrame(
        [(1, "rose", 1.0, t(0), t(0), 0), (1, "rose", 2.0, t(0), t(10), 0), (1, "rose", 2.0, t(0), t(20), 1),
         (1, "rose", 2.0, t(0), t(20), 1), (1, "rose", 2.0, t(0), t(30), 0), (1, "Rose", 2.0, t(0), t(40), 0),
         (1, "Rose", 2.0, t(0), t(50), 0)],
        "id int, name string, points double, create_time timestamp, update_time timestamp, deleted int")
    got = [(r["change"], r["points_before"], r["points_after"])
           for r in gi.gift_catalogue_changes(changes).orderBy("changed_at").collect()]
    assert got == [("first", None, 1.0), ("repriced", 1.0, 2.0), ("deleted", 2.0, 2.0),
                   ("restored", 2.0, 2.0), ("renamed", 2.0, 2.0), ("unchanged", 2.0, 2.0)]
