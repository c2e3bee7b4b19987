"""Hand-built cases (made up for the tests) for stays, journeys and supporter boards."""
from clickflow.operators.audience import room_rows
from clickflow.operators.decode import decode_events
from clickflow.operators.gifts import top_supporters

DAY_S = 86_400


ROOMS = [("liveEnter", 0, "d1", "a"), ("liveEnter", 5, "d2", "a"), ("liveLeave", 6, "d1", "b"), ("liveEnter", 10, "d1", "b"),
         ("liveLeave", 10, "d1", "b"), ("liveEnter", 20, "d3", "a"), ("liveLeave", 7200, "d2", "a"), ("liveLeave", 9000, "d2", "a")]


def test_supporters_rank_by_exact_points(spark):
    gifts = [("a", "d1", 0.1), ("a", "d1", 0.2), ("a", "d2", 0.3), ("a", "D2", None), ("a", "d4", 0.2), ("a", None, 9.0), ("b", "d1", None)]
    rows = spark.createDataFrame(gifts, "anchor_id string, device_id string, points double")
    assert {tuple(r) for r in top_supporters(rows).collect()} == {
        ("a", 1, "d1", 0.3, 2), ("a", 2, "d2", 0.3, 1), ("a", 3, "d4", 0.2, 1), ("b", 1, "d1", 0.0, 1)}
