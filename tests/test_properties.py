"""Laws checked on random small inputs (hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators import audience as au
from clickflow.operators.users import flag_first_seen

ROOM_SCHEMA = "id string, seq long, device_id string, anchor_id string, ts_ms long, is_enter boolean, date string"

room_events = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3"]), st.sampled_from(["a1", "a2"]),
              st.integers(0, 4_000_000), st.booleans()),
    min_size=1, max_size=40)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rooms(spark, events):
    rows = [(f"m{i}", i, d, a, t, e, "20260510") for i, (d, a, t, e) in enumerate(events)]
    return spark.createDataFrame(rows, ROOM_SCHEMA)


def _brute_visits(events):
    """Visits by the stated rules, one pair at a time, in plain Python."""
    out = {}
    pairs = {}
    for i, (d, a, t, e) in enumerate(events):
        pairs.setdefault((d, a), []).append((t, i, f"m{i}", e))
    for (d, a), evs in pairs.items():
        evs.sort()
        seen_enter = False
        prev_leave = None
        for k, (t, _, mid, e) in enumerate(evs):
            if e and (k == 0 or not evs[k - 1][3]):
                leave = next((x[0] for x in evs[k + 1:] if not x[3]), None)
                out[mid] = (t, leave, prev_leave if seen_enter else None)
            if e:
                seen_enter = True
            elif seen_enter:
                prev_leave = t
    return out


@SLOW
@given(events=room_events)
def test_audience_laws(spark, events):
    for r in au.audience_counters(_rooms(spark, events)).collect():
        assert 0 <= r["uv"] <= r["pv"]
        assert r["online"] <= r["pv"]


@SLOW
@given(launches=st.lists(st.tuples(st.sampled_from(["d1", "d2", "D1", "d3"]), st.integers(0, 100)),
                         min_size=1, max_size=30))
def test_one_first_launch_per_device(spark, launches):
    rows = spark.createDataFrame([(f"l{i}", i, t, d) for i, (d, t) in enumerate(launches)],
                                 "id string, seq long, ts_ms long, device_id string")
    flagged = flag_first_seen(rows).collect()
    firsts = {}
    for r in flagged:
        if r["is_first_seen"] == 1:
            assert r["device_id"] not in firsts
            firsts[r["device_id"]] = (r["ts_ms"], r["seq"])
    assert set(firsts) == {d for d, _ in launches}
    for r in flagged:
        assert (r["ts_ms"], r["seq"]) >= firsts[r["device_id"]]
