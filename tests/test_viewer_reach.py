"""Viewer reach from stored sketches against exact counts."""

import datetime as dt
import os
import random

import pytest

from clickflow.jobs import JOBS
from clickflow.plans.inputs import rooms

DAY_MS = 86_400_000


def exact(events, span):
    """Distinct devices per (anchor, day) over the days up to it."""
    days = {(a, ts // DAY_MS) for a, ts, _ in events}
    return {(a, d): len({x for b, ts, x in events if b == a and d - span < ts // DAY_MS <= d}) for a, d in days}


def check(rows, events):
    wanted = {span: exact(events, span) for span in (7, 28)}
    got = {(r.anchor_id, (dt.datetime.strptime(r.date, "%Y%m%d") - dt.datetime(1970, 1, 1)).days): (r.reach_7d, r.reach_28d) for r in rows}
    assert set(got) == set(wanted[7])
    for key, counts in got.items():
        for count, span in zip(counts, (7, 28)):
            assert abs(count - wanted[span][key]) <= max(2, 0.05 * wanted[span][key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    events = [tuple(r) for r in rooms(spark, path).where("is_enter").select("anchor_id", "ts_ms", "device_id").collect()]
    check(JOBS["viewer_reach"](spark, path).where("date is not null").collect(), events)
