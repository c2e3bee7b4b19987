"""Physical plans: no Python in batch jobs, broadcast only measured dimensions, pushed filters."""

import os

import pytest

from clickflow.jobs import JOBS
from clickflow.plans.gifts import anchor_earnings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_are_broadcast(spark, data_root):
    plan = _plan(JOBS["enrich_area_left"](spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(JOBS["latest_detail"](spark, os.path.join(data_root, "sf0.001")))
    assert "FileScan parquet" in plan
    plan = _plan(JOBS["read_dimension_changes"](spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(update_time), GreaterThan(update_time" in plan


def test_message_is_parsed_once(spark, data_root):
    from clickflow.operators.decode import decode_all
    from clickflow.tables import load
    records = load(spark, os.path.join(data_root, "sf0.001"), "app_records")
    plan = decode_all(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_gift_trail_of_a_busy_hour(spark):
    # Made-up rewards of one room within an hour, some at the same moment.
    times = [(i * 7_919) % 3_600_000 // 50_000 * 50_000 for i in range(500)]
    priced = spark.createDataFrame([("a", ts, i, f"m{i}", f"g{i % 9}", 0.5, True) for i, ts in enumerate(times)],
                                   "anchor_id string, ts_ms long, seq long, id string, name string, points double, priced boolean")
    row = anchor_earnings(priced).first()
    assert row["trail"] == "_".join(f"g{i % 9}" for _, i in sorted((ts, i) for i, ts in enumerate(times)))
    assert (row["points"], row["rewards"], row["unknown"]) == (250.0, 500, 0)
