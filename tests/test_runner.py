import os
import tempfile

from clickflow.jobs import run
from clickflow.plans.warehouse import read_rejects


def test_stand_alone_audience_run_writes_its_outputs(spark, data_root):
    out = tempfile.mkdtemp(prefix="runner-", dir="/tmp")
    settings = {"job": "live_audience", "input": os.path.join(data_root, "sf0.001"),
                "output": os.path.join(out, "counters"), "detail": os.path.join(out, "detail"),
                "kv": os.path.join(out, "kv")}
    result = run(settings, spark)
    assert spark.read.parquet(settings["output"]).count() == result.count()
    assert spark.read.parquet(settings["detail"]).count() > 0
    assert spark.read.parquet(settings["kv"]).count() == result.count()


def test_stand_alone_warehouse_uses_its_table(spark, data_root):
    out = tempfile.mkdtemp(prefix="runner-", dir="/tmp")
    settings = {"job": "event_warehouse", "input": os.path.join(data_root, "sf0.001"),
                "table": os.path.join(out, "warehouse")}
    first = run(settings, spark).count()
    again = run(settings, spark).count()
    assert first == again and read_rejects(spark, os.path.join(out, "warehouse")).count() > 0
