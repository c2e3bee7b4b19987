"""Laws of the warehouse maintenance jobs on the landed detail table."""

import os

from clickflow.operators import select as sel
from clickflow.operators.warehouse import latest_detail
from clickflow.plans import warehouse as wp
from clickflow.session import work_dir

COLUMNS = [c for c in sel.DETAIL_COLUMNS if c != "process_time"]


def _files(table):
    out = {}
    for root, _, files in os.walk(table):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_merge_keeps_untouched_keys_and_takes_new_values(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    merged = {tuple(r) for r in wp.merge_detail(spark, path, work_dir(spark, "merge-keys"))
              .select(*sel.DETAIL_COLUMNS).collect()}
    merged_values = {r[:-1] for r in merged}
    new = {tuple(r) for r in wp._detail_rows(spark, path).select(*COLUMNS).collect()}
    new_keys = {(r[COLUMNS.index("date")], r[COLUMNS.index("hour")], r[0]) for r in new}
    landed = latest_detail(spark.read.parquet(os.path.join(path, "detail_landed.parquet")))
    untouched = {tuple(r) for r in landed.select(*sel.DETAIL_COLUMNS).collect()
                 if (r["date"], r["hour"], r["id"]) not in new_keys}
    assert new <= merged_values
    assert untouched <= merged
