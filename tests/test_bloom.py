import os

from pyspark.sql import functions as F

from clickflow.jobs import JOBS
from clickflow.operators import bloom
from clickflow.plans.users import new_users_approx


def test_filter_has_no_false_negatives(spark):
    name = F.concat(F.lit("d"), F.col("id").cast("string")).alias("k")
    keys = spark.range(0, 5000).select(name, (F.col("id") % 7).alias("day"))
    f = bloom.daily_filter(keys, "k", "day", bits=1 << 14, hashes=4)
    probe = spark.range(0, 10000).select(F.col("id").alias("rid"), name, F.lit(7).alias("day"))
    got = bloom.seen_before(probe, "k", "day", "rid", f, bits=1 << 14, hashes=4)
    assert got.where("rid < 5000 AND NOT maybe_seen").count() == 0
    false_pos = got.where("rid >= 5000 AND maybe_seen").count()
    assert 0 < false_pos < 5000


def test_filter_knows_earlier_days_only(spark):
    keys = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 3)], "k string, day long")
    f = bloom.daily_filter(keys, "k", "day")
    probe = spark.createDataFrame([(i, k, day) for i, (k, day) in enumerate(
        (k, day) for k in "abcd" for day in range(5))], "rid long, k string, day long")
    seen = {(r.k, r.day) for r in bloom.seen_before(probe, "k", "day", "rid", f).where("maybe_seen").collect()}
    assert seen == {("a", 2), ("a", 3), ("a", 4), ("b", 3), ("b", 4), ("c", 4)}


def test_approx_new_users_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {(r["province"], r["is_first_seen"]): r["n"] for r in JOBS["new_users_by_province"](spark, path).collect()}
    for bits in (1 << 23, 1 << 12):
        approx = {(r["province"], r["is_first_seen"]): r["n"] for r in new_users_approx(spark, path, bits=bits).collect()}
        provinces = {p for p, _ in exact} | {p for p, _ in approx}
        for p in provinces:
            assert exact.get((p, 0), 0) + exact.get((p, 1), 0) == approx.get((p, 0), 0) + approx.get((p, 1), 0)
            e = exact.get((p, 1), 0)
            if bits == 1 << 23:
                assert 0.97 * e - 3 <= approx.get((p, 1), 0) <= e
            assert approx.get((p, 1), 0) <= e
