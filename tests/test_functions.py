from clickflow.functions.columns import day_of_ms, hour_of_ms, record_id
from clickflow.functions.geohash import geohash


def test_geohash_vectors(spark):
    points = [(57.64911, 10.40744, "u4pruy"), (42.6, -5.6, "ezs42e"), (0.0, 0.0, "s00000"),
              (90.0, 180.0, "zzzzzz"), (-90.0, -180.0, "000000"), (91.0, 0.0, None), (None, 1.0, None),
              (0.0, 180.5, None)]
    df = spark.createDataFrame(points, "lat double, lon double, want string")
    got = df.select(geohash("lat", "lon").alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]


def test_geohash_reads_each_coordinate_a_few_times():
    # The size of the expression decides how much code is run for every row.
    assert str(geohash("lat", "lon")).count("lat") < 20
    assert str(geohash("lat", "lon", 12)).count("lon") < 30


def test_date_hour_and_ids(spark):
    df = spark.createDataFrame([(1778371199999,), (1778371200000,), (1778371,)], "ms long")
    got = df.select(day_of_ms("ms").alias("d"), hour_of_ms("ms").alias("h")).collect()
    assert [(r["d"], r["h"]) for r in got] == [("20260509", "23"), ("20260510", "00"), ("19700101", "00")]
    ids = spark.createDataFrame([("app_log", 3, 4294967296)], "topic string, partition int, offset long")
    assert ids.select(record_id().alias("id")).first()["id"] == "app_log-3-4294967296"
