"""Lookups in an outside service that is slow, fails or never answers (made up for these tests)."""

import threading
import time

from clickflow.operators import area as ar


def test_every_point_keeps_its_row(spark):
    answers = {1.0: (200, '{"regeocode": {"addressComponent": {"province": "P", "city": []}}}'), 2.0: (500, None), 3.0: (200, "{}")}

    def geocoder(latitude, longitude):
        if latitude == 5.0:
            time.sleep(30)
        return answers[latitude]

    points = spark.createDataFrame([(float(i), 9.0, 7) for i in range(1, 6)], "latitude double, longitude double, events long")
    asked = ar.geocode_points(points, geocoder, limit_s=3).persist()
    assert {(r.latitude, r.province, r.city, r.outcome) for r in ar.geocoding_outcomes(asked).collect()} == {
        (1.0, "P", None, "found"), (2.0, None, None, "empty"), (3.0, None, None, "empty"), (4.0, None, None, "empty"),
        (5.0, None, None, "timeout")}
    asked.unpersist()
