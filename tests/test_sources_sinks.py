import glob
import json
import os
import tempfile

from clickflow.operators.area import geocode_points, with_geocoded_area
from clickflow.sources.delimited import load_delimited


def test_delimited_fields(spark):
    lines = spark.createDataFrame([("a,b,c,d",), ("",), ("x",), (" k , v ",), ("a,b,c,d",)], "line string")
    got = [tuple(r) for r in load_delimited(lines).collect()]
    assert got == [("a", "b", "c"), ("x", None, None), (" k ", " v ", None), ("a", "b", "c")]


def test_geocoder_resolver_runs_once_per_point(spark):
    # Made-up geocoder answers for the test; one point fails.
    def resolver(lat, lon):
        if lat < 0:
            raise TimeoutError("no answer")
        body = {"regeocode": {"addressComponent": {"province": f"P{int(lat)}", "city": []}}}
        return 200, json.dumps(body)

    points = spark.createDataFrame([(10.0, 20.0), (-1.0, 5.0)], "latitude double, longitude double")
    answers = with_geocoded_area(geocode_points(points, resolver))
    got = {(r["latitude"], r["longitude"]): (r["province"], r["city"]) for r in answers.collect()}
    assert got == {(10.0, 20.0): ("P10", None), (-1.0, 5.0): (None, None)}
