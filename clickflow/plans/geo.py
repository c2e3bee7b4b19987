"""Area jobs: dictionary, enrichment, geocoder answers and coverage gaps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import area as ar
from clickflow.plans.inputs import KEY, areas, decoded, geocoded, once, stage
from clickflow.tables import load

AREA_INPUT = [*KEY, "id", "ts_ms", "device_id", "latitude", "longitude", "province", "city", "region"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return once(decoded(spark, data_dir).select(*AREA_INPUT))


def read_area_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geohash dictionary, the entry with the highest entry number winning per cell."""
    return ar.read_area_dictionary(load(spark, data_dir, "area_dict"))


def with_geocoded_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city read out of each saved reverse-geocoder response."""
    return geocoded(spark, data_dir)


def enrich_area_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in a listed cell with the dictionary's area; others are dropped."""
    out = ar.enrich_area_inner(_events(spark, data_dir), areas(spark, data_dir))
    return out.select("id", "geohash", "province", "city", "region")


def enrich_area_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events; a listed cell sets the area, otherwise the payload's stands."""
    out = ar.enrich_area_left(_events(spark, data_dir), areas(spark, data_dir))
    return out.select("id", "geohash", "matched", "province", "city", "region")


def fill_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area after dictionary, payload and saved geocoder answers, with where it came from."""
    left = ar.enrich_area_left(_events(spark, data_dir), areas(spark, data_dir))
    out = ar.fill_missing_area(left, geocoded(spark, data_dir))
    return out.select("id", "province", "city", "region", "source")


def points_to_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points still lacking an area, with how many events and devices wait on each."""
    left = ar.enrich_area_left(_events(spark, data_dir), areas(spark, data_dir))
    return ar.points_to_geocode(left)


def geocode_points(spark: SparkSession, data_dir: str, resolver: Callable[[float, float], tuple[int, str | None]]) -> DataFrame:
    """Ask an outside geocoder about every point that lacks an area, with what became of each lookup."""
    answers = ar.geocode_points(points_to_geocode(spark, data_dir), resolver)
    return ar.geocoding_outcomes(stage(spark, answers, "geocoder-answers"))


def unmatched_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage gaps: cells events touch that the dictionary does not list."""
    return ar.unmatched_geohash_cells(_events(spark, data_dir), areas(spark, data_dir))
