"""Area enrichment: geohash cells, the area dictionary and geocoder answers.

Precedence of an event's area: a dictionary hit overwrites province, city and
region (nulls included); otherwise the payload's own values stand; when that
leaves both province and city null, a saved reverse-geocoder answer
for exactly that point may fill them (never region).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.geohash import geohash
from clickflow.operators.lookups import run_with_limits
from clickflow.operators.sizing import null_safe_key

#: Lookups that a task keeps open, and how long it waits for each.
LOOKUPS_AT_ONCE = 50
LOOKUP_LIMIT_S = 5.0
GEOCODER_COMPONENT = "$.regeocode.addressComponent"


def with_geohash(events: DataFrame, precision: int = 6) -> DataFrame:
    return events.withColumn("geohash", geohash("latitude", "longitude", precision))


def read_area_dictionary(area_dict: DataFrame) -> DataFrame:
    """One row per distinct geohash; the entry with the highest entry_no wins."""
    latest = area_dict.where(F.col("geohash").isNotNull()).groupBy("geohash").agg(
        F.max_by(F.struct("province", "city", "region"), "entry_no").alias("a"))
    return latest.select("geohash", "a.province", "a.city", "a.region")


def _join_dictionary(events: DataFrame, areas: DataFrame, how: str) -> DataFrame:
    """Join events to the dictionary on their geohash.

    Spark broadcasts the dictionary when its size in bytes allows.  Otherwise the
    join shuffles, with null cells spread over partitions (see ``null_safe_key``).
    """
    side = areas.select(
        F.col("geohash").alias("d_geohash"), F.col("province").alias("d_province"),
        F.col("city").alias("d_city"), F.col("region").alias("d_region"))
    cells = with_geohash(events).withColumn("_cell", null_safe_key(F.col("geohash"), F.col("id")))
    return cells.join(side, F.col("_cell") == F.col("d_geohash"), how).drop("_cell")


def enrich_area_inner(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep events whose cell is listed; take the dictionary's area fields."""
    joined = _join_dictionary(events, areas, "inner")
    return (joined.withColumn("province", F.col("d_province"))
            .withColumn("city", F.col("d_city"))
            .withColumn("region", F.col("d_region"))
            .drop("d_geohash", "d_province", "d_city", "d_region"))


def enrich_area_left(events: DataFrame, areas: DataFrame) -> DataFrame:
    """All events; a listed cell sets the area, otherwise the payload's stands."""
    joined = _join_dictionary(events, areas, "left")
    hit = F.col("d_geohash").isNotNull()
    return (joined.withColumn("matched", hit)
            .withColumn("province", F.when(hit, F.col("d_province")).otherwise(F.col("province")))
            .withColumn("city", F.when(hit, F.col("d_city")).otherwise(F.col("city")))
            .withColumn("region", F.when(hit, F.col("d_region")).otherwise(F.col("region")))
            .drop("d_geohash", "d_province", "d_city", "d_region"))


def with_geocoded_area(responses: DataFrame, *more: str) -> DataFrame:
    """Province and city out of each saved geocoder response, and ``more`` columns; failures give nulls."""
    comp = F.when(F.col("status") == 200,
                  F.try_variant_get(F.try_parse_json("body"), GEOCODER_COMPONENT, "variant"))

    def part(name: str):
        value = F.try_variant_get(comp, f"$.{name}", "variant")
        text = F.try_variant_get(value, "$", "string")
        return F.when((F.schema_of_variant(value) == "STRING") & (F.length(text) > 0), text)

    return responses.select("latitude", "longitude", part("province").alias("province"),
                            part("city").alias("city"), *more)


def fill_missing_area(enriched: DataFrame, geocoded: DataFrame, listed_cells: bool = True) -> DataFrame:
    """Fill province and city from geocoder answers for events lacking both.

    ``enriched`` comes from :func:`enrich_area_left`.  Events in cells that the dictionary lists
    without a province and city are looked up too, unless ``listed_cells`` is off.  Events that need
    no lookup have keys of their own, so they are spread if the join shuffles.
    """
    needs = (F.col("province").isNull() & F.col("city").isNull()
             & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if not listed_cells:
        needs = needs & ~F.col("matched")
    # Adding zero gives -0.0 and 0.0 one text.
    point = lambda lat, lon: F.concat_ws(",", F.col(lat) + 0.0, F.col(lon) + 0.0)
    asked = enriched.withColumn("_needs", needs).withColumn(
        "_point", null_safe_key(F.when(needs, point("latitude", "longitude")), F.col("id")))
    answers = geocoded.dropDuplicates(["latitude", "longitude"]).select(
        point("latitude", "longitude").alias("g_point"), F.col("province").alias("g_province"),
        F.col("city").alias("g_city"))
    looked_up = asked.join(answers, F.col("_point") == F.col("g_point"), "left")
    found = F.col("g_province").isNotNull() | F.col("g_city").isNotNull()
    source = (F.when(F.col("_needs") & found, F.lit("geocoder"))
              .when(F.col("matched"), F.lit("dictionary"))
              .when(~F.col("_needs") & (F.col("province").isNotNull() | F.col("city").isNotNull()),
                    F.lit("payload"))
              .otherwise(F.lit("none")))
    return (looked_up.withColumn("source", source)
            .withColumn("province", F.when(F.col("_needs"), F.col("g_province")).otherwise(F.col("province")))
            .withColumn("city", F.when(F.col("_needs"), F.col("g_city")).otherwise(F.col("city")))
            .drop("g_point", "g_province", "g_city", "_needs", "_point"))


def points_to_geocode(enriched: DataFrame) -> DataFrame:
    """Distinct points still lacking province and city, with their demand."""
    pending = enriched.where(F.col("province").isNull() & F.col("city").isNull()
                             & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return pending.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"))


def unmatched_geohash_cells(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Cells events touch that the dictionary does not list."""
    cells = with_geohash(events).where(F.col("geohash").isNotNull())
    missing = cells.join(areas.select("geohash"), "geohash", "left_anti")
    return missing.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))


GEOCODER_RESPONSE_SCHEMA = "latitude double, longitude double, status int, body string"


def geocode_points(points: DataFrame, resolver: Callable[[float, float], tuple[int, str | None]],
                   at_once: int = LOOKUPS_AT_ONCE, limit_s: float = LOOKUP_LIMIT_S) -> DataFrame:
    """Ask an outside reverse geocoder about each distinct point, once.

    ``points`` holds distinct (latitude, longitude) rows (see :func:`points_to_geocode`).  The caller's
    ``resolver(latitude, longitude)`` gives status and body.  Each task keeps up to ``at_once`` lookups
    open and gives one up after ``limit_s`` seconds, so slow answers hold nothing up.  The answers have
    the shape of saved responses and feed :func:`with_geocoded_area`; a failed call has status 0, and a
    point without an answer in time a null status.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calls = list(zip(*(column.to_pylist() for column in batch.columns)))
            found = run_with_limits(resolver, calls, at_once, limit_s)
            answers = [(None, None) if f is None else (0, None) if isinstance(f, Exception) else f for f in found]
            yield pa.record_batch([*batch.columns, pa.array([status for status, _ in answers], pa.int32()),
                                   pa.array([body for _, body in answers], pa.string())],
                                  ["latitude", "longitude", "status", "body"])

    # Lookups wait rather than compute: as many tasks as there are cores take part, however few the points.
    spread = points.select("latitude", "longitude").repartition(points.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(ask, GEOCODER_RESPONSE_SCHEMA)


def geocoding_outcomes(answers: DataFrame) -> DataFrame:
    """Province and city of each point that :func:`geocode_points` asked about, and what became of the lookup."""
    found = F.col("province").isNotNull() | F.col("city").isNotNull()
    outcome = F.when(F.col("status").isNull(), "timeout").when(found, "found").otherwise("empty")
    return with_geocoded_area(answers, "status").withColumn("outcome", outcome).drop("status")
