"""Exact search for the largest inner products with an index of pivots and distances.

Every vector is kept under its nearest pivot, sorted by the distance to it, in annuli of bounded size.
For a query the triangle inequality bounds the scores in an annulus by its inner and outer distance,
so most annuli are never sent to it, and within one the search moves outwards until nothing better can
follow.  A further coordinate gives all vectors one length, which makes the nearest vector the one
with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import stored
from clickflow.tables import load

PIVOTS = 48
#: Vectors looked at to choose pivots and first bounds.
SAMPLE = 2000
ANNULUS = 2048
RING = 256
QUERY_BLOCK = 512
TOP = 5
SLACK = 1e-6
HIT = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each is the one farthest from those before it."""
    chosen, away = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _distances(x: np.ndarray, pivots: np.ndarray, length: float, query: bool = False) -> np.ndarray:
    """Distances to the pivots after all but queries are given the same squared length."""
    lift = lambda v: np.sqrt(np.maximum(length - (v ** 2).sum(1), 0))
    own = (x ** 2).sum(1) if query else np.full(len(x), length)
    shared = 0 if query else 2 * np.outer(lift(x), lift(pivots))
    return np.sqrt(np.maximum(own[:, None] + length - 2 * x @ pivots.T - shared, 0))


def _place(width: int, pivots: np.ndarray, length: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column("vector"), width), pivots, length)
            nearest = away.argmin(1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), pa.array(nearest.astype(np.int32)),
                                   pa.array(away[np.arange(len(away)), nearest])], ["vec_id", "vector", "pivot", "distance"])

    return place


def _annuli(width: int):
    names = ["pivot", "inner", "outer", "ids", "distances", "vectors"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, away = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            ids, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(pivot)) + 1):
                for at in range(0, len(part), ANNULUS):
                    own = part[at:at + ANNULUS]
                    row = [int(pivot[own[0]]), float(away[own[0]]), float(away[own[-1]]),
                           *(v.tobytes() for v in (ids[own], away[own], x[own]))]
                    yield pa.record_batch([pa.array([v]) for v in row], names).cast(pa.schema(
                        [("pivot", pa.int32()), ("inner", pa.float64()), ("outer", pa.float64()),
                         *((n, pa.binary()) for n in names[3:])]))

    return gather


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=1)[:, :top]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(width: int, length: float, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, away = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["distances"])
                x = np.frombuffer(row["vectors"]).reshape(len(ids), width)
                asked = row["queries"]
                query_ids, place = np.array([q["query_id"] for q in asked]), np.array([q["distance"] for q in asked])
                queries = np.zeros((len(asked), width))
                for i, q in enumerate(asked):
                    queries[i, :len(q["vector"])] = q["vector"]
                most = ((queries ** 2).sum(1) + length) / 2
                scores = np.full((len(asked), top), -np.inf)
                found = np.full((len(asked), top), np.iinfo(np.int64).max)
                least = np.array([q["least"] for q in asked])
                # Rings from the middle of the queries outwards; each query leaves out those it can't gain from.
                rings = [(away[a], away[min(a + RING, len(ids)) - 1], a) for a in range(0, len(ids), RING)]
                for inner, outer, a in sorted(rings, key=lambda r: abs(r[0] + r[1] - 2 * np.median(place))):
                    gap = np.maximum(np.maximum(inner - place, place - outer) - SLACK, 0)
                    open_ = np.flatnonzero(most - gap ** 2 / 2 >= np.maximum(least, scores[:, -1]) - SLACK)
                    if len(open_):
                        own = ids[a:a + RING]
                        new = np.rint(queries[open_] @ x[a:a + RING].T)
                        new[own == query_ids[open_, None]] = -np.inf
                        scores[open_], found[open_] = _best(np.hstack([scores[open_], new]), np.hstack(
                            [found[open_], np.broadcast_to(own, new.shape)]), top)
                at = np.nonzero(np.isfinite(scores))
                yield pa.record_batch([pa.array(query_ids[at[0]]), pa.array(found[at]), pa.array(scores[at].astype(np.int64))],
                                      ["query_id", "vec_id", "score"])

    return search


def largest_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For each query the ``top`` other vectors with the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector`` (integers, array<long>, whose products stay below 2**53);
    ``is_query`` picks the queries among them.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and fewer vectors give fewer rows.  Rows without an id or with
    an empty vector take no part, and shorter vectors are filled with zeros.  A repeated row can be found
    as often as it occurs, but asks once.  Rows with the query's own id are left out of its result.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector").filter("vec_id is not null and size(vector) > 0")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    facts = vectors.agg(F.max(F.size("vector")), F.max(square), F.count(F.when(is_query, 1))).first()
    width, length, n_queries = facts[0] or 1, float(facts[1] or 0), facts[2]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    seen = _matrix(sample.column("vector").combine_chunks(), width) if sample.num_rows else np.zeros((1, width))
    seen_ids = sample.column("vec_id").to_numpy()
    pivots = _choose_pivots(seen, PIVOTS)
    order = ["pivot", "distance", "vec_id"]
    index = (vectors.mapInArrow(_place(width, pivots, length), "vec_id long, vector array<long>, pivot int, distance double")
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_annuli(width), "pivot int, inner double, outer double, ids binary, distances binary, vectors binary"))
    index = stored(index.withColumn("annulus", F.monotonically_increasing_id()), "vector-index")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            # The worst of the best in the sample is a floor for the result.
            scores = x @ seen[:len(seen_ids)].T
            scores[ids[:, None] == seen_ids] = -np.inf
            least = np.sort(scores, 1)[:, -top] if len(seen_ids) > top else np.full(len(ids), -np.inf)
            yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), pa.array(least),
                                   pa.array((x ** 2).sum(1)), pa.array(list(_distances(x, pivots, length, True)))],
                                  ["query_id", "vector", "least", "square", "away"])

    queries = vectors.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")).mapInArrow(
        ask, "query_id long, vector array<long>, least double, square double, away array<double>")
    blocks = max(1, -(-n_queries // QUERY_BLOCK))
    by_pivot = queries.select("query_id", "vector", "least", "square", F.posexplode("away").alias("pivot", "distance"),
                              F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
    gap = F.greatest(F.col("inner") - F.col("distance"), F.col("distance") - F.col("outer"), F.lit(SLACK)) - SLACK
    reach = (F.col("square") + length - gap * gap) / 2 >= F.col("least") - SLACK
    wanted = (by_pivot.join(index.select("annulus", "pivot", "inner", "outer"), "pivot").filter(reach)
              .groupBy("annulus", "block")
              .agg(F.collect_list(F.struct("query_id", "vector", "least", "distance")).alias("queries")))  # about QUERY_BLOCK
    hits = (wanted.join(index.select("annulus", "ids", "distances", "vectors"), "annulus")
            .select("queries", "ids", "distances", "vectors").mapInArrow(_search(width, length, top), HIT))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, top)
    return (hits.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, by inner product.

    Components are turned into whole 256ths; vectors with a missing or infinite component are left out.
    """
    rows = load(spark, data_dir, "embeddings").filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return largest_inner_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
