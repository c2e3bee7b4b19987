"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all ends of ``edges`` (``a``, ``b``).

    Each round takes the least root among a node's neighbours and then the root of that root, so
    chains shrink quickly; it ends when no root changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "graph-roots")
    while True:
        near = (both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near")))
        closer = stored(roots.join(near, roots.node == near.a)
                        .select("node", F.col("root").alias("was"), F.least("root", "near").alias("root")), "graph-roots")
        above = closer.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = stored(closer.join(above, closer.root == above.up)
                        .select("node", "was", F.least("root", "top").alias("root")), "graph-roots")
        roots = jumped.select("node", "root")
        if jumped.filter("root != was").isEmpty():
            return roots
