"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every id that
    ``links`` (``a``, ``b``, bigints) joins to another one.

    Alternates two steps that point ids at ever smaller neighbours until
    every component is a star around its smallest id, which takes a number of
    rounds that grows with the logarithm of the longest path.  Each round is a minimum per
    id and a join back, and is stored in the shared checkpoint folder.  Links
    in either direction, repeated links and links of an id with itself are
    allowed; without links the result is empty.
    """
    work_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, state = edges.checkpoint(), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            larger.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(nearest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        )
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == row:
            break
        state = row
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("id", F.col("id").alias("component")))
