"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satpulse.sources import tables


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id linked with it) of all ends of ``links``.

    ``links`` has two columns of ids.  Each round hangs every id and its neighbours under the
    smallest of them, which doubles how far the smallest id has spread; a star takes one round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id != to").distinct()
    edges, seen = tables.materialize(edges, "edges"), None
    digest = [F.count("*"), F.bit_xor(F.xxhash64("id", "to"))]
    while seen != (seen := edges.agg(*digest).first()):
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least"))
        least = tables.materialize(least.select("id", F.least("id", "least").alias("least")), "smallest-neighbours")
        hung = both.join(least, "id").select("to", "least").union(least).where("to != least").distinct()
        edges = tables.materialize(hung.toDF("id", "to"), "edges")
    roots = edges.select(F.col("to").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.toDF("id", "component").union(roots)
