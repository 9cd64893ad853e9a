"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs).

    ``component`` is the smallest node that links reach.  Each step points the
    larger neighbours of a node at the smallest node near it, then does the same
    for the smaller ones, until every node points at its component (large-star
    and small-star).  Steps are joins and minima over the links, checkpointed so
    that a lost executor costs no more than one step; links of a node with very
    many neighbours are reduced to minima before they meet.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u <> v").distinct().checkpoint())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("m"))
        large = (edges.select(F.col("v").alias("at"), F.col("u").alias("far")).join(least, "at")
                 .select(F.col("far").alias("u"), F.least("at", "m").alias("v")).where("u <> v").distinct())
        low = large.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("m"))
        small = large.join(low, large["u"] == low["at"]).select("v", "m").where("v <> m") \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(low.select(F.col("at").alias("u"), F.col("m").alias("v"))).distinct().checkpoint()
        new = _state(edges)
        if new == state:
            break
        state = new
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
