"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach.

    ``edges`` has columns ``a`` and ``b``; nodes without an edge do not
    appear. Every round links each node's neighbours to the smallest node
    around (first the larger ones, then the smaller ones), which at least
    halves long chains, and ends when a round changes nothing. No node's
    neighbours are gathered in one place: both steps are a grouped minimum and
    a join. Each round is checkpointed, so that plans stay short.
    """
    edges = materialize(edges.where("a <> b").distinct())
    state = None
    while True:
        stars = _link_to_smallest(_both_ways(edges), larger=True)
        edges = materialize(_link_to_smallest(stars, larger=False))
        reached, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == reached:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours ``b`` of each ``a`` to the smallest node around ``a``:
    the larger neighbours, or else the smaller ones and ``a`` itself."""
    if not larger:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
    moved = edges.join(smallest, "a")
    if larger:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    else:
        linked = moved.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(
            moved.select("a", F.col("smallest").alias("b")))
    return linked.where("a <> b").distinct()
