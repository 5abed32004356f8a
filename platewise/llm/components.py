"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import discard, materialize


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour, which has none itself, or larger ones only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    counted = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counted.where("smaller > 1 OR smaller = 1 AND larger = 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has the integer columns ``a`` and ``b``. Two star steps alternate:
    each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until every component is one star. Only minima are
    grouped, so a node with very many links needs no memory of its own; each
    round is a written table, which keeps the lineage short.
    """
    greatest, least = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(links.where("a <> b").select(greatest, least).distinct(), "links")
    while not _all_stars(edges):
        # Larger neighbours of a node meet its smallest neighbour.
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, meet the smallest of them.
        least_of = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least_of, "a")
        small = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least_of.select("a", F.col("m").alias("b"))
        )
        shorter = materialize(small.where("a <> b").distinct(), "links")
        discard(edges)
        edges = shorter
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
