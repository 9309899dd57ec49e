"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link to another; root is the smallest.

    ``links`` has two columns of node ids. Each round points every node at the
    smallest node next to it, first for larger neighbours, then for smaller
    ones, until every link leads straight to a root; the number of rounds
    grows with the logarithm of the longest chain. Minima are aggregated
    before the shuffle, so a node with very many links is no obstacle. Links
    stay in the shared checkpoint folder. Nulls link nothing.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    while True:
        edges = stored(edges, "links")
        roots, nodes = edges.select("root"), edges.select(F.col("node").alias("root"))
        if roots.join(nodes, "root", "left_semi").isEmpty() and _single_rooted(edges):
            return edges
        edges = _smaller(_larger(edges)).distinct()


def _single_rooted(edges: DataFrame) -> bool:
    return edges.groupBy("node").count().where("count > 1").isEmpty()


def _larger(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("_near"))
    return (both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("_near", "node").alias("root")))


def _smaller(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("_near"))
    return (edges.join(least, "node").where("root <> _near")
            .select(F.col("root").alias("node"), F.col("_near").alias("root"))
            .unionByName(least.select("node", F.col("_near").alias("root"))))
