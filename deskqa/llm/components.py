"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``(node, component)``.

    ``links`` has two bigint columns ``a`` and ``b``.  Each round points every
    node's larger neighbours, then the node itself, at its smallest
    neighbour, which turns components into stars within a logarithmic
    number of rounds.  Minimums are partial aggregates and go back to the
    links by a join, so a node with very many links is never one group.
    Links with a null end and loops are ignored; no links give no rows.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") > F.col("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = staged(small, "links")
