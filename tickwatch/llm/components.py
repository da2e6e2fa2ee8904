"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.tables import saved


def _stars(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node, then the node itself, to its smallest neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return small.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, named after its smallest node.

    ``links`` has the columns ``a`` and ``b`` of one type; null ends and links of a
    node to itself are ignored. Alternates the two star steps, which halve
    the paths, until nothing changes. Each round is a table in the shared
    folder. Only minima are aggregated, so a node with very many links is
    reduced where its links are read.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").distinct())
        links, state = saved(_stars(links), "links"), new
