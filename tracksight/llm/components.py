"""Connected components of a table of links, by alternating star contractions.

Every round hangs each node's larger neighbours on its smallest one (large
star), then its smaller neighbours (small star).  The links shrink to one star
for each component, around its smallest node, in about as many rounds as the
logarithm of the longest chain.  Nothing is gathered on the driver but a count
and a checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksight.session import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Links with a null end or both ends equal are ignored.  Nodes are of any type
    that sorts; a node without links is absent from the result.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, seen = scratch.save(links), None
    while True:
        mark = state.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        after = scratch.save(_small_star(_large_star(state.df)))
        scratch.drop(state)
        state, seen = after, mark
    stars = state.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
