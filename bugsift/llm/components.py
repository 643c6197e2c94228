"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.llm.corpus import Workspace


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: those above the node, or the rest."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two long columns; direction and repetition don't matter. Alternately ties the
    larger and the smaller neighbours of every node to the smallest one, until each component
    is a star. No node's neighbours are gathered in one row, and the number of turns grows with the
    logarithm of the longest path.
    """
    first, second = links.columns
    a, b = F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    work = Workspace(links.sparkSession)
    stars, before = work.write(links.select(a, b).where("a != b").distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            named = stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
            return work.finish(named, "components")
        before = state
        turned = work.write(_to_smallest(_to_smallest(stars, larger=True), larger=False), "links")
        work.remove(stars)
        stars = turned
