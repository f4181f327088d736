"""Connected components of a large graph, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.session import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the links ``a`` - ``b``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest
    one around it, then its smaller ones. Each round shortens all paths, so their number grows with the
    logarithm of the longest. Smallest neighbours come from a partial aggregation and a join, never from
    a gathered list, so a node may have any number of links.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = checkpointed(links)
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        links = checkpointed(small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
