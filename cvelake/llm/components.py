"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.llm.common import stored

MAX_STEPS = 60


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    With ``larger`` the neighbours above the node move, otherwise the node and
    those below it. Neither step splits or joins components.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(low, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select("b", "low").union(low.select(F.col("a").alias("b"), "low"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); ``component`` is the
    smallest node of the component.

    Alternates two steps that each hang neighbours on a smaller node, until every
    component is a star around its smallest node. The number of steps grows with the
    logarithm of the number of nodes. Each step is written to the shared folder.
    """
    current = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for _ in range(MAX_STEPS):
        current = stored(_star(_star(current, larger=True), larger=False), "components")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"no end after {MAX_STEPS} steps")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
