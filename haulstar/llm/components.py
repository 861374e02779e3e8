"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Each round merges every node into the smallest of its neighbours' neighbours and draws the links anew
    between what is left, so the table of links shrinks quickly. Links with a null end are left out. The work
    stays in joins and grouped minima; a node with very many links is pre-aggregated and its joins can be split.
    """
    checkpoint_root(links.sparkSession)
    left = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    steps = []
    while not left.isEmpty():
        ends = left.select("a", "b").union(left.select("b", "a"))
        near = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        far = near.select(F.col("a").alias("to"), F.col("to").alias("top"))
        step = near.join(far, "to").select("a", "top").checkpoint()
        steps.append(step)
        left = (left.join(step, "a").select(F.col("top").alias("x"), F.col("b").alias("a"))
                .join(step, "a").select(F.col("x").alias("a"), F.col("top").alias("b"))
                .where("a <> b").distinct().checkpoint())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # The last merge first: each step names the nodes that were left after the one before it.
    named = steps[-1].select(F.col("a").alias("node"), F.col("top").alias("component"))
    for step in reversed(steps[:-1]):
        later = named.select(F.col("node").alias("top"), "component")
        named = (step.join(later, "top", "left")
                 .select(F.col("a").alias("node"), F.coalesce("component", "top").alias("component")))
    return named
