"""Connected components of a graph given as links, by alternating star contraction.

Each round points the larger neighbours of every node at its smallest one, then
the smaller neighbours, until nothing moves and every node points at the
smallest node of its component. Only links are shuffled; a node with very many
links is handled as rows, never as one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import PassingTables, staged


def _star(links: DataFrame, nearest: DataFrame, keep: Column) -> DataFrame:
    """Point each kept neighbour ``v`` of ``u``, and ``u``, at the smallest node around ``u``."""
    pointed = links.join(nearest, "u").withColumn("least", F.least("u", "least"))
    return pointed.where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("least"))


def _round(links: DataFrame) -> DataFrame:
    """One contraction; only the links it leaves outlast it."""
    with PassingTables(links.sparkSession) as passing:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = passing.staged(_nearest(both), "components-least")
        large = passing.staged(_star(both, least, F.col("v") > F.col("u")).distinct(), "components-large")
        least = passing.staged(_nearest(large), "components-least")
        small = _star(large, least, F.col("v") != F.col("least")).unionByName(least.withColumnRenamed("least", "v"))
        return staged(small.where("u <> v").distinct(), "components-links")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in the ``(a, b)`` links; component is its smallest node.

    Links with a null end and from a node to itself are ignored.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "components-links")
    state = _state(links)
    while state[0]:
        links = _round(links)
        last, state = state, _state(links)
        if state == last:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links, to see whether a round moved any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
