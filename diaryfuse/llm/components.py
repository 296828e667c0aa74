"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from diaryfuse.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: each node of ``edges`` (long ``a``, ``b``) with the smallest node it reaches.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    The number of rounds grows with the logarithm of the longest path, and the
    edges never grow in number. A node with very many neighbours is reduced by a
    partial minimum before the shuffle and joined back in a join whose large
    partitions Spark splits. Self-links and edges with a null are ignored; a node
    that is its own root has no row.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = written(edges, "component-edges"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both).where("b < a").distinct()
        edges = written(_to_smallest(edges, keep_hub=True).distinct(), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_smallest(edges: DataFrame, keep_hub: bool = False) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest of them (or to ``a``, if smaller).

    With ``keep_hub`` all neighbours are smaller than ``a``, and ``a`` is linked too;
    otherwise only neighbours above ``a`` are handed on.
    """
    smallest = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    linked = edges.join(smallest, F.col("a") == F.col("hub"))
    if keep_hub:
        return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").union(
            smallest.select("hub", "low"))
    return linked.where("b > a").select(F.col("b").alias("a"), F.least("hub", "low").alias("b"))
