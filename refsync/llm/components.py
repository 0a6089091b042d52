"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import saved


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _hook(pairs: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them (or to the node itself).

    ``pairs`` is a saved table of ``(node, other)``. The least neighbours are saved before
    the join, so a node with very many neighbours can be split over tasks.
    """
    least = saved(pairs.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    root = F.least("node", "least")
    if upward:
        return pairs.where("other > node").join(least, "node").select(F.col("other").alias("a"), root.alias("b"))
    return pairs.join(least, "node").select(F.col("other").alias("a"), root.alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node; the root is the least node it reaches.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Neighbours are linked to
    the least among them, above and below each node in turn, until only stars are left;
    the number of rounds grows with the logarithm of the longest path. No links, no rows.
    """
    links, before = saved(_down(links), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        links = saved(_down(_hook(both, upward=True)), "links")
        down = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        links = saved(_down(_hook(down, upward=False)), "links")
    roots = links.select("b").distinct()
    return saved(links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b")), "components")
