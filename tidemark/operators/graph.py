"""Connected components by star contraction.

Every round rewrites the edges so that nodes point at ever smaller members of
their component: a large star links the larger neighbours of each node to its
smallest neighbour, a small star then does the same for the smaller ones.
Components of any shape become stars around their smallest node within a
number of rounds that grows with the logarithm of their size, not with their
longest path.  The minimum per node combines map-side and the rewrite is a
plain equi-join, so a hub with millions of edges is split like any other
skewed key.  Rounds go on until one changes no edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)`` of every node of ``edges``: label is its component's smallest node.

    Both columns share one id space; an edge from a node to itself adds just
    that node, and edges with a NULL end are ignored.
    """
    given = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    given = given.distinct().checkpoint()
    links = given.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    links, state = _settled(links)
    while True:
        links, new_state = _settled(_small_star(_large_star(links)))
        if new_state == state:
            break
        state = new_state
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("low", "node").alias("label"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Components of the ``left`` and ``right`` nodes of ``edges``, as two frames ``(node, label, component)``.

    The same id on both sides stands for two nodes.  ``label`` is the smallest id of the
    component (ordinary string order, which is code-point order) and ``component``
    tells components with equal labels apart.
    """

    def node(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(F.col(side).alias("id"), F.lit(side).alias("side")))

    labels = connected_components(edges.select(node(left).alias("a"), node(right).alias("b")), "a", "b").checkpoint()
    return tuple(
        labels.where(F.col("node.side") == side).select(F.col("node.id").alias(side), F.col("label.id").alias("label"), F.col("label").alias("component"))
        for side in (left, right)
    )


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links cut from their lineage, and a summary to compare rounds by."""
    links = links.distinct().checkpoint()
    summary = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    ).first()
    return links, tuple(summary)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    return (
        both.join(lowest, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("lowest", "node").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    return (
        links.join(lowest, "node")
        .select(F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("lowest").alias("low"))
    )
