"""Connected components by alternating large-star and small-star steps.

Each step relinks nodes to smaller ones: the large star moves every larger
neighbour of a node to the node's smallest neighbour, the small star does the
same with the smaller neighbours.  The links of a component shrink to one star
around its smallest node after a number of steps that grows with the logarithm
of the component's size, so a long chain needs only a few more steps than a
pair.  Both steps are a grouped minimum and an equi-join, so the links of a
node with very many neighbours are never gathered in one row.  Links are
checkpointed after each pair of steps, which keeps the plan short and lets a
lost executor's part be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.session import checkpoint_root


def _relink(ordered: DataFrame, lowest: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``a > b``: each ``a`` moves from ``b``'s side to ``lowest`` of its hub."""
    return ordered.join(lowest, "hub").select(F.col("far").alias("a"), F.col("low").alias("b")).filter("a > b")


def both_ways(links: DataFrame) -> DataFrame:
    """Every link ``(a, b)`` as ``(hub, far)`` from either end, in one pass over the links."""
    return links.select(F.inline(F.array(F.struct(F.col("a").alias("hub"), F.col("b").alias("far")),
                                         F.struct(F.col("b").alias("hub"), F.col("a").alias("far")))))


def star_components(links: DataFrame) -> DataFrame:
    """Components of the graph with undirected ``links`` ``(a, b)`` of any orderable type.

    Returns ``(node, component)`` for every node that has a link to another
    node; ``component`` is the smallest node of its component.  Links with a
    null end and links from a node to itself connect nothing.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = edges.checkpoint()
    before = None
    while before != (now := edges.select(state.alias("s")).first()["s"]):
        before = now
        lowest = both_ways(edges).groupBy("hub").agg(F.min("far").alias("low")).select("hub", F.least("hub", "low").alias("low"))
        large = _relink(edges.select(F.col("b").alias("hub"), F.col("a").alias("far")), lowest).distinct()
        down = large.select(F.col("a").alias("hub"), F.col("b").alias("far"))
        lowest = down.groupBy("hub").agg(F.min("far").alias("low"))
        own = lowest.select(F.col("hub").alias("a"), F.col("low").alias("b"))
        edges = _relink(down, lowest).unionByName(own).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Smallest label of each record's component, records being linked through shared keys.

    ``memberships`` has columns ``(node, key)``; ``labels`` has ``(node, label)``
    with one distinct orderable label per node.  Returns ``(node, label)`` where
    ``label`` is the smallest initial label in the node's component.
    """
    labelled = memberships.join(labels, "node").select("key", "label")
    lowest = labelled.groupBy("key").agg(F.min("label").alias("b"))
    links = labelled.withColumnRenamed("label", "a").join(lowest, "key").select("a", "b")
    found = star_components(links)
    return labels.join(found, labels["label"] == found["node"], "left").select(
        labels["node"], F.coalesce("component", "label").alias("label"))
