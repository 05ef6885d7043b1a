"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``: long).

    Returns ``node, component_id`` for every node that has an edge to another
    one. Alternates two steps until nothing moves: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Neighbour lists are
    never gathered: a minimum per node is joined back to the edges, so a node
    with very many neighbours is combined before the shuffle and its edges can
    be split by adaptive execution. Every round is checkpointed.
    """
    links = cut_lineage(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("near")).select("hi", F.least("hi", "near").alias("near"))
        larger = (
            links.select(F.col("lo").alias("hi"), F.col("hi").alias("other")).join(nearest, "hi").select(
                F.col("other").alias("hi"), F.col("near").alias("lo")
            )
        )
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("near"))
        links = cut_lineage(
            larger.join(smallest, "hi")
            .select(F.explode(F.array(F.struct("hi", "near"), F.struct(F.col("lo").alias("hi"), "near"))).alias("e"))
            .select("e.hi", F.col("e.near").alias("lo"))
            .filter("hi <> lo")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("hi").alias("node"), F.col("lo").alias("component_id"))
    heads = links.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    return members.union(heads)
