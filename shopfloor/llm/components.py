"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.tables import stored


def _summary(links: DataFrame) -> tuple:
    """A count and order-free digests that change whenever the set of links does."""
    mixed = [F.bit_xor(F.xxhash64(*ends)) for ends in (("high", "low"), ("low", "high"))]
    return tuple(links.agg(F.count(F.lit(1)), *mixed).first())


def smallest_reachable(links: DataFrame, work: str) -> DataFrame:
    """(node, component): for every node of ``links`` (node_a, node_b) the smallest node reachable.

    Alternating stars: each node's larger neighbours, then its smaller ones, are linked to
    the smallest node next to it, until every node hangs on its component's smallest. The
    links never grow in number, and neighbourhoods are only ever reduced to a minimum, so a
    node with very many links is no heavier than any other. Each round is written to
    ``work``, a shared folder.
    """
    pairs = links.select(F.greatest("node_a", "node_b").alias("high"), F.least("node_a", "node_b").alias("low"))
    now = stored(pairs.filter("high != low").distinct(), work, "links-0")
    before, turn = None, 0
    while before != (summary := _summary(now)):
        before, turn = summary, turn + 1
        both = now.unionByName(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        nearest = nearest.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        larger = now.join(nearest, now.low == nearest.node).select("high", F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        moved = larger.join(smallest, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
        )
        now = stored(moved.distinct(), work, f"links-{turn}")
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
