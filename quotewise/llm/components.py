"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotewise.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least id around the node."""
    both = links.union(links.select("low", "high")).toDF("node", "neighbour")
    centre = both.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("least"))
    return both.join(centre, "node").filter("neighbour > node").select(
        F.col("neighbour").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    centre = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(centre, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(centre.select("high", "least")).filter("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the least id reachable, the node's own included.  Self
    links, repeated links and null ends are ignored; a node without links has
    no row.  Alternating the two steps turns every component into a star around
    its least id.  Only a row count and a checksum reach the driver each time.
    """
    edges = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
