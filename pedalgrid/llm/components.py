"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.tables import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("least"))


def _link_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (
        both.join(_least_neighbour(both), "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
        .distinct()
    )


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the least of them."""
    least = _least_neighbour(edges)
    moved = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), "least")
    return moved.unionByName(least).select("src", F.col("least").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every other linked node.

    ``edges`` holds ``src`` and ``dst`` (bigint, any direction, repeats and
    loops allowed; a link with a null end is ignored).  Returns ``node`` and
    ``component`` for every linked node but the smallest of each component.  Every round
    replaces links by links to smaller nodes until each component is a star
    around its smallest node, which takes a logarithmic number of rounds even
    for long chains.  No link reaches the driver, only a checksum.
    """
    edges = stored(
        edges.where("src <> dst").select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        ),
        "links",
    )
    before = None
    while True:
        edges = stored(_link_smaller_neighbours(_link_larger_neighbours(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("src", "dst").cast("long"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = now
