"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (two hash-valued columns ``a`` and ``b``).

    Each round moves every node to its smallest neighbour and keeps the links
    that still join different nodes.  Node numbers are hashes, so a constant
    share of the nodes merges each round, chains included.  Each round's tables
    are written under ``folder``; nothing but their emptiness reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b")
    edges = stored(both.distinct(), folder, "edges-0")
    places, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        moves = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).select(F.col("a").alias("node"), "to"), folder, f"moves-{turn}")
        if places is None:
            places = moves.select("node", F.col("to").alias("component"))
        else:
            new = moves.select(F.col("node").alias("component"), "to")
            places = places.join(new, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        places = stored(places, folder, f"places-{turn}")
        left, right = moves.select(F.col("node").alias("a"), F.col("to").alias("new_a")), moves.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a != b")
        edges = stored(moved.distinct(), folder, f"edges-{turn}")
    return places if places is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
