"""Connected components of a link table, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node is
    linked to the smallest one (large star), then every smaller neighbour is (small
    star).  The number of rounds grows with the logarithm of the component size, the
    number of links does not grow.  Each round is checkpointed in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.filter("a <> b").select(larger, smaller).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        edges = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.union(lowest).filter("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
