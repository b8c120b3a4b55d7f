"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root``: for each linked node but the roots, the smallest node that it reaches.

    ``links`` has ``node`` and ``target`` in any direction, repeats allowed.
    Each pass ties a node's neighbours to the smallest of them and moves every
    link up to its target's own target; it ends when all links lead to roots.
    The number of passes grows with the logarithm of a component's width.
    Every pass is written to the checkpoint folder, so a lost executor costs
    one pass at most, and nothing but three counts reaches the driver.
    """
    current = cut_lineage(_downward(links))
    while True:
        least = current.groupBy("node").agg(F.min("target").alias("least"))
        tied = current.join(least, "node")
        tied = cut_lineage(_downward(
            tied.select("node", F.col("least").alias("target"))
            .union(tied.select(F.col("target").alias("node"), F.col("least").alias("target")))))
        # Written first: its size is known, and a target that many nodes share can be split.
        above = cut_lineage(tied.groupBy(F.col("node").alias("target"))
                            .agg(F.min("target").alias("above")))
        moved = tied.join(above, "target", "left").select(
            "node", F.coalesce("above", "target").alias("target"),
            F.col("above").isNotNull().cast("int").alias("moved"))
        current = cut_lineage(moved.groupBy("node", "target").agg(F.max("moved").alias("moved")))
        rows, nodes, any_moved = current.agg(
            F.count("*"), F.count_distinct("node"), F.max("moved")).first()
        current = current.select("node", "target")
        if rows == nodes and not any_moved:
            return current.select("node", F.col("target").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (links.where(F.col("node") != F.col("target"))
            .select(F.greatest("node", "target").alias("node"),
                    F.least("node", "target").alias("target")).distinct())
