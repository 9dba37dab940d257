"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 32))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links reach, for every node of `edges` (a, b) but the
    roots themselves. Each round hangs every node's larger neighbours, then its smaller ones, on
    its smallest neighbour; the number of rounds grows with the logarithm of a component's size.
    Edges never meet in the driver, and each round is written out, so lineage stays short."""
    edges = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node > root").distinct())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        edges = stored(small.union(least).distinct())
    return edges
