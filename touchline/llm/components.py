"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from touchline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repetitions and
    self-links don't matter. Each turn points the larger neighbours of every
    node, then its smaller ones, to the smallest; after a number of turns that grows
    with the logarithm of the size, only stars are left. Links stay
    distributed, and each turn is written to the shared folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high > low").distinct(), "components")
    while not _only_stars(edges):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        up = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = up.groupBy("node").agg(F.min("other").alias("least"))
        down = (up.join(least, "node").where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
                .union(least))
        edges = stored(down.distinct(), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either the centre of its links or has just one, to its centre."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")).where("ups + downs > 1").isEmpty()
