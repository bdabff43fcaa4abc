"""Connected components of a graph given as pairs, in rounds whose number follows the logarithm of its longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.workspace import cut_lineage


def connected(edges: DataFrame) -> DataFrame:
    """The smallest ``id`` that each ``id`` is connected with, for edges ``id`` - ``root``.

    Every round each node moves to its smallest neighbour, twice over, and edges within a node
    vanish, so the edges shrink to nothing in a number of rounds that follows the logarithm of the
    longest chain. Rounds are checkpointed. Nodes without edges to others are not returned.
    """
    edges = cut_lineage(edges.where("id <> root").select("id", "root").distinct())
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        up = both.groupBy("id").agg(F.min("root").alias("_near")).select("id", F.least("id", "_near").alias("up"))
        up = cut_lineage(up)
        top = up.select(F.col("id").alias("up"), F.col("up").alias("top"))
        up = cut_lineage(up.join(top, "up").select("id", F.col("top").alias("up")))
        steps.append(up)
        one = up.select("id", F.col("up").alias("_one"))
        two = up.select(F.col("id").alias("root"), F.col("up").alias("_two"))
        edges = edges.join(one, "id").join(two, "root").where("_one <> _two")
        edges = cut_lineage(edges.select(F.col("_one").alias("id"), F.col("_two").alias("root")).distinct())
    if not steps:
        return edges
    labels = steps[0].withColumnRenamed("up", "root")
    for step in steps[1:]:
        nodes = step.select(F.col("id").alias("root"), "up")
        labels = labels.join(nodes, "root", "left").select("id", F.coalesce("up", "root").alias("root"))
    return labels
