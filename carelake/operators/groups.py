"""Resolve parent links (observation groups) to their top-level root by pointer doubling.

Each row points to its parent through ``value_group_id``. Every round replaces an unresolved
row's pointer by its pointer's pointer, so a chain of length ``L`` resolves in about ``log2 L``
rounds, whatever the nesting depth. Only unresolved rows are carried on, and only rows that are
themselves parents are looked up. Every round resolves something as long as any chain has an end,
so what is left when a round resolves nothing runs in a circle. Each round is checkpointed to
shared storage, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.workspace import cut_lineage


def resolve_roots(nodes: DataFrame, node: str = "obs_id", parent: str = "value_group_id") -> DataFrame:
    """``(node, root, depth, broken)`` for every node with a non-NULL parent.

    ``nodes`` holds one row per node id. ``root`` is the first node reached whose parent is
    NULL, ``depth`` the number of links followed; both NULL when ``broken``, that is when the chain
    reaches a missing row or runs in a circle.
    """
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("ptr"))
    linked = base.where("ptr IS NOT NULL")
    parents = cut_lineage(linked.select(F.col("ptr").alias("id")).distinct().withColumn("above", F.lit(True)))
    # chains end at a parent without a parent, which is their root, or at one that is missing
    ends = parents.join(base.withColumn("found", F.lit(True)), "id", "left").where("ptr IS NULL")
    ends = ends.select("id", F.when(F.col("found"), F.col("id")).alias("root"), F.lit(0).cast("long").alias("depth"), "above")
    resolved = [cut_lineage(ends)]
    left = cut_lineage(linked.join(parents, "id", "left").withColumn("depth", F.lit(1).cast("long")))
    while True:
        known = reduce(DataFrame.unionByName, resolved).where("above")
        known = known.select(F.col("id").alias("ptr"), "root", F.col("depth").alias("to_root"), F.lit(True).alias("known"))
        steps = left.where("above").select(F.col("id").alias("ptr"), F.col("ptr").alias("next"), F.col("depth").alias("step"))
        moved = cut_lineage(left.join(known, "ptr", "left").join(steps, "ptr", "left"))
        left = moved.where("known IS NULL").select("id", F.col("next").alias("ptr"), "above", (F.col("depth") + F.col("step")).alias("depth"))
        ended = moved.where("known")
        if ended.isEmpty():
            break
        resolved.append(ended.select("id", "root", (F.col("depth") + F.col("to_root")).alias("depth"), "above"))
    circular = left.select("id", F.lit(None).cast(left.schema["id"].dataType).alias("root"), "depth", "above")
    rows = reduce(DataFrame.unionByName, resolved[1:], circular)
    return rows.select(
        F.col("id").alias(node),
        "root",
        F.when(F.col("root").isNotNull(), F.col("depth")).cast("int").alias("depth"),
        F.col("root").isNull().alias("broken"),
    )
