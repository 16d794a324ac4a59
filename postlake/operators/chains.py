"""Walking successor links: page chains, crosspost chains.

Every node has at most one successor, so a walk from a start is a path that
ends, or runs into a cycle.  Walks are expanded by pointer doubling: after
round ``k`` each start knows every node within ``2**k`` steps, and the jump
table knows each node's ``2**k``-th successor, so depth 100 takes 7 rounds of
joins rather than 100.  Each ``(start, node)`` keeps its least depth, which
ends cycles: a repeated node never shows up again.  Both tables are
checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.config import cut_lineage


def walk(starts: DataFrame, successors: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All nodes reachable from each start, at their least depth.

    ``starts``: ``(start, node)``, the walk's first node (depth 0).
    ``successors``: ``(node, next)``, at most one row per node.
    Returns ``(start, node, depth)``; with ``max_depth`` only depths up to it.
    """
    reached = cut_lineage(starts.select("start", "node", F.lit(0).alias("depth")).dropDuplicates(["start", "node"]))
    jump = cut_lineage(successors.select("node", F.col("next").alias("target")).where(F.col("target").isNotNull()))
    size = reached.count() if max_depth is None else None
    step = 1
    while max_depth is None or step <= max_depth:
        ext = reached.join(jump, "node").select("start", F.col("target").alias("node"), (F.col("depth") + step).alias("depth"))
        if max_depth is not None:
            ext = ext.where(F.col("depth") <= max_depth)
        reached = cut_lineage(reached.unionByName(ext).groupBy("start", "node").agg(F.min("depth").alias("depth")))
        if max_depth is None:
            # No new (start, node) pair: every walk has ended or is going round a cycle.
            new_size = reached.count()
            if new_size == size:
                break
            size = new_size
        step *= 2
        if max_depth is not None and step > max_depth:
            break
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.target") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.target").alias("target")
        )
        jump = cut_lineage(nxt)
        if jump.isEmpty():
            break
    return reached


def follow_parents(edges: DataFrame) -> DataFrame:
    """Root and hop count of every node with a parent link.

    ``edges``: ``(node, next)``, one parent per node.  The walk from a node
    follows parents until a node without one (the root), or until a node
    repeats, which then is the root.  ``hops`` counts the links followed.

    Each node keeps one link, which every round makes twice as long.  On every chain that has an
    end some node gets there in each round, so when none does, the nodes left run into cycles;
    only those are walked node by node.
    """
    links = cut_lineage(edges.select("node", F.col("next").alias("root"), F.lit(1).alias("hops"), F.lit(False).alias("ended")))
    left, before = links.count(), None
    while left and left != before:
        further = links.select(F.col("node").alias("root"), F.col("root").alias("_root"), F.col("hops").alias("_hops"), F.col("ended").alias("_ended"))
        longer = links.where(~F.col("ended")).join(further, "root", "left").select(
            "node", F.coalesce("_root", "root").alias("root"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.coalesce("_ended", F.lit(True)).alias("ended"),
        )
        links = cut_lineage(links.where("ended").unionByName(longer))
        left, before = links.where(~F.col("ended")).count(), left
    found = links.where("ended").select("node", "root", "hops")
    if not left:
        return found
    return found.unionByName(_into_cycles(edges.join(links.where(~F.col("ended")).select("node"), "node", "left_semi")))


def _into_cycles(edges: DataFrame) -> DataFrame:
    """Where each walk first meets a node again, and the links followed until then."""
    starts = edges.select(F.col("node").alias("start"), F.col("node"))
    reached = walk(starts, edges)
    deepest = reached.groupBy("start").agg(F.max(F.struct("depth", "node")).alias("_d"))
    deepest = deepest.select("start", F.col("_d.depth").alias("depth"), F.col("_d.node").alias("last"))
    with_next = deepest.join(edges.select(F.col("node").alias("last"), F.col("next")), "last", "left")
    return with_next.select(
        F.col("start").alias("node"),
        F.coalesce(F.col("next"), F.col("last")).alias("root"),
        F.when(F.col("next").isNotNull(), F.col("depth") + 1).otherwise(F.col("depth")).cast("int").alias("hops"),
    )
