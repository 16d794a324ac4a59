"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.config import cut_lineage


def _fold(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the least node among them.

    ``larger_only``: neighbours on both sides of a node count, and those above it are
    pointed; otherwise the node and its smaller neighbours are.
    """
    if larger_only:
        sides = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = cut_lineage(sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        made = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = cut_lineage(links.groupBy("a").agg(F.min("b").alias("m")))
        made = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        made = made.unionAll(least.select("a", F.col("m").alias("b")))
    return cut_lineage(made.where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; the root is the least node of its component.

    ``links`` has columns a and b with b < a.  The rounds alternate between the two
    foldings until every node points straight at its root; their number grows with the
    logarithm of the longest path.
    """
    links = cut_lineage(links.select("a", "b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _fold(_fold(links, larger_only=True), larger_only=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
