"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelake.llm.common import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node reachable from it: columns node and component.

    ``links`` has the columns a and b in either order.  Nodes that are the smallest of their
    component are left out, as are nodes without links.

    Each round points the larger neighbours of every node at its smallest neighbour, then
    the node itself and its smaller neighbours at the smallest of them, until every
    component is a star.  The number of rounds grows with the logarithm of the longest path.
    Only minima are gathered by node, so a node with very many links does no harm.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    state = _summary(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        stars = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()

        least = stars.groupBy("node").agg(F.min("low").alias("least"))
        moved = stars.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = cut_lineage(moved.union(least.select("node", F.col("least").alias("low"))).distinct())
        before, state = state, _summary(stars)
        if state == before:
            break
    return stars.select("node", F.col("low").alias("component"))


def _summary(stars: DataFrame) -> tuple[int, int, int]:
    """Number of links and two checksums, equal only if a round changed nothing."""
    mixed = F.xxhash64("node", "low")
    row = stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.pmod(mixed, F.lit(1 << 31)))).first()
    return row[0], row[1] or 0, row[2] or 0
