"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for every linked node; root is the component's smallest node.

    ``links`` has the columns a and b. Each turn hangs neighbours under the smallest node
    they know, first from the large side, then from the small side; the number of turns
    grows with the logarithm of the longest chain. It ends when a turn changes nothing.
    Nodes with very many links are fine: minima are aggregated before they are joined.
    """
    now = saved(_ordered(links.select("a", "b")))
    before = None
    while before != (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _ordered(both.join(least, "a").where("b > a").select("b", F.col("low").alias("a")))
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b").select(F.col("a").alias("b"), F.col("low").alias("a"))
        now = saved(_ordered(small.unionByName(low.select("b", F.col("low").alias("a")))))
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with a < b."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
