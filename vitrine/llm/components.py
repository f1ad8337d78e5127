"""Connected components of a graph given as pairs of long integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (two long columns) with the smallest node it can reach.

    Every step hangs each node's neighbours on the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star around its smallest node. The number of
    steps grows with the logarithm of the component size. Each step is stored, no node's neighbours
    are gathered in one place, and only two numbers reach the calling program.
    Returns ``(node, root)`` for every linked node but the roots.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("p"))
        pairs = stored(small.select("p.*").where("node != root").distinct(), "components")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return pairs
        before = now
