"""Connected components of a link table too large for one machine.

Alternating star contraction: every node is tied to the smallest node it can
see, first through its larger neighbours, then through its smaller ones, until
each component is a star around its smallest node.  Each step is a grouped
minimum and a join, so a node with millions of links is combined before the
shuffle and split by adaptive skew handling in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import staged


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is the component's smallest node.

    Links may repeat, point either way or join a node to itself; a NULL end is
    no link.  Nodes without a link to another node do not appear.
    """
    a, b = F.col(left), F.col(right)
    stars = staged(links.where(a != b)
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                   "component-links")
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(
            F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        stars = staged(smaller.select("l.a", "l.b").where("a > b").distinct(), "component-links")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
