"""Connected components of a table of links, in few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.session import stage


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with ``a > b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _nearest(both).select("a", F.least("a", "low").alias("low"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b")).distinct()
    joined = large.join(_nearest(large), "a")
    return joined.select(F.explode(F.array(
        F.struct("a", F.col("low").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
    ).select("x.*").where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of the same comparable type. Each round rewires every node to the
    smallest neighbour it knows; the rounds end when nothing changes, after about log(diameter)
    of them. Links from a node to itself or to null count for nothing.
    """
    a, b = links.columns
    now = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                .distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    seen = now.agg(mark).first()
    while True:
        now = stage(_round(now), "links")
        found = now.agg(mark).first()
        if found == seen:
            break
        seen = found
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
