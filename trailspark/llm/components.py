"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.sources.sinks import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``links`` (``a, b``).

    Alternates two steps until the links stand still. The large step hangs a node's larger neighbours
    on its smallest one, the small step does so with its smaller neighbours; in the end every node
    hangs on the smallest of its component. The number of rounds grows with the logarithm of the
    component's size. Both steps join by the node's number, so a node with many links is no problem.
    """
    spark = links.sparkSession
    now = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "links")
    before = None
    while (state := _summary(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")))).alias("link"))
        now = stage(spark, small.select("link.*").where("a <> b").distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _summary(links: DataFrame) -> tuple:
    """A row count and an order-free checksum: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
